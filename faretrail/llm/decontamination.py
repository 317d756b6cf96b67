"""Find test passages in training documents, word substitutions included.

A fixed mask picks some words out of every short stretch and skips the others, so a
stretch still gives the same hash when a skipped word was changed. The masks below leave
one whole for every change of words that still lets 80 % agree, in 13 words in a row or in
a shorter test text. Hashes of the test texts and of all documents meet in an equality
join; each hit is then laid over the test text at its place and counts only where that
share agrees. Documents are hashed only with the masks that some test text needs.

A hash that many test texts share, such as that of a common phrase, would pair each of them
with every document that holds it. It only marks the places instead. The stretches around them
are then looked up by all their words less those that may differ, which finds true matches only.

All of it is native column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.session import work_dir

STRETCH = 13
# Each mask with the least and most words of the test texts it is for; longer ones count as STRETCH.
MASKS = (((0, 1, 3, 6, 7), STRETCH, STRETCH), ((0, 1, 2, 3), 5, 12), ((0, 1, 3, 4), 5, 12), ((0, 1, 2, 4), 5, 5), ((0, 2, 3, 4), 5, 5))
AGREEMENT = 0.8
# Places in test texts that one hash may lead to directly.
SHARED = 16
# Most that is sent to every machine; beyond it, the same joins shuffle.
BROADCAST_HASHES = 1_000_000
BROADCAST_WORDS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case runs of characters other than ASCII white space and punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-/:-@\[-`{-\x7F]+"), "")


def _hashes(body: str, masks: list[int]) -> Column:
    """For each of `masks`, the hash of the picked words at every place, one mask after the other; null where it does not fit."""
    places = F.sequence(F.lit(0), F.size(body) - 1)

    def at(mask: int) -> Column:
        picked = MASKS[mask][0]
        return F.transform(places, lambda i: F.when(i + picked[-1] < F.size(body), F.xxhash64(F.lit(mask), *[F.get(F.col(body), i + o) for o in picked])))

    return F.when(F.size(body) > 0, F.concat(*[at(m) for m in masks]))


def _seeds(texts: DataFrame, key: str, masks: list[int]) -> DataFrame:
    """(key, number of words, mask's place in `masks`, place, hash) of every mask at every place of `_words` where it fits."""
    # The words end before the rows multiply; else every row would carry a copy of them. The outer form keeps the
    # planner from testing for empty arrays first, which would hash every text twice.
    hashed = texts.select(key, F.size("_words").alias("_n"), _hashes("_words", masks).alias("_hashes"))
    seeds = hashed.select(key, "_n", F.posexplode_outer("_hashes").alias("_p", "_hash"))
    return seeds.where("_hash is not null").select(
        key, "_n", F.floor(F.col("_p") / F.col("_n")).alias("_mask"), (F.col("_p") % F.col("_n")).alias("_at"), "_hash")


def _choices(body: str, start: Column, width: Column) -> Column:
    """Hashes of the `width` words from `start` on, one for every choice of the words that may differ, which it leaves out."""
    own = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.xxhash64(width, i, F.get(F.col(body), start + i)))

    def leave_out(hashes: Column) -> Column:
        whole = F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
        one = F.transform(hashes, lambda a: whole.bitwiseXOR(a))
        two = F.flatten(F.transform(hashes, lambda a, i: F.transform(
            F.slice(hashes, i + 2, F.size(hashes)), lambda b: whole.bitwiseXOR(a).bitwiseXOR(b))))
        return F.when(width - 2 >= AGREEMENT * width, two).otherwise(one)

    # One element, so that the words are hashed once and not at every use.
    return F.flatten(F.transform(F.array(own), leave_out))


def _stretches(keys: DataFrame, masks: list[int]) -> DataFrame:
    """Every stretch of a test text around the places of `keys`: _hash, _item, _width, _start, and _offset of the place in it."""
    width = F.least("_n", F.lit(STRETCH))
    span = F.get(F.array(*[F.lit(MASKS[m][0][-1] + 1) for m in masks]), F.col("_mask").cast("int"))
    first, last = F.greatest(F.lit(0), F.col("_at") + span - width), F.least(F.col("_at"), F.col("_n") - width)
    return keys.select("_hash", "_item", "_at", width.alias("_width"), F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("_start")).select(
        "_hash", "_item", "_width", "_start", (F.col("_at") - F.col("_start")).alias("_offset"))


def _close_matches(marked: DataFrame, source: DataFrame, stretches: DataFrame, items: DataFrame) -> DataFrame:
    """(_doc, _item, _shift) where a marked stretch of a document equals one of a test text but for words that may differ."""
    places = marked.groupBy("_doc").agg(F.collect_list(F.struct("_width", "_shift")).alias("_places"))
    body = source.join(places, "_doc").select("_doc", "_places", words(F.col("_text")).alias("_words"))

    def look_up(place: Column) -> Column:
        return F.struct(place["_shift"].alias("at"), _choices("_words", place["_shift"], place["_width"]).alias("hashes"))

    hashed = body.select("_doc", F.explode(F.transform("_places", look_up)).alias("_p")).select("_doc", "_p.at", F.explode("_p.hashes").alias("_hash"))
    wanted = stretches.select("_item", "_width", "_start").distinct().join(items.select("_item", "_words"), "_item").select(
        "_item", "_start", F.explode(_choices("_words", F.col("_start"), F.col("_width"))).alias("_hash"))
    return hashed.join(wanted, "_hash").select("_doc", "_item", (F.col("at") - F.col("_start")).alias("_shift"))


def contaminated(docs: DataFrame, tests: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Documents that hold a passage of `tests`: doc_id, item_id, agreement, matched_words; one row per document and test text.

    `agreement` is the best share of equal words over 13 in a row (over the whole test text if it is shorter),
    `matched_words` counts equal words over the whole test text. Test texts under five words and null texts match nothing.
    """
    items = (
        tests.select(F.col(item_id).alias("_item"), words(F.col(text)).alias("_words")).where(F.size("_words") >= 5)
        .groupBy("_words").agg(F.collect_set("_item").alias("_items"), F.min("_item").alias("_item"))
    )
    lengths = [r[0] for r in items.select(F.least(F.size("_words"), F.lit(STRETCH))).distinct().collect()]
    masks = [m for m, (_, least, most) in enumerate(MASKS) if any(least <= n <= most for n in lengths)] or [0]
    meant = [(F.col("_mask") == i) & F.least("_n", F.lit(STRETCH)).between(*MASKS[m][1:]) for i, m in enumerate(masks)]
    work_dir(docs.sparkSession)
    keys = _seeds(items, "_item", masks).where(reduce(or_, meant)).checkpoint()
    shared = keys.groupBy("_hash").count().where(F.col("count") > SHARED).select("_hash")
    stretches = None if shared.isEmpty() else _stretches(keys.join(shared, "_hash"), masks)
    direct = keys if stretches is None else keys.join(shared, "_hash", "left_anti")
    lookup = direct.select("_hash", "_item", F.col("_at").alias("_offset"), F.lit(None).cast("int").alias("_width"))
    if stretches is not None:
        marks = stretches.select("_hash", "_offset", "_width").distinct()
        lookup = lookup.unionByName(marks, allowMissingColumns=True)
    if lookup.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES:
        lookup = F.broadcast(lookup)
    source = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")).where("_text is not null")
    seeds = _seeds(source.select("_doc", words(F.col("_text")).alias("_words")), "_doc", masks)
    hits = (
        seeds.join(lookup, "_hash").select("_doc", "_item", "_width", (F.col("_at") - F.col("_offset")).cast("int").alias("_shift")).distinct()
        .checkpoint(eager=True)
    )
    if stretches is not None:
        close = _close_matches(hits.where("_width is not null"), source, stretches, items)
        hits = hits.where("_width is null").select("_doc", "_item", "_shift").unionByName(close).distinct().checkpoint(eager=True)
    laid = hits.join(items, "_item")
    placed = laid.groupBy("_doc").agg(F.collect_list(F.struct("_items", "_words", "_shift")).alias("_hits"))

    if (laid.agg(F.sum(F.size("_words"))).first()[0] or 0) <= BROADCAST_WORDS:
        placed = F.broadcast(placed)

    def lay_over(hit: Column) -> Column:
        """Which words of the test text stand at their place in the document, and how well the best stretch agrees."""
        same = F.transform(hit["_words"], lambda word, i: (F.get(F.col("_body"), hit["_shift"] + i) == word).cast("int"))
        width = F.least(F.size(hit["_words"]), F.lit(STRETCH))
        first = F.sequence(F.lit(1), F.size(hit["_words"]) - width + 1)

        def total(values: Column) -> Column:
            return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))

        return F.struct((F.array_max(F.transform(first, lambda i: total(F.slice(same, i, width)))) / width).alias("agreement"),
                        total(same).alias("matched_words"), hit["_items"].alias("items"))

    body = source.join(placed, "_doc").select("_doc", "_hits", words(F.col("_text")).alias("_body"))
    found = body.select("_doc", F.explode(F.transform("_hits", lay_over)).alias("_f")).where(F.col("_f.agreement") >= AGREEMENT)
    return (
        found.select("_doc", F.explode("_f.items").alias("_item"), "_f.agreement", "_f.matched_words")
        .groupBy(F.col("_doc").alias(doc_id), F.col("_item").alias(item_id))
        .agg(F.max("agreement").alias("agreement"), F.max("matched_words").alias("matched_words"))
    )


def without_contaminated(docs: DataFrame, tests: DataFrame, **names: str) -> DataFrame:
    """`docs` less those that hold a passage of `tests`."""
    key = names.get("doc_id", "doc_id")
    return docs.join(contaminated(docs, tests, **names).select(key).distinct(), key, "left_anti")
