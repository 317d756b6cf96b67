"""Near-copies by SimHash: fingerprints within a few bits of each other.

A text's fingerprint has a bit set where more than half of its word shingles' hashes
have it. To find fingerprints up to `max_bits` apart without comparing all pairs, each
is cut into so few segments that, of any two linked ones, some segment differs in one
bit at most. Segments are indexed with each one of their bits left out, and an equality
join brings together those that agree; then all 64 bits are compared.

Equal fingerprints are one node. Fingerprints that share a segment value are kept in
lists of bounded length, and two lists are compared at a time. A comparison passes on
only as many links as hold its members together, so a large group of near-copies gives
links in proportion to its size, not to its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.operators.networks import connected_components
from faretrail.session import work_dir

LIST_LENGTH = 1024
_BLOCK = 50_000


def _fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    # Bytes know only ASCII letters and ASCII white space, which is just what is wanted here.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, n = xxhash.xxh64_intdigest, len(starts)
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for begin in range(0, n, _BLOCK):
        part = hashes[begin : begin + _BLOCK]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint as a long. Null texts count as empty; their fingerprint is 0."""
    def compute(batches):
        for batch in batches:
            values = [_fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], [doc_id, "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(compute, f"`{doc_id}` {kind}, fingerprint long")


def _links(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what the members within `max_bits` of each other join, at most one per member."""
    values = np.concatenate([left, right])
    root = np.arange(len(values))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    out = []
    for i, value in enumerate(left):
        for j in np.flatnonzero(np.bitwise_count((right ^ value).view(np.uint64)) <= max_bits) + len(left):
            a, b = find(i), find(j)
            if a != b and values[i] != values[j]:
                root[b] = a
                out.append((int(values[i]), int(values[j])))
    return out


def near_links(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (src, dst) between different fingerprints of `marks` up to `max_bits` apart, enough to connect all that are.

    `marks` has one row per fingerprint.
    """
    segments = max_bits // 2 + 1
    width = -(-64 // segments)
    mask = (1 << width) - 1
    value = F.col("fingerprint")
    parts = marks.select("fingerprint", F.posexplode_outer(F.array(*[
        F.shiftrightunsigned(value, i * width).bitwiseAND(F.lit(mask)) for i in range(segments)])).alias("segment", "value"))
    sizes = parts.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("n"))
    crowded = sizes.where(F.col("n") > LIST_LENGTH)
    lists = (
        parts.join(crowded, ["segment", "value"], "left")
        .withColumn("list", F.pmod(F.xxhash64("fingerprint"), F.ceil(F.coalesce("n", F.lit(1)) / LIST_LENGTH)))
        .groupBy("segment", "value", "list").agg(F.collect_list("fingerprint").alias("members"))
        .checkpoint(eager=True)
    )
    # Each value with one bit left out; a value with the bit meets the one without it.
    bits = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda b: F.struct(
        b.alias("bit"), F.expr("value").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), b))).alias("rest")))
    variants = lists.select("segment", "value").distinct().select("segment", "value", F.explode_outer(bits).alias("v"))
    variants = variants.select("segment", "value", "v.bit", "v.rest")
    near = (
        variants.where("value != rest").withColumnRenamed("value", "value_2")
        .join(variants.where("value = rest"), ["segment", "bit", "rest"]).select("segment", "value", "value_2")
    )
    one = lists.select("segment", "value", F.col("list").alias("list_1"), F.col("members").alias("left"))
    two = lists.select("segment", F.col("value").alias("value_2"), F.col("list").alias("list_2"), F.col("members").alias("right"))
    within = one.join(two.withColumnRenamed("value_2", "value"), ["segment", "value"]).where(
        "list_1 < list_2 or (list_1 = list_2 and size(left) > 1)")
    across = near.join(one, ["segment", "value"]).join(two, ["segment", "value_2"])
    tasks = within.select("left", "right").unionByName(across.select("left", "right"))

    def compare(batches):
        for batch in batches:
            found = [link for a, b in zip(batch.column(0), batch.column(1), strict=True)
                     for link in _links(a.values.to_numpy(), b.values.to_numpy(), max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["src", "dst"])

    return tasks.mapInArrow(compare, "src long, dst long")


def near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3, seed: int = 42, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, fingerprint (long), component_id (the least doc_id it is linked to, itself included).

    Documents are linked if their fingerprints differ in at most `max_bits` bits, and through chains of such links.
    """
    work_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, seed, doc_id, text).checkpoint(eager=True)
    marks = marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first")).checkpoint(eager=True)
    groups = connected_components(marks.select(F.col("fingerprint").alias("node")), near_links(marks.select("fingerprint"), max_bits))
    named = marks.join(groups, marks["fingerprint"] == groups["node"]).select("fingerprint", "component", "first").checkpoint(eager=True)
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        doc_id, "fingerprint", "component_id")


def keep_first_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one document, the one with the least id, of each group of near-copies."""
    groups = near_copies(docs, shingle, max_bits, doc_id=doc_id, text=text)
    return docs.join(groups.where(F.col(doc_id) != F.col("component_id")).select(doc_id).distinct(), doc_id, "left_anti")
