"""Near-copies, repeated passages, fingerprints and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from faretrail.llm import decontamination, fingerprints, repeats, simhash


def _grouped(pairs) -> list:
    groups: dict = {}
    for node, group in pairs:
        groups.setdefault(group, set()).add(node)
    return sorted(map(sorted, groups.values()))


def test_near_links_connect_what_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_LENGTH", 7)
    draw = random.Random(5)
    values = {0}
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(40):
            value = centre
            for _ in range(draw.randint(0, 5)):
                value ^= 1 << draw.randrange(64)
            values.add(value)
    values = [int(np.uint64(v).astype(np.int64)) for v in values]
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if (((a ^ b) & (2**64 - 1)).bit_count() <= 3) and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {k: new if g == old else g for k, g in group.items()}
    marks = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = simhash.connected_components(marks.select(F.col("fingerprint").alias("node")), simhash.near_links(marks))
    assert _grouped(tuple(r) for r in found.collect()) == _grouped(group.items())


def test_fingerprint_bits_are_majorities(spark):
    text = "The cat\u00c9 SAT on the mat the cat\u00c9 sat"
    words = "the cat\u00c9 sat on the mat the cat\u00c9 sat".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert simhash.fingerprints(docs).first()["fingerprint"] & (2**64 - 1) == want


def test_odd_texts_have_groups(odd_docs, no_docs):
    rows = {r["doc_id"]: r["component_id"] for r in simhash.near_copies(odd_docs).collect()}
    assert len(rows) == odd_docs.count() and rows[1] == rows[2] == 0 and rows[6] == 5
    assert simhash.near_copies(no_docs).count() == 0
    assert simhash.keep_first_copies(odd_docs).columns == odd_docs.columns


def _without_repeats(rows, window):
    words = {i: (t or "").encode().split() for i, t in rows}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), (i, k))
    out = {}
    for i, own in words.items():
        gone = {j for k in range(len(own) - window + 1) if first[tuple(own[k : k + window])] != (i, k) for j in range(k, k + window)}
        kept = b" ".join(w for j, w in enumerate(own) if j not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_match_brute_force(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", 40)
    draw = random.Random(3)
    passages = [" ".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 40))) for _ in range(12)]
    rows = [(i, "\n".join(draw.choice(passages) for _ in range(draw.randint(0, 8)))) for i in range(80)]
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for docs, window in ((made, 6), (odd_docs, 20)):
        want = _without_repeats([(r["doc_id"], r["text"]) for r in docs.collect()], window)
        found = repeats.remove_repeats(docs, window).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found} == want
    assert repeats.remove_repeats(no_docs).count() == 0


def test_a_phrase_too_frequent_for_one_group_loses_no_repeat(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", 50)
    draw = random.Random(11)
    phrase = "one phrase that all of them share".split()
    endings = [[f"w{draw.randrange(500)}" for _ in range(9)] for _ in range(150)]
    rows = [(i, " ".join([*draw.choice(endings), *phrase, *draw.choice(endings)])) for i in range(400)]
    rows += [(i + 400, text) for i, text in rows[::40]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in repeats.remove_repeats(docs, 12).collect()}
    assert found == _without_repeats(rows, 12) and sum(n for _, n, _ in found.values()) > 1000


def test_repeated_rows_keep_their_text(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (2, f"{text} end"), (1, text), (2, f"{text} end")]
    for parts in (1, 4):  # copies in one batch and in several
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found = repeats.remove_repeats(docs).select("doc_id", "kept_text").collect()
        assert sorted(map(tuple, found)) == [(1, text), (1, text), (2, "end"), (2, "end")]


def test_fingerprints_estimate_likeness_and_merge(odd_docs):
    words = [f"w{i}" for i in range(4000)]
    whole, half, other = " ".join(words), " ".join(words[:2000]), " ".join(f"x{i}" for i in range(4000))
    a, b, c, second = fingerprints.sketches([whole, half, other, " ".join(words[1996:])])
    assert abs(fingerprints.resemblance(a, b) - 0.5) < 0.15 and fingerprints.resemblance(a, c) == 0
    assert fingerprints.containment(b, a) > 0.8 and abs(fingerprints.distinct_shingles(a) / 3996 - 1) < 0.3
    assert fingerprints.merged(b, second) == a
    rows = odd_docs.select(fingerprints.fingerprint_of(F.col("text")).alias("f")).collect()
    assert rows[0]["f"] == rows[1]["f"] == "" and rows[5]["f"] == rows[6]["f"] != ""
    assert fingerprints.resemblance("", "") == 1 and fingerprints.resemblance("", a) == 0


def test_passages_are_found_with_changed_words(spark, odd_docs, no_docs):
    draw = random.Random(9)
    words = [f"t{i}" for i in range(3000)]
    tests = [(i, " ".join(draw.sample(words, 30))) for i in range(20)] + [(20, None), (21, "too short")]
    docs = []
    for i, text in tests[:20]:
        own = text.split()
        own[5 + i % 3] = own[18] = "changed"
        docs.append((i, " ".join([*draw.sample(words, 50), *own, *draw.sample(words, 9)])))
        docs.append((100 + i, " ".join(draw.sample(words, 200))))
    items = spark.createDataFrame(tests, "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(20)]
    assert decontamination.contaminated(odd_docs, items).count() == 0
    assert decontamination.without_contaminated(odd_docs, items).count() == odd_docs.count()
    assert decontamination.contaminated(no_docs, items).count() == 0


def test_short_passages_are_found_with_every_change_that_may_be(spark):
    tests, docs, want = [], [], set()
    for n in range(5, 14):
        text = [f"q{n}x{i}" for i in range(n)]
        tests.append((n, " ".join(text)))
        for changed in itertools.chain.from_iterable(itertools.combinations(range(n), k) for k in range(4)):
            own = ["changed" if i in changed else w for i, w in enumerate(text)]
            if n - len(changed) >= 0.8 * n:
                want.add((len(docs), n))
            docs.append((len(docs), " ".join(["before", *own, "and", "after"])))
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(tests, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_a_phrase_that_many_test_passages_share_leads_to_true_matches_only(spark, monkeypatch):
    draw = random.Random(4)
    phrase = "which of these is".split()
    tests = [(i, [*phrase, *[f"t{draw.randrange(10**6)}" for _ in range(2 + i % 12)]]) for i in range(120)]
    docs = [(i, ["so", *phrase, *[f"d{draw.randrange(10**6)}" for _ in range(12)]]) for i in range(120)]
    want = set()
    for i, text in tests[::3]:
        own = list(text)
        for place in draw.sample(range(len(own)), len(own) // 5 if len(own) < 13 else 2):
            own[place] = "changed"
        docs.append((1000 + i, ["before", *own, "after"]))
        want.add((1000 + i, i))
    docs.append((2000, tests[11][1][2:]))  # the document begins within the passage
    want.add((2000, 11))
    saved = []
    close = decontamination._close_matches
    monkeypatch.setattr(decontamination, "_close_matches", lambda *a: saved.append(close(*a).distinct().count()) or close(*a))
    found = decontamination.contaminated(*[
        spark.createDataFrame([(i, " ".join(t)) for i, t in rows], f"{key} long, text string") for key, rows in (("doc_id", docs), ("item_id", tests))])
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want
    assert 0 < saved[0] <= len(want)
