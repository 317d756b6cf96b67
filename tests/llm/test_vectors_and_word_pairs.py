"""Centroid clustering and the word-pair model against plain versions of the same."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from faretrail.llm import clustering, language_model


def _clusters(rows, k, rounds, size):
    kept = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    vectors = np.array([v for _, v in kept], np.int64)
    centroids = vectors[:k]
    for turn in range(rounds + 1):
        squares = ((vectors[:, None] - centroids) ** 2).sum(2)
        own = squares.argmin(1)
        if turn < rounds:
            centroids = np.stack([vectors[own == j].sum(0) // (own == j).sum() if (own == j).any() else c for j, c in enumerate(centroids)])
    return sorted(zip((i for i, _ in kept), own.tolist(), squares.min(1).tolist(), strict=True))


def test_clusters_match_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK", 50)
    monkeypatch.setattr(clustering, "BUCKET_VECTORS", 200)
    draw = random.Random(2)
    rows = [(i, [draw.choice([-1, 0, 0.5]) + draw.gauss(0, 0.3) for _ in range(4)]) for i in range(600)]
    # Odd vectors: null, empty, too short, undefined, infinite, with a null, repeated often.
    rows += [(600, None), (601, []), (602, [1.0] * 3), (603, [math.nan] * 4), (604, [math.inf] * 4), (605, [None, 1.0, 1.0, 1.0])]
    rows += [(700 + i, [0.25] * 4) for i in range(100)] + [(5, [1.0, 2.0, 3.0, 4.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(3)
    found = clustering.cluster(table, k=5, rounds=6, size=4)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found.collect()) == _clusters(rows, 5, 6, 4)
    assert found.select("inertia").first()[0] == found.agg(F.sum("distance")).first()[0]
    assert clustering.cluster(table.where("false"), k=5, size=4).count() == 0
    assert {r["cluster"] for r in clustering.cluster(table.where("vec_id = 7"), k=5, size=4).collect()} == {0}


def _tokens(text):
    return [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + ["</s>"]


def _discounts(counts):
    n = [sum(v == k for v in counts.values()) for k in (1, 2, 3, 4)]
    base = n[0] / (n[0] + 2 * n[1])
    return [0] + [min(max(k - (k + 1) * base * n[k] / n[k - 1] if n[k - 1] else k / 2, 0.1), k) for k in (1, 2, 3)]


def test_word_pair_scores_match_a_plain_model(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "BYTES_PER_FILE", 2_000)
    monkeypatch.setattr(language_model, "TOKENS_AT_ONCE", 300)
    draw = random.Random(6)
    words = [f"W{int(draw.paretovariate(0.7))}É" for _ in range(6_000)]
    texts = [" ".join(words[i : i + draw.randint(0, 60)]) for i in range(0, 6_000, 40)] + [r["text"] for r in odd_docs.collect()]
    train, pairs = Counter(), Counter()
    for text in texts[::2]:
        own = _tokens(text)
        train.update(own)
        pairs.update(zip(["<s>", *own], own))
    follows = Counter(b for _, b in pairs)
    low, high = _discounts(follows), _discounts(pairs)
    total, left = Counter(), Counter()
    for (a, _), n in pairs.items():
        total[a] += n
        left[a] += high[min(n, 3)]
    shared = sum(low[min(n, 3)] for n in follows.values()) / len(pairs) / (len(train) + 1)

    def chance(a, b):
        alone = max(follows[b] - low[min(follows[b], 3)], 0) / len(pairs) + shared
        return (max(pairs[a, b] - high[min(pairs[a, b], 3)], 0) + left[a] * alone) / total[a] if a in total else alone

    assert abs(sum(chance("<s>", w) for w in [*train, "never met"]) - 1) < 1e-9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    model = language_model.train(docs.where("doc_id % 2 = 0"))
    assert (model.tokens, model.vocabulary, model.pairs) == (sum(train.values()), len(train), len(pairs))
    for row in docs.select("text", language_model.score_of(model, F.col("text")).alias("s")).collect():
        own, found = _tokens(row["text"]), row["s"]
        assert (found["n_tokens"], found["n_known"]) == (len(own), sum(w in train for w in own))
        assert math.isclose(found["score"], sum(math.log10(chance(a, b)) for a, b in zip(["<s>", *own], own)), rel_tol=1e-6)
        base = sum(math.log10((train[w] + 0.1) / (model.tokens + 0.1 * (len(train) + 1))) for w in own)
        assert math.isclose(found["base_score"], base, rel_tol=1e-6)
    empty = language_model.train(no_docs)
    assert empty.tokens == 0 and odd_docs.select(language_model.score_of(empty, F.col("text")).alias("s")).where("s.score > 0").count() == 0
