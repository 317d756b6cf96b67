"""Learned scores, judged on documents that nothing was learned from."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faretrail.llm import language, quality, queries, toxicity


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.1"


def _held_out(spark, source, query, label):
    table, name = label.split(".")
    known = spark.read.parquet(f"{source}/{table}.parquet").select("doc_id", F.col(name).alias("truth"))
    return query(spark, source).where("held_out").join(known, "doc_id").where("truth is not null").toPandas()


def test_language_is_told_on_held_out_documents(spark, source):
    rows = _held_out(spark, source, queries.document_languages, "documents.lang")
    assert (rows["lang_pred"] == rows["truth"]).mean() > 0.97
    assert rows["accepted"].mean() > 0.99


def test_quality_is_told_on_held_out_documents(spark, source):
    rows = _held_out(spark, source, queries.quality_scores, "labels.quality")
    assert (rows["predicted"] == rows["truth"]).mean() > 0.95


def test_toxicity_is_told_on_held_out_documents(spark, source):
    rows = _held_out(spark, source, queries.toxicity_scores, "labels.toxic")
    assert (rows["predicted"] == rows["truth"]).mean() > 0.93


def _made_up_texts(letters, texts, words, seed=1):
    """Texts of five-letter words drawn from `letters`, made up for the tests."""
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(letters, k=5)) for _ in range(words)) for _ in range(texts)]


def test_languages_that_share_a_script_are_told_apart(spark):
    scripts = {"a": "\u0430\u0431\u0432\u0433\u0434", "b": "\u0437\u0438\u043a\u043b\u043c", "c": "\u0e01\u0e02\u0e04", "d": "\u0e07\u0e08\u0e09"}
    rows = [(name, t) for name, letters in scripts.items() for t in _made_up_texts(letters, 20, 60)]
    models = language.train(spark.createDataFrame(rows, "lang string, text string"))
    for name, letters in scripts.items():
        names, _, accepted = models.judge(_made_up_texts(letters, 10, 60, seed=2))
        assert names == [name] * 10 and accepted.all()


def test_every_language_rejects_what_is_unlike_its_documents(spark):
    rows = [("long", t) for t in _made_up_texts("abcde", 300, 60)] + [("short", t) for t in _made_up_texts("klmno", 30, 10)]
    models = language.train(spark.createDataFrame(rows, "lang string, text string"))
    assert np.isfinite(models.limits).all()
    texts = [_made_up_texts(letters, 1, 60, seed=2)[0] for letters in ("abcde", "klmno", "abxyz", "klxyz")]
    names, _, accepted = models.judge(texts)
    assert names == ["long", "short"] * 2 and accepted.tolist() == [True, True, False, False]


def test_short_and_rare_insults_count(spark):
    draw = random.Random(4)
    words = " ".join(_made_up_texts("abcdefghijklmnop", 10, 30)).split()
    # Mild insults stand in for toxic wording, made up for the test; the last is in 14 of 1,000 toxic texts.
    insults = ["git"] * 493 + ["prat"] * 493 + ["blockhead"] * 14

    def text(*more):
        own = draw.choices(words, k=30)
        for word in more:
            own.insert(draw.randrange(len(own)), word)
        return " ".join(own)

    rows = [(i, text(w, w, w), 1) for i, w in enumerate(insults)] + [(i, text(), 0) for i in range(1000, 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs)
    for word in ("git", "prat", "blockhead"):
        assert (model.scores([text(word, word, word) for _ in range(200)]) > 0.5).mean() > 0.6
    assert (model.scores([text() for _ in range(200)]) < 0.5).mean() > 0.95


def test_ordinary_wording_lowers_a_score(spark):
    """Made-up texts: half of the ordinary ones thank somebody, toxic ones never do but for a mild insult."""
    draw = random.Random(8)
    words = " ".join(_made_up_texts("abcdefghijklmnop", 10, 30)).split()

    def text(*more):
        own = draw.choices(words, k=30)
        for word in more:
            own.insert(draw.randrange(len(own)), word)
        return " ".join(own)

    rows = [(i, text(*draw.choice([(), ("blockhead",)])), 1) for i in range(600)]
    rows += [(i, text(*draw.choice([(), ("grateful", "grateful")])), 0) for i in range(600, 1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs)
    plain = [text() for _ in range(200)]
    assert model.scores([f"{t} grateful grateful" for t in plain]).mean() < model.scores(plain).mean() - 0.1
    again = toxicity.train(docs.repartition(7), docs)
    assert (model.scores(plain) == again.scores(plain)).all()


def test_odd_texts_get_a_score(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(10)], "doc_id long, quality int, toxic int")
    models = language.train(odd_docs)
    rows = {r["doc_id"]: r["language"] for r in language.identify(odd_docs, models).collect()}
    assert len(rows) == odd_docs.count()
    assert [rows[i]["lang_pred"] for i in (0, 1, 2, 4)] == ["und"] * 4 and rows[3]["lang_pred"] == "en"
    for learn, apply in ((quality.train, quality.quality_of), (toxicity.train, toxicity.toxicity_of)):
        for docs in (odd_docs, no_docs):
            model = learn(docs, labels)
            scores = [r[0] for r in odd_docs.select(apply(spark, model, F.col("text"))).collect()]
            assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert language.identify(odd_docs, language.train(no_docs)).where("language.lang_pred != 'und'").count() == 0
