"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

ENGLISH = "the house water people under morning street where children small garden through winter bread window friend letter river light answer".split()
GERMAN = "das haus wasser menschen unter morgen strasse kinder klein garten durch winter brot fenster freund brief fluss licht antwort immer".split()


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    draw = random.Random(2)

    def prose(words: list[str], n: int = 60) -> str:
        return " ".join(draw.choice(words) for _ in range(n))

    texts = {i: (prose(ENGLISH), "en") for i in range(60)} | {i: (prose(GERMAN), "de") for i in range(60, 120)}
    passage = prose(ENGLISH, 20)
    unreadable = {200: (None, "en"), 201: ("", "de"), 202: ("!!! 123 ---", None), 203: (prose(["ψξφ", "xqzvkj", "ωζθχ"]), None)}
    copies = {300: (texts[7][0].upper(), "en"), 301: (texts[7][0], "en"), 302: (texts[70][0] + " ", None)}
    tested = {400: (f"{prose(ENGLISH, 30)} {passage} {prose(ENGLISH, 30)}", "en")}
    # An invented address and a card number reserved for trials.
    private = {500: (f"{prose(ENGLISH, 30)} ann.example@example.com {prose(ENGLISH, 30)} 4111 1111 1111 1111", "en")}
    everything = texts | unreadable | copies | tested | private
    rows = [(i, text, lang, "made up", len(text or "")) for i, (text, lang) in everything.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, docs, dropped = set(everything), documents, [unreadable, copies, tested, {}]
    for (name, stage), gone in zip(corpus_pipeline.STAGES, dropped, strict=False):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept -= set(gone)
        assert docs.columns == documents.columns and sorted(r["doc_id"] for r in docs.collect()) == sorted(kept), name
    after = {r["doc_id"]: r for r in docs.collect()}
    assert all(after[i]["text"] == texts[i][0] for i in texts)
    assert "example.com" not in after[500]["text"] and "4111" not in after[500]["text"] and after[500]["n_chars"] == len(after[500]["text"])

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {p["doc_id"] for p in pieces} == kept
    filled: dict = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 1024
