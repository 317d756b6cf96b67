"""Private data, URL rules and packing."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faretrail.llm import packing, private_data, url_rules

# Addresses and numbers made up for the test.
SAMPLES = {
    "a@b.com_x@y.org, mail": "email:0:7,email:7:15",
    "10.0.0.256 1.2.3.4 5.6.7.8.9.10.11.12": "ip:11:18,ip:19:26,ip:27:37",
    "card 4012-8888 8888 1881, not 4012888888881882": "card:5:24",
    "+1 (017) 555-7713 call 017 555 7713 or +49": "phone:0:17,local_phone:23:35",
    "017 555 7713": "",
    "IBAN DE89 3704 0044 0532 0130 00 AND": "iban:5:32",
    "\u00e9\U0001f600 a@b.c.d": "email:3:10",
    "1" * 30_000: "",
    "a.b" * 3_000 + "@x.yz": "email:0:9005",
}


def test_private_data_is_found_and_redacted(spark, odd_docs):
    docs = spark.createDataFrame(list(enumerate(SAMPLES)), "doc_id long, text string")
    found = private_data.find_private_data(docs).select("text", private_data.span_list(F.col("private_data")).alias("spans"))
    assert {r["text"]: r["spans"] for r in found.collect()} == SAMPLES
    clean = {r["doc_id"]: r["text"] for r in private_data.redact(docs).collect()}
    assert clean[0] == "[email][email], mail" and clean[6] == "\u00e9\U0001f600 [email]" and clean[4] == "017 555 7713"
    assert sorted(private_data.redact(odd_docs).collect(), key=str) == sorted(odd_docs.collect(), key=str)


def _verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
    fit = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fit, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules_match_brute_force(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("a.com", "/x/y", "allow"), ("b.a.com", "/", "block"), ("net", "/de", "block")]
    urls = [f"{s}{h}{p}" for s in ("http://", "x://y://", "") for h in ("com", "A.com", "b.a.com", "c.b.a.com", "telecom", "n.net", "")
            for p in ("", "/", "/x/", "/x/yz?q=/", "/x", "/dex#/", "?/x/", "/" * 3_000)] + [None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, table).collect()}
    assert rows == {i: _verdict(u, rules) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages, table.where("false")).where("verdict != 'allow'").count() == 0


def test_plans_use_every_piece_and_little_room():
    draw = np.random.default_rng(2)
    for lengths in (draw.integers(1, 1025, 50_000), draw.integers(1, 200, 5_000), np.full(1_000, 300), np.array([1024]), np.array([], int)):
        histogram = np.bincount(lengths, minlength=1025)
        patterns, used = packing.plan(histogram, 1024), np.zeros(1025, int)
        for chosen, times in patterns:
            assert times > 0 and sum(chosen) <= 1024
            np.add.at(used, chosen, times)
        assert (used == histogram).all()
        if len(lengths) > 2_000:
            assert sum(t for _, t in patterns) <= 1.01 * lengths.sum() / 1024 + 1


def test_pieces_hold_the_tokens_and_fill_sequences(spark, odd_docs, no_docs, data_root):
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.tokenized_pieces(docs, length=256).withColumn("crc", F.crc32("ids")).drop("ids")
    rows = packing.pack(pieces, 256).toPandas()
    for doc in docs.collect():
        ids = np.array([*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        own = rows[rows["doc_id"] == doc["doc_id"]].sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 256).all()
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == c for s, n, c in zip(own["start"], own["length"], own["crc"], strict=True))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 256
    assert packing.pack(packing.tokenized_pieces(no_docs).drop("ids")).count() == 0


def _encoder():
    return packing._Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_remembered_words_give_the_ids_of_the_whole_text():
    # Texts made up for the test from parts that a tokenizer may join or keep apart.
    parts = [*" " * 8, *"\n\t\r\0'.,_5", "\u00a0", "\u3000", "\u0085", "\u201c", "\u00e9", "\u4e2d", "\U0001f600", "and", "Ab", "'ll", "<|endoftext|>"]
    draw, encoder = np.random.default_rng(5), _encoder()
    for _ in range(20):
        texts = ["".join(draw.choice(parts, n)) for n in draw.integers(0, 40, 300)]
        assert encoder.ids(texts) == [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_a_word_is_encoded_once_whatever_marks_follow_it(monkeypatch):
    encoder, encoded = _encoder(), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: encoded.extend(texts) or encode(texts))
    encoder.ids(["a river, a stone. a river; a stone\nand river! and stone?", "a river: (a stone)"])
    encoder.ids(["a stone, and a river.\nand stone"])
    assert "".join(encoded).count("river") == 1
