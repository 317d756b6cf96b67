"""Each operation applied to the tables of a folder: `documents`, `labels`, `pages`, `benchmark`.

Every function takes (spark, source_dir) and returns one row per document, page or piece.
Models are learned from one part of the documents and scored on all; `held_out` marks
the rows that nothing was learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm import clustering, decontamination, language, language_model, packing, private_data, quality, repeats, simhash, toxicity, url_rules
from faretrail.llm.text import fold, read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark text, with the text and how well they agree."""
    return decontamination.contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a document is good text; 1 is predicted from 0.3 on, as losing good text costs more."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    model = quality.train(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality.quality_of(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def private_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data per document: counts per kind, all spans, and a digest of those of the four base kinds."""
    found = private_data.find_private_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    spans = F.col("private_data")
    base = F.filter(spans, lambda s: s["kind"] < len(private_data.BASE_KINDS))

    def count(kind: int):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(private_data.BASE_KINDS)],
                        F.sha2(private_data.span_list(base).cast("binary"), 256).alias("base_sha256"),
                        private_data.span_list(spans).alias("spans"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the least id among its near-copies."""
    groups = simhash.near_copies(read_table(spark, source_dir, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, source_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words or more, and a digest of the rest."""
    return repeats.remove_repeats(read_table(spark, source_dir, "documents"), window=20).select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, source_dir, "documents")
    models = language.train(docs.where(fold("doc_id", 4) != 2))
    return language.identify(docs.select("doc_id", "text"), models).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "language.lang_pred", "language.score", "language.accepted")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 1024, with a checksum of each piece's ids."""
    pieces = packing.tokenized_pieces(read_table(spark, source_dir, "documents"), length=1024)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=1024)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a document is toxic."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    model = toxicity.train(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity_of(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document is under a model of word pairs, learned from nine tenths of the documents."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = language_model.train(docs.where(fold("doc_id", 10) != 0))
    scored = docs.withColumn("_s", language_model.score_of(model, F.col("text")))
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "_s.n_tokens", "_s.n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "_s.base_score", "_s.score")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest of eight centroids for every complete vector of 64 components, after ten rounds."""
    return clustering.cluster(read_table(spark, source_dir, "embeddings"), k=8, rounds=10, size=64, seed=3)
