"""Prepares a folder's `documents` for training, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is written as
Parquet and read again for the next. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm import decontamination, language, packing, private_data, simhash
from faretrail.llm.text import read_table
from faretrail.session import scratch_path


def in_a_known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that read like none of the corpus's languages."""
    models = language.train(docs)
    return language.identify(docs, models, into="_language").where("_language.accepted").drop("_language")


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-copies."""
    return simhash.keep_first_copies(docs, shingle=3, max_bits=3)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark text."""
    return decontamination.without_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def without_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; the character count follows."""
    return private_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Give every piece of the documents' tokens its place in sequences of 1024."""
    pieces = packing.tokenized_pieces(docs, length=1024)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=1024)


STAGES = [
    ("language", in_a_known_language),
    ("near copies", one_of_each_near_copy),
    ("decontamination", without_benchmark_passages),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to `documents` of `source_dir`; results between stages go to the shared work folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        out = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, source_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return STAGES[-1][1](spark, docs, source_dir)
