"""Loading depot exports incrementally as they land.

Export files land in a folder as tables of lines (file_name, line_no, line).
The job reads the folder as a file stream: the stream's checkpoint remembers
which landed files are loaded, so each run takes only new files and a restart
resumes where it stopped. Each micro-batch parses its lines, cleans and types
the parsed rows, and appends them to the bookings table under its batch id,
overwriting that batch's earlier output if the batch is replayed after a stop,
so no line is lost or loaded twice. Lines that do not parse go to the
quarantine the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faretrail.operators.cleaning import clean_bookings
from faretrail.schema import EXPORT_LINE_SCHEMA
from faretrail.sources.exports import parse_export_lines_from_split, split_export_lines

KEY = ("file_name", "line_no")


def land_and_clean_exports(spark: SparkSession, landing: str, out: str, quarantine: str, checkpoint: str,
                           trigger: str | int = "available_now", file_pattern: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the incremental load of landed export lines into typed bookings."""
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing)

    def load(batch: DataFrame, batch_id: int) -> None:
        split = split_export_lines(batch).checkpoint(eager=True)
        rows, rejected = parse_export_lines_from_split(split)
        typed = clean_bookings(rows, carry=KEY)
        for df, path in ((typed, out), (rejected, quarantine)):
            (
                df.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(trigger)} seconds")
    return writer.start()


def read_loaded_bookings(spark: SparkSession, out: str) -> DataFrame:
    """The typed bookings loaded so far, keyed by file_name and line_no."""
    return spark.read.parquet(out).drop("batch_id")


# Reference SQL is not given: the CSV parsing has no plain-SQL statement; tests
# compare the stream with the batch parse and clean of the same lines instead.
