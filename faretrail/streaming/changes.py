"""Structured Streaming jobs over the change feed.

The feed arrives as files in a folder and delivers each change at least once, in
no order that a job relies on. Every job:

* reads the folder as a file stream with the declared schema and keeps its
  progress in a checkpoint folder, so a restarted job resumes where it stopped;
* counts a change once however late its copies arrive: the ids of accepted
  changes are kept by batch, and a batch is compared with those of earlier
  batches within its own range of ids, so the lookup skips files;
* writes each micro-batch under its batch id (a replayed batch rewrites what it
  wrote before), so a stop between writing and committing loses or repeats nothing.

`trigger="available_now"` processes everything present and stops, which suits
scheduled runs; a number of seconds keeps the job running at that interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faretrail.operators.changes import APPLY_BOOKING_CHANGES_SQL, merge_winners, winning_changes
from faretrail.operators.reference_sql import with_bookings
from faretrail.schema import CHANGE_COLUMNS, CHANGE_SCHEMA, STAGING_COLUMNS
from faretrail.session import work_dir

def change_files(spark: SparkSession, source: str, file_pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files landing in the folder `source` (optionally only names matching `file_pattern`)."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(writer, checkpoint: str, trigger: str | int) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(trigger)} seconds")
    return writer.start()


def _overwrite_partition(df: DataFrame, path: str, column: str) -> None:
    """Write `df` replacing only the partitions of `column` it holds (idempotent replays)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


SEEN_SCHEMA = "change_id long, batch_id long"


def _prepare(spark: SparkSession, path: str, schema: str | T.StructType) -> None:
    """Make sure that a table written by batch can be read before its first batch."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)


def _accept(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The changes of a batch that no earlier batch accepted, one row each; their ids are added to `seen`."""
    spark = batch.sparkSession
    first, last = batch.agg(F.min("change_id"), F.max("change_id")).first()
    earlier = spark.read.schema(SEEN_SCHEMA).parquet(seen).where(
        (F.col("batch_id") != batch_id) & F.col("change_id").between(F.lit(first), F.lit(last)))
    fresh = batch.dropDuplicates(["change_id"]).join(earlier.select("change_id"), "change_id", "left_anti").checkpoint(eager=True)
    _overwrite_partition(fresh.select("change_id").withColumn("batch_id", F.lit(batch_id)), seen, "batch_id")
    return fresh


def stream_changes_to_table(spark: SparkSession, source: str, table: str, checkpoint: str,
                            trigger: str | int = "available_now",
                            max_files_per_trigger: int | None = None,
                            file_pattern: str | None = None) -> StreamingQuery:
    """Append each distinct change once to a Parquet changes table (see read_changes_table)."""
    work_dir(spark)
    _prepare(spark, f"{table}/seen", SEEN_SCHEMA)
    _prepare(spark, f"{table}/changes", T.StructType([*CHANGE_SCHEMA.fields, T.StructField("batch_id", T.LongType())]))

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = _accept(batch, batch_id, f"{table}/seen")
        _overwrite_partition(fresh.withColumn("batch_id", F.lit(batch_id)), f"{table}/changes", "batch_id")

    stream = change_files(spark, source, file_pattern, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def read_changes_table(spark: SparkSession, table: str) -> DataFrame:
    """The changes kept by stream_changes_to_table."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{table}/changes").select(*CHANGE_COLUMNS)


def stream_hourly_status_changes(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 trigger: str | int = "available_now", max_delay: str = "24 hours",
                                 max_files_per_trigger: int | None = None,
                                 file_pattern: str | None = None) -> StreamingQuery:
    """Count changes per commit hour and resulting status, ignoring those more than `max_delay` late.

    A change counts when it arrived at most `max_delay` after its commit, whatever
    else has arrived by then. Each batch writes the counts of the changes it
    accepted; read_hourly_status_changes adds them up.
    """
    work_dir(spark)
    _prepare(spark, f"{table}/seen", SEEN_SCHEMA)
    _prepare(spark, f"{table}/counts", HOURLY_SCHEMA)
    stream = change_files(spark, source, file_pattern, max_files_per_trigger).where(
        F.col("received_at") <= F.col("changed_at") + F.expr(f"INTERVAL {max_delay}"))

    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "changed_at").alias("window_start")
        counts = _accept(batch, batch_id, f"{table}/seen").groupBy(hour, "booking_status").agg(F.count(F.lit(1)).alias("n_changes"))
        _overwrite_partition(counts.withColumn("batch_id", F.lit(batch_id)), f"{table}/counts", "batch_id")

    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


HOURLY_SCHEMA = "window_start timestamp, booking_status string, n_changes long, batch_id long"


def read_hourly_status_changes(spark: SparkSession, table: str) -> DataFrame:
    """The count of every hour and status over all batches of stream_hourly_status_changes."""
    counts = spark.read.schema(HOURLY_SCHEMA).parquet(f"{table}/counts")
    return counts.groupBy("window_start", "booking_status").agg(F.sum("n_changes").alias("n_changes"))


def stream_route_cancellations(spark: SparkSession, source: str, bookings: DataFrame, table: str,
                               checkpoint: str, trigger: str | int = "available_now",
                               max_files_per_trigger: int | None = None,
                               file_pattern: str | None = None) -> StreamingQuery:
    """Per route, changes that cancel a booking or mark it a no-show, from the stream joined with bookings.

    Each change meets every distinct route of its booking. The routes are saved
    when the job starts; each batch writes the counts of the changes it accepted,
    and read_route_cancellations adds them up.
    """
    work_dir(spark)
    routes = bookings.select("booking_id", "route_code").distinct().checkpoint(eager=True)
    _prepare(spark, f"{table}/seen", SEEN_SCHEMA)
    _prepare(spark, f"{table}/counts", ROUTE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (
            _accept(batch, batch_id, f"{table}/seen").where("op = 'update'").join(routes, "booking_id").groupBy("route_code")
            .agg(F.count_if(F.col("booking_status") == "Cancelled").alias("n_cancelled"),
                 F.count_if(F.col("booking_status") == "No Show").alias("n_no_show"))
        )
        _overwrite_partition(counts.withColumn("batch_id", F.lit(batch_id)), f"{table}/counts", "batch_id")

    stream = change_files(spark, source, file_pattern, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


ROUTE_SCHEMA = "route_code string, n_cancelled long, n_no_show long, batch_id long"


def read_route_cancellations(spark: SparkSession, table: str) -> DataFrame:
    """The counts of every route over all batches of stream_route_cancellations."""
    counts = spark.read.schema(ROUTE_SCHEMA).parquet(f"{table}/counts")
    return counts.groupBy("route_code").agg(F.sum("n_cancelled").alias("n_cancelled"), F.sum("n_no_show").alias("n_no_show"))


def bucket_of(booking_id, buckets: int) -> F.Column:
    """The bucket of a booking: a hash of its id modulo the bucket count.

    It is the hash that a join on booking_id deals rows out by. With as many shuffle partitions as buckets, or a
    multiple or divisor of them, a bucket's rows come out of the join together.
    """
    return F.pmod(F.hash(booking_id), F.lit(buckets)).cast("long")


BUCKETS = 64
WINNERS_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields, T.StructField("bucket", T.LongType(), True)])


def _by_bucket(df: DataFrame) -> DataFrame:
    """Rows of a bucket together, a large bucket over several tasks and files, small ones sharing a task."""
    return df.hint("rebalance", "bucket")


def start_merge_target(bookings: DataFrame, base: str, table: str, winners: str, buckets: int = BUCKETS) -> None:
    """Lay down the starting bookings, bucketed by booking_id, as base and as the live table."""
    spark = bookings.sparkSession
    bucketed = _by_bucket(bookings.withColumn("bucket", bucket_of(F.col("booking_id"), buckets)))
    bucketed.write.mode("overwrite").partitionBy("bucket").parquet(base)
    spark.read.parquet(base).write.mode("overwrite").partitionBy("bucket").parquet(table)
    empty = spark.createDataFrame([], WINNERS_SCHEMA)
    empty.write.mode("overwrite").partitionBy("bucket").parquet(winners)


def stream_merge_changes(spark: SparkSession, source: str, base: str, table: str, winners: str,
                         unknown: str, checkpoint: str, trigger: str | int = "available_now",
                         max_files_per_trigger: int | None = None,
                         file_pattern: str | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Merge the change feed into the bookings table batch by batch.

    The table is bucketed by booking_id. A batch touches only the buckets of
    the bookings it changes: it folds its winning changes into the per-booking
    winners kept so far (the newer of the two wins, so an older change that
    arrives late cannot overwrite a newer one, and a redelivered change has no
    effect), then rebuilds those buckets from the starting bookings and the
    winners. Rebuilding from the start makes a replayed batch harmless.
    Changes naming no booking are written to `unknown` under their batch id.
    """
    work_dir(spark)
    stream = change_files(spark, source, file_pattern, max_files_per_trigger).select(*CHANGE_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The steps below read the batch three times; saving it reads its files once.
        batch = batch.dropDuplicates(["change_id"]).checkpoint(eager=True)
        incoming = winning_changes(batch).withColumn("bucket", bucket_of(F.col("booking_id"), buckets))
        touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
        if not touched:
            return
        in_touched = F.col("bucket").isin(touched)
        known = spark.read.parquet(base).where(in_touched)
        unknown_changes = batch.join(known.select("booking_id").distinct(), "booking_id", "left_anti")
        _overwrite_partition(unknown_changes.withColumn("batch_id", F.lit(batch_id)), unknown, "batch_id")
        so_far = spark.read.schema(WINNERS_SCHEMA).parquet(winners).where(in_touched)
        combined = (
            winning_changes(so_far.drop("bucket").unionByName(incoming.drop("bucket")))
            .withColumn("bucket", bucket_of(F.col("booking_id"), buckets))
            .transform(_by_bucket)
            .checkpoint(eager=True)
        )
        rebuilt = merge_winners(known, combined).withColumn("bucket", bucket_of(F.col("booking_id"), buckets))
        # A row without a booking keeps a bucket whose last booking was deleted from staying as it was.
        marks = spark.createDataFrame([(b,) for b in touched], "bucket long")
        rebuilt = rebuilt.unionByName(marks, allowMissingColumns=True)
        _overwrite_partition(combined, winners, "bucket")
        _overwrite_partition(rebuilt, table, "bucket")

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, trigger)


def read_merged_bookings(spark: SparkSession, table: str) -> DataFrame:
    """The live bookings table kept by stream_merge_changes."""
    return spark.read.parquet(table).where("booking_id is not null").select(*STAGING_COLUMNS)


# Reference SQL (DuckDB): the final tables of the streams, computed in one batch.
_DISTINCT_CHANGES_SQL = (
    "SELECT DISTINCT change_id, booking_id, op, booking_status, seats_booked, total_fare, trip_rating, "
    "CAST(changed_at AS TIMESTAMP) AS changed_at, CAST(received_at AS TIMESTAMP) AS received_at FROM booking_changes"
)
STREAM_CHANGES_TO_TABLE_SQL = _DISTINCT_CHANGES_SQL
STREAM_HOURLY_STATUS_CHANGES_SQL = (
    "SELECT date_trunc('hour', changed_at) AS window_start, booking_status, count(*) AS n_changes FROM ("
    + _DISTINCT_CHANGES_SQL + ") WHERE received_at <= changed_at + INTERVAL 24 HOUR GROUP BY 1, 2"
)
STREAM_ROUTE_CANCELLATIONS_SQL = with_bookings(
    "SELECT r.route_code, count(*) FILTER (WHERE c.booking_status = 'Cancelled') AS n_cancelled, "
    "count(*) FILTER (WHERE c.booking_status = 'No Show') AS n_no_show FROM (" + _DISTINCT_CHANGES_SQL + ") c "
    "JOIN (SELECT DISTINCT booking_id, route_code FROM bookings) r ON c.booking_id = r.booking_id "
    "WHERE c.op = 'update' GROUP BY r.route_code"
)
STREAM_MERGE_CHANGES_SQL = APPLY_BOOKING_CHANGES_SQL
