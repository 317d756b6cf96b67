"""Revenue and seats per route, kept current from the change feed.

A change only moves the figures by what its booking counted before and counts now. So each
batch looks up the bookings it names alone, takes their old share from the saved figures and
adds the new one. The winning change of every booking is kept by batch: a redelivered or
older change wins nothing and moves nothing, and a batch that runs again writes the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faretrail.operators.changes import APPLY_BOOKING_CHANGES_SQL, merge_winners, winning_changes
from faretrail.schema import CHANGE_COLUMNS, CHANGE_SCHEMA
from faretrail.session import work_dir
from faretrail.streaming.changes import _overwrite_partition, _start, change_files

# Besides the sums, how many values they hold: a sum of none is null, not zero.
FIGURES = ("trips", "seats", "n_seats", "revenue", "n_revenue")
FIGURES_SCHEMA = "route_code string, trips long, seats long, n_seats long, revenue decimal(38,2), n_revenue long, batch_id long"
WINNERS_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def _figures(bookings: DataFrame, sign: int = 1) -> DataFrame:
    counted = bookings.where("booking_status = 'Completed'").groupBy("route_code").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("seats_booked"), F.lit(0)).alias("seats"), F.count("seats_booked").alias("n_seats"),
        F.coalesce(F.sum("total_fare"), F.lit(0)).cast("decimal(38,2)").alias("revenue"), F.count("total_fare").alias("n_revenue"))
    return counted.select("route_code", *[(F.col(c) * sign).alias(c) for c in FIGURES])


def _latest(figures: DataFrame) -> DataFrame:
    last = figures.agg(F.max("batch_id")).first()[0]
    return figures.where(F.col("batch_id") == last).select("route_code", *FIGURES)


def start_route_revenue(bookings: DataFrame, table: str) -> None:
    """Lay down the starting bookings and their figures in the new folder `table`."""
    spark = bookings.sparkSession
    bookings.write.parquet(f"{table}/bookings")
    start = _figures(spark.read.parquet(f"{table}/bookings")).withColumn("batch_id", F.lit(-1))
    start.write.partitionBy("batch_id").parquet(f"{table}/figures")
    spark.createDataFrame([], WINNERS_SCHEMA).write.partitionBy("batch_id").parquet(f"{table}/winners")


def stream_route_revenue(spark: SparkSession, source: str, table: str, checkpoint: str, trigger: str | int = "available_now",
                         max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> StreamingQuery:
    """Keep the figures of `start_route_revenue` current; each batch saves all routes' figures under its id."""
    work_dir(spark)
    stream = change_files(spark, source, file_pattern, max_files_per_trigger).select(*CHANGE_COLUMNS)

    def update(batch: DataFrame, batch_id: int) -> None:
        incoming = winning_changes(batch).checkpoint(eager=True)
        named = incoming.select("booking_id")
        earlier = F.col("batch_id") < batch_id
        kept = spark.read.schema(WINNERS_SCHEMA).parquet(f"{table}/winners").where(earlier).drop("batch_id").join(named, "booking_id", "left_semi")
        before = winning_changes(kept).checkpoint(eager=True)
        after = winning_changes(before.unionByName(incoming)).checkpoint(eager=True)
        rows = spark.read.parquet(f"{table}/bookings").join(named, "booking_id", "left_semi")
        figures = _latest(spark.read.schema(FIGURES_SCHEMA).parquet(f"{table}/figures").where(earlier))
        moved = figures.unionByName(_figures(merge_winners(rows, before), -1)).unionByName(_figures(merge_winners(rows, after)))
        current = moved.groupBy("route_code").agg(*[F.sum(c).cast("decimal(38,2)" if c == "revenue" else "long").alias(c) for c in FIGURES])
        _overwrite_partition(after.withColumn("batch_id", F.lit(batch_id)), f"{table}/winners", "batch_id")
        _overwrite_partition(current.withColumn("batch_id", F.lit(batch_id)), f"{table}/figures", "batch_id")

    return _start(stream.writeStream.foreachBatch(update), checkpoint, trigger)


def read_route_revenue(spark: SparkSession, table: str) -> DataFrame:
    """The current figures of every route with a completed booking: route_code, trips, total_seats, total_revenue."""
    latest = _latest(spark.read.schema(FIGURES_SCHEMA).parquet(f"{table}/figures"))
    return latest.where("trips > 0").select("route_code", "trips", F.when(F.col("n_seats") > 0, F.col("seats")).alias("total_seats"),
                                            F.when(F.col("n_revenue") > 0, F.col("revenue")).cast("decimal(22,2)").alias("total_revenue"))


# Reference SQL (DuckDB): a full recount over the bookings with all changes applied.
STREAM_ROUTE_REVENUE_SQL = (
    "SELECT route_code, count(*) AS trips, CAST(sum(seats_booked) AS BIGINT) AS total_seats, CAST(sum(total_fare) AS DECIMAL(22,2)) AS total_revenue "
    "FROM (" + APPLY_BOOKING_CHANGES_SQL + ") WHERE booking_status = 'Completed' GROUP BY route_code"
)
