"""Writing the bookings table in a layout that lets filtered reads skip data.

* Split by booking_status into folders, so a status filter reads one folder. The folder
  is named for the status after an underscore, which tells an empty status from NULL;
  readers take booking_status from the folder's name.
* Within each status, every file gets a run of dates and is sorted on departure_date
  then route_code, so its Parquet min/max statistics let date and route filters skip
  files and row groups. A date with more rows than a file's share is dealt out by route.
* Bloom filters on driver_name, payment_method, vehicle_type and passenger_city
  let equality filters on those skip row groups that cannot hold the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.schema import BOOKING_SCHEMA, STAGING_COLUMNS
from faretrail.operators import reference_sql as q

STATUS = "booking_status"
FOLDER = "status"
SORT_COLUMNS = ("departure_date", "route_code")
BLOOM_COLUMNS = ("driver_name", "payment_method", "vehicle_type", "passenger_city")


def _with_file_number(rows: DataFrame, n: int) -> DataFrame:
    """Add `_file`, from 0 to n - 1: in order of status and date, each file is filled with its share of the rows.

    The shares come from a count per status and date, for which only these two columns are read and cleaned. Range
    partitioning would compute whole rows twice, as it samples them first.
    """
    counts = rows.groupBy(FOLDER, "departure_date").agg(F.count(F.lit(1)).alias("_n"))
    share = F.ceil(F.sum("_n").over(Window.partitionBy()) / n)
    before = F.sum("_n").over(Window.orderBy(FOLDER, "departure_date")) - F.col("_n")
    dates = counts.select(
        F.col(FOLDER).alias("_status"), F.col("departure_date").alias("_date"),
        F.floor(before / share).alias("_first"), F.ceil(F.col("_n") / share).alias("_files"),
    )
    placed = rows.join(F.broadcast(dates), F.col(FOLDER).eqNullSafe(F.col("_status")) & F.col("departure_date").eqNullSafe(F.col("_date")), "left")
    number = (F.col("_first") + F.pmod(F.hash("route_code"), F.col("_files"))) % n
    return placed.withColumn("_file", number.cast("int")).drop("_status", "_date", "_first", "_files")


def write_bookings_layout(bookings: DataFrame, path: str, num_files: int | None = None,
                          max_records_per_file: int = 2_000_000) -> None:
    """Write typed bookings to `path`, split by status and clustered on date and route."""
    spark = bookings.sparkSession
    n = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(FOLDER).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in SORT_COLUMNS]]
    writer = (
        _with_file_number(bookings.withColumn(FOLDER, F.concat(F.lit("_"), STATUS)).drop(STATUS), n)
        .repartitionById(n, "_file")
        .drop("_file")
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .partitionBy(FOLDER)
        .option("maxRecordsPerFile", max_records_per_file)
    )
    for c in BLOOM_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def read_bookings_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read the laid-out table back with the booking schema and column order."""
    stored = T.StructType([f for f in BOOKING_SCHEMA.fields if f.name != STATUS]).add(FOLDER, "string")
    laid_out = spark.read.schema(stored).parquet(path)
    return laid_out.withColumn(STATUS, F.expr(f"substring({FOLDER}, 2)")).select(*STAGING_COLUMNS)


def layout_report(spark: SparkSession, path: str) -> DataFrame:
    """Per status folder: rows and departure date range."""
    return (
        read_bookings_layout(spark, path)
        .groupBy(STATUS)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("departure_date").alias("min_date"),
            F.max("departure_date").alias("max_date"),
        )
    )


# Reference SQL (DuckDB): what the written layout holds, over the raw tables.
WRITE_BOOKINGS_LAYOUT_SQL = q.with_bookings("SELECT * FROM bookings")
LAYOUT_REPORT_SQL = q.with_bookings(
    "SELECT booking_status, count(*) AS n_rows, min(departure_date) AS min_date, max(departure_date) AS max_date "
    "FROM bookings GROUP BY booking_status"
)
