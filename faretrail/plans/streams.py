"""Streaming jobs run to completion over a folder of source tables.

Each function streams the change feed found in `source_dir`, writes under the
session's shared working folder and returns the final table read back. The
stream functions in faretrail.streaming take explicit locations for scheduled
or continuous runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretrail.plans import reports
from faretrail.session import scratch_path
from faretrail.sources.staging import table_path
from faretrail.streaming import changes as streams
from faretrail.streaming import departures
from faretrail.streaming import exports as export_streams
from faretrail.streaming import revenue as revenue_streams


def _files(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream for a table, and the file name to keep to if the table is a single file.

    Spark streams folders. A table that is a folder of part files is streamed whole; a missing table is an error.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(source_dir, name), None) if status.isDirectory() else (source_dir, f"{name}.parquet")


def stream_changes_to_table(spark: SparkSession, source_dir: str) -> DataFrame:
    table = scratch_path(spark, "changes-table")
    feed, files = _files(spark, source_dir, "booking_changes")
    streams.stream_changes_to_table(spark, feed, table, scratch_path(spark, "ckpt"), file_pattern=files).awaitTermination()
    return streams.read_changes_table(spark, table)


def stream_hourly_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    table = scratch_path(spark, "hourly-status")
    feed, files = _files(spark, source_dir, "booking_changes")
    query = streams.stream_hourly_status_changes(spark, feed, table, scratch_path(spark, "ckpt"), file_pattern=files)
    query.awaitTermination()
    return streams.read_hourly_status_changes(spark, table)


def stream_route_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    table = scratch_path(spark, "route-cancellations")
    bookings = reports.bookings(spark, source_dir)
    feed, files = _files(spark, source_dir, "booking_changes")
    query = streams.stream_route_cancellations(spark, feed, bookings, table, scratch_path(spark, "ckpt"), file_pattern=files)
    query.awaitTermination()
    return streams.read_route_cancellations(spark, table)


def stream_merge_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    base, table, winners = (scratch_path(spark, n) for n in ("base", "live-bookings", "winners"))
    # The bucket count sets how finely a batch rewrites the table; it scales with the shuffle width.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    streams.start_merge_target(reports.bookings(spark, source_dir), base, table, winners, buckets)
    feed, files = _files(spark, source_dir, "booking_changes")
    query = streams.stream_merge_changes(
        spark, feed, base, table, winners, scratch_path(spark, "unknown"), scratch_path(spark, "ckpt"),
        file_pattern=files, buckets=buckets,
    )
    query.awaitTermination()
    return streams.read_merged_bookings(spark, table)


def land_and_clean_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the export lines found in `source_dir` into typed bookings, incrementally."""
    out = scratch_path(spark, "export-bookings")
    landing, files = _files(spark, source_dir, "booking_exports")
    query = export_streams.land_and_clean_exports(
        spark, landing, out, scratch_path(spark, "export-quarantine"), scratch_path(spark, "ckpt"),
        file_pattern=files,
    )
    query.awaitTermination()
    return export_streams.read_loaded_bookings(spark, out)


def stream_route_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    table = scratch_path(spark, "route-revenue")
    revenue_streams.start_route_revenue(reports.bookings(spark, source_dir), table)
    feed, files = _files(spark, source_dir, "booking_changes")
    revenue_streams.stream_route_revenue(spark, feed, table, scratch_path(spark, "ckpt"), file_pattern=files).awaitTermination()
    return revenue_streams.read_route_revenue(spark, table)


def stream_departure_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures that filled up while booking changes arrived, with the instant and the seats taken then."""
    table = scratch_path(spark, "departure-alerts")
    departures.start_departure_alerts(reports.bookings(spark, source_dir), table)
    feed, files = _files(spark, source_dir, "booking_changes")
    departures.stream_departure_alerts(spark, feed, table, scratch_path(spark, "ckpt"), file_pattern=files).awaitTermination()
    return departures.read_departure_alerts(spark, table)
