"""Streaming jobs end in the same state as the batch definition, however the
feed is split into files and however often the job stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from faretrail.operators import cleaning
from faretrail.plans import reports
from faretrail.plans import streams as plans
from faretrail.schema import CHANGE_SCHEMA, STAGING_COLUMNS
from faretrail.streaming import changes as streams
from faretrail.streaming import departures, revenue

from .compare import diff, duckdb_connection


def _land_in_pieces(source_dir: str, folder: str, pieces: int, sort: bool = False) -> list[str]:
    """Split the change feed into `pieces` files named in its order, or in that of the times of arrival with `sort`."""
    table = pq.read_table(f"{source_dir}/booking_changes.parquet")
    if sort:
        table = table.sort_by("received_at")
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture(params=["sf0.01", "odd"])
def feed(data_root, request):
    """The feed in six files. That of `odd` arrives in no order, up to two years late."""
    source = f"{data_root}/{request.param}"
    landing = tempfile.mkdtemp(prefix="feed-all-")
    _land_in_pieces(source, landing, 6)
    return source, landing


def _run_twice(start, landing: str):
    """Process the first half of the files, stop, then restart and process the rest."""
    staged = tempfile.mkdtemp(prefix="feed-")
    names = sorted(os.listdir(landing))
    for name in names[: len(names) // 2]:
        os.link(os.path.join(landing, name), os.path.join(staged, name))
    start(staged).awaitTermination()
    for name in names[len(names) // 2:]:
        os.link(os.path.join(landing, name), os.path.join(staged, name))
    start(staged).awaitTermination()


def test_changes_to_table_resumes_without_loss_or_repeats(spark, feed):
    source, landing = feed
    table, ckpt = tempfile.mkdtemp(prefix="t-"), tempfile.mkdtemp(prefix="c-")
    _run_twice(lambda src: streams.stream_changes_to_table(spark, src, table, ckpt, max_files_per_trigger=1), landing)
    assert diff(streams.read_changes_table(spark, table), duckdb_connection(source), streams.STREAM_CHANGES_TO_TABLE_SQL) is None


def test_hourly_status_changes_resumes(spark, feed):
    source, landing = feed
    table, ckpt = tempfile.mkdtemp(prefix="t-"), tempfile.mkdtemp(prefix="c-")
    _run_twice(
        lambda src: streams.stream_hourly_status_changes(spark, src, table, ckpt, max_files_per_trigger=1), landing
    )
    got = streams.read_hourly_status_changes(spark, table)
    assert diff(got, duckdb_connection(source), streams.STREAM_HOURLY_STATUS_CHANGES_SQL) is None


def test_route_cancellations_resume(spark, feed):
    source, landing = feed
    table, ckpt = tempfile.mkdtemp(prefix="t-"), tempfile.mkdtemp(prefix="c-")
    bookings = reports.bookings(spark, source)
    _run_twice(
        lambda src: streams.stream_route_cancellations(spark, src, bookings, table, ckpt, max_files_per_trigger=2),
        landing,
    )
    got = streams.read_route_cancellations(spark, table)
    assert diff(got, duckdb_connection(source), streams.STREAM_ROUTE_CANCELLATIONS_SQL) is None


def test_merge_changes_ends_like_the_batch_merge(spark, feed):
    source, landing = feed
    root = tempfile.mkdtemp(prefix="merge-")
    base, table, winners, unknown = (os.path.join(root, n) for n in ("base", "table", "winners", "unknown"))
    ckpt = tempfile.mkdtemp(prefix="c-")
    streams.start_merge_target(cleaning.clean_bookings(reports.staging(spark, source)), base, table, winners)
    _run_twice(
        lambda src: streams.stream_merge_changes(spark, src, base, table, winners, unknown, ckpt,
                                                 max_files_per_trigger=1),
        landing,
    )
    got = streams.read_merged_bookings(spark, table)
    assert diff(got, duckdb_connection(source), streams.STREAM_MERGE_CHANGES_SQL) is None
    assert spark.read.parquet(unknown).count() > 0


def test_deleting_the_only_booking_of_a_bucket_removes_it(spark, feed):
    source, landing = feed
    changes = pq.read_table(f"{source}/booking_changes.parquet")
    deleted = changes.filter([op == "delete" for op in changes["op"].to_pylist()]).slice(0, 1)
    booking = deleted["booking_id"][0].as_py()
    row = cleaning.clean_bookings(reports.staging(spark, source)).limit(1).drop("booking_id")
    root = tempfile.mkdtemp(prefix="merge-")
    base, table, winners, unknown, ckpt, one = (os.path.join(root, n) for n in ("base", "table", "winners", "unknown", "c", "feed"))
    os.mkdir(one)
    pq.write_table(deleted, os.path.join(one, "part-0.parquet"))
    start = row.selectExpr(f"'{booking}' AS booking_id", "*")
    streams.start_merge_target(start, base, table, winners)
    streams.stream_merge_changes(spark, one, base, table, winners, unknown, ckpt).awaitTermination()
    assert streams.read_merged_bookings(spark, table).count() == 0


def test_tables_stored_as_folders_are_streamed(spark, data_root):
    source, folders = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="folders-")
    for name in ("booking_staging", "booking_changes", "booking_exports"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folders}/{name}.parquet")
    for query in (plans.stream_changes_to_table, plans.stream_hourly_status_changes, plans.stream_route_cancellations,
                  plans.stream_merge_changes, plans.land_and_clean_exports):
        one, other = query(spark, source), query(spark, folders)
        assert one.count() > 0 and one.exceptAll(other).count() == other.exceptAll(one).count() == 0
    with pytest.raises(Exception, match="does not exist"):
        plans.stream_changes_to_table(spark, f"{folders}/missing")


def test_route_revenue_equals_a_recount(spark, feed):
    source, landing = feed
    table, ckpt = os.path.join(tempfile.mkdtemp(prefix="t-"), "revenue"), tempfile.mkdtemp(prefix="c-")
    revenue.start_route_revenue(reports.bookings(spark, source), table)
    _run_twice(lambda src: revenue.stream_route_revenue(spark, src, table, ckpt, max_files_per_trigger=2), landing)
    assert diff(revenue.read_route_revenue(spark, table), duckdb_connection(source), revenue.STREAM_ROUTE_REVENUE_SQL) is None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_departures_alert_once_wherever_the_feed_is_cut(spark, data_root, name):
    source, landing = f"{data_root}/{name}", tempfile.mkdtemp(prefix="feed-all-")
    _land_in_pieces(source, landing, 5, sort=True)
    table, ckpt = os.path.join(tempfile.mkdtemp(prefix="t-"), "alerts"), tempfile.mkdtemp(prefix="c-")
    departures.start_departure_alerts(reports.bookings(spark, source), table)
    _run_twice(lambda src: departures.stream_departure_alerts(spark, src, table, ckpt, max_files_per_trigger=1), landing)
    assert diff(departures.read_departure_alerts(spark, table), duckdb_connection(source), departures.STREAM_DEPARTURE_ALERTS_SQL) is None


def test_changes_of_one_instant_count_together(spark):
    """Made-up bookings: two changes arrive at once in different files, one fills the departure and one empties it."""
    trip = {"route_code": "R", "departure_date": "2024-05-01", "departure_time": "08:00", "booking_status": "Completed"}
    rows = [{**trip, "booking_id": f"B{i}", "seats_booked": "4"} for i in range(3)]
    rows[2]["booking_status"] = "Cancelled"
    text = spark.createDataFrame([tuple(r.get(c) for c in STAGING_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in STAGING_COLUMNS))
    at = [dt.datetime(2024, 4, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    changes = [(1, "B2", "update", "Completed", 4, at[0]), (2, "B0", "delete", None, None, at[0]), (3, "B1", "update", "Completed", 6, at[1])]
    landing = tempfile.mkdtemp(prefix="feed-all-")
    for i, (number, booking, op, status, seats, when) in enumerate(changes):
        row = spark.createDataFrame([(number, booking, op, status, seats, None, None, when, when)], CHANGE_SCHEMA).toArrow()
        pq.write_table(row, os.path.join(landing, f"part-{i}.parquet"))
    table, ckpt = os.path.join(tempfile.mkdtemp(prefix="t-"), "alerts"), tempfile.mkdtemp(prefix="c-")
    departures.start_departure_alerts(cleaning.clean_bookings(text), table)
    _run_twice(lambda src: departures.stream_departure_alerts(spark, src, table, ckpt, max_files_per_trigger=1), landing)
    assert [(r["alerted_at"].astimezone(dt.timezone.utc), r["seats"]) for r in departures.read_departure_alerts(spark, table).collect()] == [(at[1], 10)]


def test_a_join_on_booking_ids_keeps_buckets_together(spark):
    # Made-up booking ids.
    dealt = spark.range(500).selectExpr("concat('BK', id) AS booking_id").repartition(8, "booking_id")
    assert dealt.where(streams.bucket_of(F.col("booking_id"), 8) != F.spark_partition_id()).count() == 0
