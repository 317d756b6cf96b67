"""What is built on saved bookings: views that follow the table, the layout, the nightly refresh, the shared copy."""

from __future__ import annotations

import contextlib
import hashlib
import hmac
import io
from datetime import date, timedelta

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from faretrail.operators import  sharing
from faretrail.operators.trips import clean_trips
from faretrail.plans import jobs, reports, views
from faretrail.schema import BOOKING_SCHEMA, STAGING_COLUMNS
from faretrail.sources import exports, layout
from faretrail.sources.staging import write_table


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def made_up_bookings(spark, *changes: dict):
    """Rows made up for a test: one completed trip each, but for the values given."""
    plain = {"booking_id": "B1", "route_code": "R1", "booking_status": "Completed", "driver_name": "Made Up"}
    return spark.createDataFrame([tuple((plain | c).get(name) for name in STAGING_COLUMNS) for c in changes], BOOKING_SCHEMA)


def test_layout_keeps_empty_and_missing_statuses_apart(spark, tmp_path):
    rows = made_up_bookings(spark, {"booking_status": ""}, {"booking_status": None}, {"booking_status": "_x/=%"}, {})
    layout.write_bookings_layout(rows, str(tmp_path / "layout"))
    assert same_rows(layout.read_bookings_layout(spark, str(tmp_path / "layout")), rows)
    assert layout.layout_report(spark, str(tmp_path / "layout")).count() == 4


def test_layout_files_hold_narrow_date_ranges(spark, data_root, tmp_path):
    path = str(tmp_path / "layout")
    layout.write_bookings_layout(reports.bookings(spark, f"{data_root}/sf0.01"), path, num_files=40)
    files = list(ds.dataset(path, partitioning="hive").get_fragments())
    ranges = [g.statistics["departure_date"] for f in files for g in f.row_groups if "departure_date" in g.statistics]
    january = [r for r in ranges if str(r["min"]) <= "2024-01-31" and str(r["max"]) >= "2024-01-01"]
    assert 0 < len(january) < len(files) / 2


def test_layout_computes_each_booking_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(name):
        seen.add(1)
        return name

    # Made-up bookings: 600 on one date, 300 without a date and 100 on dates of their own.
    dates = [date(2024, 1, 1)] * 600 + [None] * 300 + [date(2024, 2, 1) + timedelta(days=i) for i in range(100)]
    rows = made_up_bookings(spark, *({"departure_date": d, "route_code": f"R{i % 50}"} for i, d in enumerate(dates)))
    path = str(tmp_path / "layout")
    layout.write_bookings_layout(rows.withColumn("driver_name", F.udf(counted)("driver_name")), path, num_files=10)
    assert seen.value == 1000
    assert same_rows(layout.read_bookings_layout(spark, path), rows)
    sizes = [f.count_rows() for f in ds.dataset(path, partitioning="hive").get_fragments()]
    assert len(sizes) >= 8 and max(sizes) <= 300


@pytest.mark.parametrize("text, value", [('a "b" c', 'a "b" c'), ('"a ""b"", c"', 'a "b", c'), ('"a" b', '"a" b'), ('""', ""), ("", None)])
def test_quotes_in_export_fields(spark, text, value):
    line = ",".join(["x"] * 20 + [text])
    lines = spark.createDataFrame([("made-up.csv", 2, line)], "file_name string, line_no long, line string")
    rows, quarantine = exports.parse_export_lines(lines)
    assert quarantine.count() == 0 and rows.first()[STAGING_COLUMNS[-1]] == value


def test_shared_bookings_hide_the_phone_and_the_secret(spark):
    secret = "a secret made up for this test"
    rows = made_up_bookings(spark, {"passenger_phone": "0700000001"}, {"passenger_phone": ""}, {"passenger_phone": None})
    shared = sharing.share_bookings(rows, secret)
    tokens = sorted((r.passenger_token for r in shared.collect()), key=str)
    assert tokens == sorted([hmac.new(secret.encode(), b"0700000001", hashlib.sha256).hexdigest(), None, None], key=str)
    assert not {"passenger_name", "passenger_phone"} & set(shared.columns)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        shared.explain("extended")
    inner, _ = sharing._padded_keys(secret)
    assert secret not in out.getvalue() and inner.hex().upper() not in out.getvalue().upper() and "CartesianProduct" not in out.getvalue()


def test_nightly_refresh_counts_equal_rows_once_and_repeats_itself(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    first = jobs.nightly_booking_refresh(spark, source)
    again = jobs.nightly_booking_refresh(spark, source)
    assert same_rows(first, again)
    exported = jobs.land_booking_exports(spark, source).select(*STAGING_COLUMNS)
    distinct = {tuple(r) for df in (reports.staging(spark, source), exported) for r in df.collect()}
    gone = {r.booking_id for r in reports.changes(spark, source).groupBy("booking_id").agg(
        F.max_by("op", F.struct("changed_at", "change_id")).alias("op")).where("op = 'delete'").collect()}
    assert first.count() == sum(r[0] not in gone for r in distinct)
    assert same_rows(spark.table("bookings"), again)
    assert same_rows(spark.table("dashboard_route_revenue"), spark.table("v_route_performance"))
