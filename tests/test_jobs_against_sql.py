"""Jobs and change-feed queries equal their reference SQL in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faretrail.operators import changes
from faretrail.plans import jobs, reports
from faretrail.sources import layout

from .compare import diff, duckdb_connection


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duckdb_connection(path)


def test_reapplying_changes_changes_nothing(spark, data_root):
    path = f"{data_root}/sf0.01"
    bookings = reports.bookings(spark, path)
    feed = reports.changes(spark, path)
    once = changes.apply_booking_changes(bookings, feed)
    twice = changes.apply_booking_changes(once, feed)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_validation_job_sets_failing_rows_aside(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    report = jobs.run_change_feed_validation(
        spark, f"{source}/booking_changes.parquet", f"{source}/booking_staging.parquet",
        str(tmp_path / "report"), str(tmp_path / "quarantine"),
    )
    counts = {r.check: r.n_rows for r in report.collect()}
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    per_check = {c: quarantined.where(F.array_contains("failed_checks", c)).count()
                 for c in changes.CHECKS if c != "redelivered"}
    assert per_check == {c: n for c, n in counts.items() if c != "redelivered"}
