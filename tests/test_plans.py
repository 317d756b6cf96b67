"""The physical plans are the ones we want: pushed filters, pruned columns, no Python in reports."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from faretrail.operators.cleaning import clean_bookings
from faretrail.plans import reports
from faretrail.sources import layout


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["route_revenue", "monthly_growth_delta", "spend_quartiles", "kpi_summary",
                                  "route_cancellation_rate", "driver_leaderboard"])
def test_reports_run_without_python(spark, data_root, name):
    plan = plan_of(getattr(reports, name)(spark, f"{data_root}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trips_filter_and_pruning_reach_the_scan(spark, data_root):
    plan = plan_of(reports.route_revenue(spark, f"{data_root}/sf0.01"))
    scan = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(booking_status,Completed)" in scan
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "passenger_name" not in schema and "total_fare" in schema


def test_cleaning_is_a_single_projection(spark, data_root):
    plan = plan_of(clean_bookings(reports.staging(spark, f"{data_root}/sf0.01")))
    assert "Exchange" not in plan, [l for l in plan.splitlines() if "Exchange" in l]
    assert "codegen id" in plan


def test_layout_reads_prune_status_folders(spark, data_root):
    path = tempfile.mkdtemp(prefix="layout-") + "/bookings"
    bookings = reports.bookings(spark, f"{data_root}/sf0.01")
    layout.write_bookings_layout(bookings, path)
    back = layout.read_bookings_layout(spark, path)
    filtered = back.where((F.col("booking_status") == "Cancelled") & (F.col("route_code") == "RT001"))
    plan = plan_of(filtered)
    folders = next(line for line in plan.splitlines() if line.startswith("PartitionFilters"))
    assert "= Cancelled" in folders and "RT001" in plan
    expected = bookings.where((F.col("booking_status") == "Cancelled") & (F.col("route_code") == "RT001"))
    assert filtered.exceptAll(expected).count() == 0 and expected.exceptAll(filtered).count() == 0
