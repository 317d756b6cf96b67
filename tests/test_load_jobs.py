"""The dashboard refresh and the incremental export load."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pyarrow.compute as pc

from faretrail.operators import cancellations, dashboard, revenue
from faretrail.operators.cleaning import clean_bookings
from faretrail.sources.exports import parse_export_lines
from faretrail.streaming import exports as export_streams

from .compare import rows_of_spark

DATASET_SQL = {
    "monthly_revenue_lag": revenue.MONTHLY_REVENUE_LAG_SQL,
    "kpi_summary": dashboard.KPI_SUMMARY_SQL,
    "overall_cancellation_rate": cancellations.OVERALL_CANCELLATION_RATE_SQL,
    "vehicle_type_performance": dashboard.VEHICLE_TYPE_PERFORMANCE_SQL,
}


def test_export_stream_resumes_without_loss_or_repeats(spark, data_root):
    source = f"{data_root}/sf0.01"
    lines = pq.read_table(f"{source}/booking_exports.parquet")
    landing, staged = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="staged-")
    files = sorted(set(lines.column("file_name").to_pylist()))
    for i, name in enumerate(files):
        pq.write_table(lines.filter(pc.equal(lines["file_name"], name)), os.path.join(landing, f"exports-{i:03d}.parquet"))
    out, quarantine, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("out-", "q-", "c-"))

    def run():
        export_streams.land_and_clean_exports(spark, staged, out, quarantine, ckpt,
                                              max_files_per_trigger=1).awaitTermination()

    landed = sorted(os.listdir(landing))
    os.link(os.path.join(landing, landed[0]), os.path.join(staged, landed[0]))
    run()
    for name in landed[1:]:
        os.link(os.path.join(landing, name), os.path.join(staged, name))
    run()
    run()
    rows, _ = parse_export_lines(spark.read.parquet(f"{source}/booking_exports.parquet"))
    expected = sorted(rows_of_spark(clean_bookings(rows, carry=("file_name", "line_no"))), key=str)
    got = sorted(rows_of_spark(export_streams.read_loaded_bookings(spark, out)), key=str)
    assert got == expected
