"""Reports that measure the same thing agree with each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from faretrail.operators import cancellations
from faretrail.operators.cleaning import cleaning_audit
from faretrail.plans import reports


def test_counts_add_up(spark, data_root):
    source = f"{data_root}/odd"
    staging = reports.staging(spark, source)
    bookings = reports.bookings(spark, source)
    n = staging.count()
    assert bookings.count() == n
    assert cancellations.status_breakdown(bookings).agg(F.sum("total_booking")).first()[0] == n
    for row in cleaning_audit(staging).collect():
        assert row.n_raw_null + row.n_made_null + row.n_kept == n
    assert cancellations.overall_cancellation_rate(bookings).first().total == n


def test_satisfaction_counts_cover_all_trips(spark, data_root):
    trips = reports.trips(spark, f"{data_root}/odd")
    from faretrail.operators.passengers import satisfaction_share

    assert satisfaction_share(trips).agg(F.sum("cnt")).first()[0] == trips.count()
