"""Standalone jobs: each reads its inputs from given locations and writes its outputs.

Run one from the command line, for example

    python -m faretrail.plans.jobs clean-bookings --staging s.parquet --out bookings/

Every job also has a (spark, source_dir) form that writes under the session's
shared working folder and returns what it wrote, read back.
"""

from __future__ import annotations

import argparse
import os
import secrets
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.operators import cancellations, dashboard, drivers, operations, passengers, revenue, routes, sharing, spellings
from faretrail.operators import changes as changes_ops
from faretrail.operators import cleaning
from faretrail.operators import trips as trips_ops
from faretrail.plans import views
from faretrail.schema import STAGING_COLUMNS
from faretrail.session import build_session, scratch_path, work_dir
from faretrail.sources import exports, layout
from faretrail.sources.staging import read_bookings, read_changes, read_staging, table_path, write_table
from faretrail.streaming import changes as change_streams
from faretrail.streaming import exports as export_streams


def run_clean_bookings(spark: SparkSession, staging_path: str, bookings_path: str, fmt: str = "parquet") -> DataFrame:
    """Clean and type every staging row and write the bookings table; returns it read back."""
    write_table(cleaning.clean_bookings(read_staging(spark, staging_path, fmt)), bookings_path)
    return read_bookings(spark, bookings_path)


def run_land_booking_exports(spark: SparkSession, exports_path: str, staging_path: str,
                             quarantine_path: str) -> DataFrame:
    """Parse export lines into staging rows and quarantine what does not parse.

    The split is checkpointed once to the shared folder so the two writes do
    not parse every line twice.
    """
    work_dir(spark)
    lines = spark.read.schema("file_name string, line_no bigint, line string").parquet(exports_path)
    split = exports.split_export_lines(lines).checkpoint(eager=True)
    rows, quarantine = exports.parse_export_lines_from_split(split)
    write_table(rows, staging_path)
    write_table(quarantine, quarantine_path)
    return spark.read.parquet(staging_path)


def run_write_bookings_layout(spark: SparkSession, bookings: DataFrame, path: str) -> DataFrame:
    layout.write_bookings_layout(bookings, path)
    return layout.read_bookings_layout(spark, path)


# (spark, source_dir) forms

def clean_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean staging into a new bookings table under the shared folder."""
    return run_clean_bookings(spark, table_path(source_dir, "booking_staging"), scratch_path(spark, "bookings"))


def scan_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every typed booking, scanned from the bookings table the cleaning job writes."""
    path = scratch_path(spark, "bookings")
    run_clean_bookings(spark, table_path(source_dir, "booking_staging"), path)
    return read_bookings(spark, path)


def land_booking_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the export lines into a new staging table under the shared folder."""
    return run_land_booking_exports(
        spark,
        table_path(source_dir, "booking_exports"),
        scratch_path(spark, "export-staging"),
        scratch_path(spark, "export-quarantine"),
    )


def export_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = spark.read.parquet(table_path(source_dir, "booking_exports"))
    return exports.export_load_report(lines)


def write_bookings_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean staging and write it in the skipping-friendly layout; returns it read back."""
    bookings = cleaning.clean_bookings(read_staging(spark, table_path(source_dir, "booking_staging")))
    return run_write_bookings_layout(spark, bookings, scratch_path(spark, "bookings-layout"))


def layout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the layout, then report rows and date range per status folder."""
    bookings = cleaning.clean_bookings(read_staging(spark, table_path(source_dir, "booking_staging")))
    path = scratch_path(spark, "bookings-layout")
    layout.write_bookings_layout(bookings, path)
    return layout.layout_report(spark, path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="faretrail-jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("clean-bookings")
    p.add_argument("--staging", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p = sub.add_parser("land-exports")
    p.add_argument("--exports", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine", required=True)
    p = sub.add_parser("apply-changes")
    p.add_argument("--bookings", required=True)
    p.add_argument("--changes", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--unknown", required=True)
    p = sub.add_parser("refresh-dashboard")
    p.add_argument("--staging", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("validate-changes")
    p.add_argument("--changes", required=True)
    p.add_argument("--staging", required=True)
    p.add_argument("--report", required=True)
    p.add_argument("--quarantine", required=True)
    p = sub.add_parser("load-exports")
    for name in ("landing", "out", "quarantine", "progress"):
        p.add_argument(f"--{name}", required=True)
    p = sub.add_parser("store-changes")
    for name in ("feed", "out", "progress"):
        p.add_argument(f"--{name}", required=True)
    p = sub.add_parser("write-layout")
    p.add_argument("--bookings", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("nightly-refresh")
    for name in ("staging", "exports", "changes", "out"):
        p.add_argument(f"--{name}", required=True)
    p = sub.add_parser("write-history")
    p.add_argument("--changes", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("share-bookings")
    p.add_argument("--bookings", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--secret-file", required=True)
    p = sub.add_parser("compare-routes")
    p.add_argument("--layout", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--before", nargs=2, required=True, metavar="DATE")
    p.add_argument("--after", nargs=2, required=True, metavar="DATE")
    p = sub.add_parser("quarantine-dates")
    p.add_argument("--staging", required=True)
    p.add_argument("--quarantine", required=True)
    p = sub.add_parser("write-reports")
    p.add_argument("--layout", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("standardise-bookings")
    p.add_argument("--bookings", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"faretrail-{args.job}")
    if args.job == "clean-bookings":
        run_clean_bookings(spark, args.staging, args.out, args.format)
    elif args.job == "land-exports":
        run_land_booking_exports(spark, args.exports, args.out, args.quarantine)
    elif args.job == "apply-changes":
        run_apply_booking_changes(spark, args.bookings, args.changes, args.out, args.unknown)
    elif args.job == "refresh-dashboard":
        run_refresh_dashboard(spark, args.staging, args.out).show()
    elif args.job == "validate-changes":
        run_change_feed_validation(spark, args.changes, args.staging, args.report, args.quarantine).show()
    elif args.job == "load-exports":
        export_streams.land_and_clean_exports(spark, args.landing, args.out, args.quarantine, args.progress).awaitTermination()
    elif args.job == "store-changes":
        change_streams.stream_changes_to_table(spark, args.feed, args.out, args.progress).awaitTermination()
    elif args.job == "write-layout":
        run_write_bookings_layout(spark, read_bookings(spark, args.bookings), args.out)
    elif args.job == "nightly-refresh":
        run_nightly_booking_refresh(spark, args.staging, args.exports, args.changes, args.out)
    elif args.job == "write-history":
        run_booking_history(spark, args.changes, args.out)
    elif args.job == "share-bookings":
        run_share_bookings(spark, read_bookings(spark, args.bookings), args.out, Path(args.secret_file).read_text().strip())
    elif args.job == "compare-routes":
        saved = layout.read_bookings_layout(spark, args.layout)
        write_table(routes.route_period_comparison(saved, tuple(args.before), tuple(args.after)), args.out)
    elif args.job == "quarantine-dates":
        run_invalid_departure_dates(spark, args.staging, args.quarantine)
    elif args.job == "write-reports":
        run_write_all_reports(spark, args.layout, args.out).show(50)
    elif args.job == "standardise-bookings":
        run_standardise_bookings(spark, read_bookings(spark, args.bookings), args.out)
    spark.stop()


def run_apply_booking_changes(spark: SparkSession, bookings_path: str, changes_path: str, out_path: str,
                              unknown_path: str) -> DataFrame:
    """Merge the change feed into a bookings table and write the result to `out_path`.

    Changes naming no booking are written to `unknown_path`. `out_path` may not be
    the bookings table itself: a stop while that is replaced would leave only part of it.
    """
    if out_path.rstrip("/") == bookings_path.rstrip("/"):
        raise ValueError("write the merged bookings to a new location, not over the bookings they are made from")
    bookings = read_bookings(spark, bookings_path)
    changes = read_changes(spark, changes_path)
    write_table(changes_ops.unknown_booking_changes(bookings, changes), unknown_path)
    write_table(changes_ops.apply_booking_changes(bookings, changes), out_path)
    return read_bookings(spark, out_path)


def apply_booking_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean staging into a bookings table and merge the change feed into it; returns the merged table read back."""
    bookings = scratch_path(spark, "bookings")
    run_clean_bookings(spark, table_path(source_dir, "booking_staging"), bookings)
    return run_apply_booking_changes(spark, bookings, table_path(source_dir, "booking_changes"),
                                     scratch_path(spark, "merged-bookings"), scratch_path(spark, "unknown-changes"))


DASHBOARD_DATASETS = (
    "route_revenue",
    "route_scorecard",
    "monthly_revenue_lag",
    "kpi_summary",
    "overall_cancellation_rate",
    "vehicle_type_performance",
)


def write_dashboard(spark: SparkSession, bookings: DataFrame, out_dir: str) -> DataFrame:
    """Write each dashboard dataset to `out_dir`/<name>; returns one row per dataset with its row count."""
    trips = trips_ops.clean_trips(bookings)
    datasets = {
        "route_revenue": routes.route_revenue(trips),
        "route_scorecard": routes.route_scorecard(trips),
        "monthly_revenue_lag": revenue.monthly_revenue_lag(trips),
        "kpi_summary": dashboard.kpi_summary(trips),
        "overall_cancellation_rate": cancellations.overall_cancellation_rate(bookings),
        "vehicle_type_performance": dashboard.vehicle_type_performance(trips),
    }
    counts = []
    for name in DASHBOARD_DATASETS:
        path = f"{out_dir}/{name}"
        write_table(datasets[name], path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("dataset"), "n_rows"))
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def run_refresh_dashboard(spark: SparkSession, staging_path: str, out_dir: str) -> DataFrame:
    """Refresh everything the dashboard reads.

    Cleans staging into `out_dir`/bookings, publishes the trips and report views over
    that typed table, and writes each dashboard dataset to `out_dir`/datasets/<name>.
    Returns one row per dataset with its row count, counted from what was written.
    """
    out = out_dir.rstrip("/")
    bookings = run_clean_bookings(spark, staging_path, f"{out}/bookings")
    views.publish_views(spark, f"{out}/bookings")
    return write_dashboard(spark, bookings, f"{out}/datasets")


def refresh_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_refresh_dashboard(spark, table_path(source_dir, "booking_staging"), scratch_path(spark, "dashboard"))


def run_nightly_booking_refresh(spark: SparkSession, staging_path: str, exports_path: str, changes_path: str,
                                out_dir: str) -> DataFrame:
    """Bring the bookings and all that reads them up to date from staging, depot exports and the change feed.

    Each run writes a new folder below `out_dir`: bookings, the export lines that do not parse (quarantine), changes of
    unknown bookings and the dashboard datasets. When all are written, the view `bookings`, which the report views read,
    and the views dashboard_<dataset> move to the new folder. A run that stops earlier leaves the old tables in use.
    """
    run = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}"
    run_land_booking_exports(spark, exports_path, f"{run}/export-rows", f"{run}/quarantine")
    exported = spark.read.parquet(f"{run}/export-rows").select(*STAGING_COLUMNS)
    raw = read_staging(spark, staging_path).unionByName(exported)
    changes = read_changes(spark, changes_path)
    write_table(changes_ops.unknown_booking_changes(raw, changes), f"{run}/unknown-changes")
    # Repeats are dropped and changes merged where the rows of a booking lie together, so the bookings are moved once.
    cleaned = cleaning.clean_bookings(cleaning.drop_repeated_rows(raw, by="booking_id"))
    write_table(changes_ops.apply_booking_changes(cleaned, changes), f"{run}/bookings")
    bookings = read_bookings(spark, f"{run}/bookings")
    write_dashboard(spark, bookings, f"{run}/datasets")
    views.publish_views(spark, f"{run}/bookings")
    for name in DASHBOARD_DATASETS:
        views.publish_table(spark, f"dashboard_{name}", f"{run}/datasets/{name}")
    return bookings


def nightly_booking_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_nightly_booking_refresh(spark, *[table_path(source_dir, f"booking_{n}") for n in ("staging", "exports", "changes")],
                                       scratch_path(spark, "nightly"))


def run_booking_history(spark: SparkSession, changes_path: str, out_path: str) -> DataFrame:
    """Write every version of the changed bookings; returns them read back."""
    write_table(changes_ops.booking_history(read_changes(spark, changes_path)), out_path)
    return spark.read.parquet(out_path)


def booking_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_booking_history(spark, table_path(source_dir, "booking_changes"), scratch_path(spark, "history"))


def run_share_bookings(spark: SparkSession, bookings: DataFrame, out_path: str, secret: str) -> DataFrame:
    """Write the bookings without names and phone numbers; returns them read back."""
    write_table(sharing.share_bookings(bookings, secret), out_path)
    return spark.read.parquet(out_path)


def share_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share the cleaned bookings under the secret in BOOKINGS_SECRET, or under one made for this run alone."""
    bookings = cleaning.clean_bookings(read_staging(spark, table_path(source_dir, "booking_staging")))
    secret = os.environ.get("BOOKINGS_SECRET") or secrets.token_hex(32)
    return run_share_bookings(spark, bookings, scratch_path(spark, "shared-bookings"), secret)


def route_period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the bookings layout and compare the routes' two periods from it."""
    return routes.route_period_comparison(write_bookings_layout(spark, source_dir))


def change_feed_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the change feed and set failing rows aside; returns the counts."""
    return run_change_feed_validation(spark, table_path(source_dir, "booking_changes"), table_path(source_dir, "booking_staging"),
                                      scratch_path(spark, "feed-report"), scratch_path(spark, "feed-quarantine"))


def run_change_feed_validation(spark: SparkSession, changes_path: str, staging_path: str, report_path: str,
                               quarantine_path: str) -> DataFrame:
    """Check the change feed, write the per-check counts and set the failing rows aside.

    Rows failing any check other than redelivery go to `quarantine_path` with
    the names of the checks they fail; returns the counts read back.
    """
    work_dir(spark)
    checked = changes_ops.change_feed_checks(read_changes(spark, changes_path), read_staging(spark, staging_path)).checkpoint()
    write_table(changes_ops.change_feed_quarantine(checked), quarantine_path)
    write_table(changes_ops.change_feed_validation(checked), report_path)
    return spark.read.parquet(report_path)


TRIP_REPORTS = (
    routes.route_revenue, routes.route_seats_revenue, routes.route_popularity, routes.route_scorecard, routes.route_revenue_per_seat,
    routes.route_revenue_rank, drivers.driver_leaderboard, drivers.driver_satisfaction, drivers.driver_rank_by_vehicle,
    drivers.driver_rating_bands, revenue.monthly_revenue_lag, revenue.monthly_growth_pct, revenue.monthly_growth_delta, revenue.best_month,
    revenue.worst_month, revenue.cumulative_revenue, revenue.top_bottom_months, revenue.route_month_pivot, passengers.top_passenger_cities,
    passengers.gender_class_pivot, passengers.satisfaction_share, passengers.spend_quartiles, operations.weekday_revenue,
    operations.busiest_departure_times,
)
BOOKING_REPORTS = (
    cancellations.status_breakdown, cancellations.route_cancellation_rate, cancellations.lost_revenue, operations.vehicle_load_bands,
)


def run_write_all_reports(spark: SparkSession, layout_path: str, out_dir: str) -> DataFrame:
    """Write every report over the saved bookings at `layout_path` to `out_dir`/<report>; returns one row per report with its row count.

    Trip reports read the folder of completed bookings alone.
    """
    bookings = layout.read_bookings_layout(spark, layout_path)
    trips = trips_ops.clean_trips(bookings)
    counts = []
    for source, reports in ((trips, TRIP_REPORTS), (bookings, BOOKING_REPORTS)):
        for report in reports:
            path = f"{out_dir.rstrip('/')}/{report.__name__}"
            write_table(report(source), path)
            counts.append((report.__name__, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, n_rows long")


def write_all_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    saved = scratch_path(spark, "bookings-layout")
    layout.write_bookings_layout(cleaning.clean_bookings(read_staging(spark, table_path(source_dir, "booking_staging"))), saved)
    return run_write_all_reports(spark, saved, scratch_path(spark, "reports"))


def run_standardise_bookings(spark: SparkSession, bookings: DataFrame, out_path: str) -> DataFrame:
    """Write the bookings with one spelling per value."""
    found = scratch_path(spark, "spellings")
    write_table(spellings.standard_spellings(bookings), found)
    write_table(spellings.standardise(bookings, spark.read.parquet(found)), out_path)
    return read_bookings(spark, out_path)


def standardise_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_standardise_bookings(spark, clean_bookings(spark, source_dir), scratch_path(spark, "standardised"))


def run_invalid_departure_dates(spark: SparkSession, staging_path: str, quarantine_path: str) -> DataFrame:
    """Set the rows whose departure date cannot be read aside, for review."""
    write_table(cleaning.invalid_departure_dates(read_staging(spark, staging_path)), quarantine_path)
    return spark.read.parquet(quarantine_path)


def invalid_departure_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_invalid_departure_dates(spark, table_path(source_dir, "booking_staging"), scratch_path(spark, "unreadable-dates"))


if __name__ == "__main__":
    main()
