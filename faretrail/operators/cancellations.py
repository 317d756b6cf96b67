"""Cancellation reports over bookings of every status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.clock import seconds_of_day
from faretrail.functions.numeric import rounded_quotient
from faretrail.operators import reference_sql as q

LOST_STATUSES = ("Cancelled", "No Show")


def status_breakdown(bookings: DataFrame) -> DataFrame:
    """Rows per booking_status, exact text."""
    return bookings.groupBy("booking_status").agg(F.count(F.lit(1)).alias("total_booking"))


def _lost_rate(cancelled: F.Column, no_show: F.Column, total: F.Column) -> F.Column:
    return rounded_quotient((cancelled + no_show) * 100, total, 1, precision=25)


def route_cancellation_rate(bookings: DataFrame) -> DataFrame:
    """Per route: status counts and cancellations plus no-shows as a percent of all rows."""
    status = F.col("booking_status")
    return (
        bookings.groupBy("route_code", "route_from", "route_to")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(status == "Completed").alias("completed"),
            F.count_if(status == "Cancelled").alias("cancelled"),
            F.count_if(status == "No Show").alias("no_show"),
        )
        .select(
            "route_code",
            F.concat(F.col("route_from"), F.lit(" → "), F.col("route_to")).alias("route"),
            "total",
            "completed",
            "cancelled",
            "no_show",
            _lost_rate(F.col("cancelled"), F.col("no_show"), F.col("total")).alias("cancel_rate_pct"),
        )
        .orderBy(F.col("cancel_rate_pct").desc_nulls_first())
    )


def lost_revenue(bookings: DataFrame, statuses: Sequence[str] = ("Cancelled",)) -> DataFrame:
    """Sum of total_fare per listed status; only cancellations by default."""
    return (
        bookings.where(F.col("booking_status").isin(*statuses))
        .groupBy("booking_status")
        .agg(F.sum("total_fare").alias("sum"))
    )


def overall_cancellation_rate(bookings: DataFrame) -> DataFrame:
    """Share of all bookings cancelled or not shown, in percent (1 place)."""
    status = F.col("booking_status")
    return bookings.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == "Cancelled").alias("cancelled"),
        F.count_if(status == "No Show").alias("no_show"),
    ).withColumn("cancel_rate_pct", _lost_rate(F.col("cancelled"), F.col("no_show"), F.col("total")))


def cancellation_notice(bookings: DataFrame, changes: DataFrame, hours: int = 48, utc_offset_hours: int = 3) -> DataFrame:
    """Per route: bookings cancelled at least `hours` before departure, later than that, and after departure.

    A booking's first cancellation counts. Departures are local times, `utc_offset_hours` ahead of UTC. Bookings whose
    rows disagree on departure or route, or whose departure cannot be read, are left out.
    """
    first = changes.where((F.col("op") == "update") & (F.col("booking_status") == "Cancelled")).groupBy(
        F.col("booking_id").alias("_id")).agg(F.min(F.unix_micros("changed_at")).alias("_at"))
    leaves = F.unix_date("departure_date").cast("long") * 86400 + seconds_of_day(F.col("departure_time")) - utc_offset_hours * 3600
    route = F.col("route_code")
    agreed = (
        bookings.select("booking_id", "route_code", leaves.alias("_leaves"))
        .groupBy("booking_id")
        .agg(F.min("_leaves").alias("_leaves"), F.max("_leaves").alias("_last"), F.count("_leaves").alias("_read"),
             F.min(route).alias("route_code"), F.max(route).alias("_other"), F.count(route).alias("_routed"),
             F.count(F.lit(1)).alias("_rows"))
        .where((F.col("_leaves") == F.col("_last")) & (F.col("_read") == F.col("_rows"))
               & route.eqNullSafe(F.col("_other")) & F.col("_routed").isin(F.lit(0), F.col("_rows")))
    )
    ahead = F.col("_leaves") * 1_000_000 - F.col("_at")
    enough = hours * 3_600_000_000
    return agreed.join(first, F.col("booking_id") == F.col("_id")).groupBy("route_code").agg(
        F.count(F.lit(1)).alias("cancelled"),
        F.count_if(ahead >= enough).alias("in_time"),
        F.count_if((ahead > 0) & (ahead < enough)).alias("late"),
        F.count_if(ahead <= 0).alias("after_departure"),
    )


# Reference SQL (DuckDB) over the raw tables.
CANCELLATION_NOTICE_SQL = q.with_bookings(
    ", timed AS (SELECT booking_id, route_code, CASE WHEN " + q.is_clock("departure_time") + " THEN epoch_us(CAST(departure_date "
    "AS TIMESTAMP)) // 1000000 + " + q.clock_seconds("departure_time") + " - 10800 END AS leaves FROM bookings), "
    "agreed AS (SELECT booking_id, any_value(route_code) AS route_code, any_value(leaves) AS leaves FROM timed GROUP BY booking_id "
    "HAVING count(DISTINCT coalesce(CAST(leaves AS VARCHAR), '?')) = 1 AND count(leaves) > 0 "
    "AND count(DISTINCT coalesce('=' || route_code, '?')) = 1), "
    "gone AS (SELECT booking_id, min(epoch_us(changed_at)) AS cancelled_us FROM booking_changes WHERE op = 'update' "
    "AND booking_status = 'Cancelled' GROUP BY booking_id), "
    "notice AS (SELECT route_code, leaves * 1000000 - cancelled_us AS ahead FROM agreed JOIN gone USING (booking_id)) "
    "SELECT route_code, count(*) AS cancelled, count(*) FILTER (WHERE ahead >= 172800000000) AS in_time, "
    "count(*) FILTER (WHERE ahead > 0 AND ahead < 172800000000) AS late, count(*) FILTER (WHERE ahead <= 0) AS after_departure "
    "FROM notice GROUP BY route_code"
)
STATUS_BREAKDOWN_SQL = q.with_bookings(
    "SELECT booking_status, count(*) AS total_booking FROM bookings GROUP BY booking_status"
)
_RATE_SQL = q.round_div("100 * (cancelled + no_show)", "total", 1, "DECIMAL(25,1)")
ROUTE_CANCELLATION_RATE_SQL = q.with_bookings(
    "SELECT route_code, route_from || ' → ' || route_to AS route, total, completed, cancelled, no_show, "
    + _RATE_SQL + " AS cancel_rate_pct FROM (SELECT route_code, route_from, route_to, count(*) AS total, "
    "count(*) FILTER (WHERE booking_status = 'Completed') AS completed, "
    "count(*) FILTER (WHERE booking_status = 'Cancelled') AS cancelled, "
    "count(*) FILTER (WHERE booking_status = 'No Show') AS no_show "
    "FROM bookings GROUP BY route_code, route_from, route_to) ORDER BY cancel_rate_pct DESC NULLS FIRST"
)
LOST_REVENUE_SQL = q.with_bookings(
    "SELECT booking_status, CAST(sum(total_fare) AS DECIMAL(22,2)) AS sum FROM bookings "
    "WHERE booking_status IN ('Cancelled') GROUP BY booking_status"
)
OVERALL_CANCELLATION_RATE_SQL = q.with_bookings(
    "SELECT total, cancelled, no_show, " + _RATE_SQL + " AS cancel_rate_pct FROM (SELECT count(*) AS total, "
    "count(*) FILTER (WHERE booking_status = 'Cancelled') AS cancelled, "
    "count(*) FILTER (WHERE booking_status = 'No Show') AS no_show FROM bookings)"
)
