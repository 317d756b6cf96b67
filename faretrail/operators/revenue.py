"""Monthly revenue reports: trend with the previous month, growth, best and worst
months, running total, top and bottom months and a route pivot.

Revenue is the sum of total_fare. Each report first aggregates trips to one row
per month (map-side partial sums, one shuffle); the windows that follow run over
that month table, whose size is bounded by the calendar span of the data, so a
single ordered window over it is cheap at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.numeric import rounded_quotient, unscaled
from faretrail.operators import reference_sql as q


def _by_travel_month(trips: DataFrame, name: str = "total_revenue") -> DataFrame:
    return trips.groupBy("travel_month").agg(F.sum("total_fare").alias(name))


def _month_start(trips: DataFrame) -> DataFrame:
    return trips.withColumn("month", F.trunc("departure_date", "month"))


def _month_order() -> Window:
    return Window.orderBy(F.col("travel_month").asc_nulls_last())


def monthly_revenue_lag(trips: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous month present (gaps not filled)."""
    return (
        _by_travel_month(trips)
        .withColumn("prev_month_rev", F.lag("total_revenue").over(_month_order()))
        .orderBy(F.col("travel_month").asc_nulls_last())
    )


def _pct_change(current: str, previous: str) -> F.Column:
    """100 * (current - previous) / previous, exact, 2 places; NULL on a zero previous."""
    change = unscaled(F.col(current), 2) - unscaled(F.col(previous), 2)
    return rounded_quotient(change * 100, unscaled(F.col(previous), 2), 2, precision=38)


def monthly_growth_pct(trips: DataFrame) -> DataFrame:
    """Month-over-month revenue growth in percent."""
    return (
        _by_travel_month(trips)
        .withColumn("prev_month_revenue", F.lag("total_revenue").over(_month_order()))
        .withColumn("mom_pct_change", _pct_change("total_revenue", "prev_month_revenue"))
        .orderBy(F.col("travel_month").asc_nulls_last())
    )


def monthly_growth_delta(trips: DataFrame) -> DataFrame:
    """Month-over-month revenue change as an amount and in percent."""
    return (
        _by_travel_month(trips)
        .withColumn("prev_month_revenue", F.lag("total_revenue").over(_month_order()))
        .withColumn("mom_rev_change", F.col("total_revenue") - F.col("prev_month_revenue"))
        .withColumn("mom_pct_change", _pct_change("total_revenue", "prev_month_revenue"))
        .orderBy(F.col("travel_month").asc_nulls_last())
    )


def best_month(trips: DataFrame) -> DataFrame:
    """The one month with the highest revenue (a NULL total sorts first)."""
    return (
        _by_travel_month(trips, "mon_total_fare")
        .orderBy(F.col("mon_total_fare").desc_nulls_first(), F.col("travel_month").asc_nulls_last())
        .limit(1)
    )


def worst_month(trips: DataFrame) -> DataFrame:
    """The one month with the lowest revenue (a NULL total sorts last)."""
    return (
        _by_travel_month(trips, "mon_total_fare")
        .orderBy(F.col("mon_total_fare").asc_nulls_last(), F.col("travel_month").asc_nulls_last())
        .limit(1)
    )


def cumulative_revenue(trips: DataFrame) -> DataFrame:
    """Monthly revenue and its running total, months ascending with the NULL month last."""
    running = Window.orderBy(F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _month_start(trips)
        .groupBy("month")
        .agg(F.sum("total_fare").alias("monthly_revenue"))
        .withColumn("cumulative_revenue", F.sum("monthly_revenue").over(running).cast("decimal(22,2)"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def top_bottom_months(trips: DataFrame, n: int = 3) -> DataFrame:
    """Months ranked within n from either end by revenue; 'Top n' wins an overlap."""
    monthly = _month_start(trips).groupBy("month").agg(F.sum("total_fare").alias("revenue"))
    top = F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_first()))
    bottom = F.rank().over(Window.orderBy(F.col("revenue").asc_nulls_last()))
    return (
        monthly.withColumn("_top", top)
        .withColumn("_bottom", bottom)
        .where((F.col("_top") <= n) | (F.col("_bottom") <= n))
        .withColumn("revenue_group", F.when(F.col("_top") <= n, f"Top {n}").otherwise(f"Bottom {n}"))
        .select("month", "revenue", "revenue_group")
        .orderBy(F.col("revenue").desc_nulls_first())
    )


def route_month_pivot(trips: DataFrame, routes: Sequence[str] = ("RT001", "RT002", "RT003")) -> DataFrame:
    """One revenue column per listed route, 0 where the route had none that month.

    Conditional sums in a single aggregation: one shuffle, and months with only
    other routes still appear.
    """
    zero = F.lit(0).cast("decimal(12,2)")
    cols = [
        F.sum(F.when(F.col("route_code") == r, F.col("total_fare")).otherwise(zero)).alias(f"{r.lower()}_revenue")
        for r in routes
    ]
    return _month_start(trips).groupBy("month").agg(*cols).orderBy(F.col("month").asc_nulls_last())


# Reference SQL (DuckDB) over the raw tables.
_MONTHLY_SQL = "SELECT travel_month, CAST(sum(total_fare) AS DECIMAL(22,2)) AS total_revenue FROM trips GROUP BY travel_month"
_PREV_SQL = "lag(total_revenue) OVER (ORDER BY travel_month ASC NULLS LAST)"
_PCT_SQL = q.round_div("100 * (" + q.cents("total_revenue") + " - " + q.cents("prev_month_revenue") + ")", q.cents("prev_month_revenue"), 2, "DECIMAL(38,2)")
MONTHLY_REVENUE_LAG_SQL = q.with_trips(
    "SELECT travel_month, total_revenue, " + _PREV_SQL + " AS prev_month_rev FROM (" + _MONTHLY_SQL + ") "
    "ORDER BY travel_month ASC NULLS LAST"
)
MONTHLY_GROWTH_PCT_SQL = q.with_trips(
    "SELECT travel_month, total_revenue, prev_month_revenue, " + _PCT_SQL + " AS mom_pct_change FROM ("
    "SELECT travel_month, total_revenue, " + _PREV_SQL + " AS prev_month_revenue FROM (" + _MONTHLY_SQL + ")) "
    "ORDER BY travel_month ASC NULLS LAST"
)
MONTHLY_GROWTH_DELTA_SQL = q.with_trips(
    "SELECT travel_month, total_revenue, prev_month_revenue, "
    "CAST(total_revenue - prev_month_revenue AS DECIMAL(23,2)) AS mom_rev_change, "
    + _PCT_SQL + " AS mom_pct_change FROM ("
    "SELECT travel_month, total_revenue, " + _PREV_SQL + " AS prev_month_revenue FROM (" + _MONTHLY_SQL + ")) "
    "ORDER BY travel_month ASC NULLS LAST"
)
BEST_MONTH_SQL = q.with_trips(
    "SELECT travel_month, CAST(sum(total_fare) AS DECIMAL(22,2)) AS mon_total_fare FROM trips GROUP BY travel_month "
    "ORDER BY mon_total_fare DESC NULLS FIRST, travel_month ASC NULLS LAST LIMIT 1"
)
WORST_MONTH_SQL = q.with_trips(
    "SELECT travel_month, CAST(sum(total_fare) AS DECIMAL(22,2)) AS mon_total_fare FROM trips GROUP BY travel_month "
    "ORDER BY mon_total_fare ASC NULLS LAST, travel_month ASC NULLS LAST LIMIT 1"
)
_MONTH_SQL = "CAST(date_trunc('month', departure_date) AS DATE)"
CUMULATIVE_REVENUE_SQL = q.with_trips(
    "SELECT month, monthly_revenue, CAST(sum(monthly_revenue) OVER (ORDER BY month ASC NULLS LAST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_revenue FROM ("
    "SELECT " + _MONTH_SQL + " AS month, CAST(sum(total_fare) AS DECIMAL(22,2)) AS monthly_revenue FROM trips GROUP BY 1) "
    "ORDER BY month ASC NULLS LAST"
)
TOP_BOTTOM_MONTHS_SQL = q.with_trips(
    "SELECT month, revenue, CASE WHEN top <= 3 THEN 'Top 3' ELSE 'Bottom 3' END AS revenue_group FROM ("
    "SELECT *, rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS top, "
    "rank() OVER (ORDER BY revenue ASC NULLS LAST) AS bottom FROM ("
    "SELECT " + _MONTH_SQL + " AS month, CAST(sum(total_fare) AS DECIMAL(22,2)) AS revenue FROM trips GROUP BY 1)) "
    "WHERE top <= 3 OR bottom <= 3 ORDER BY revenue DESC NULLS FIRST"
)
ROUTE_MONTH_PIVOT_SQL = q.with_trips(
    "SELECT " + _MONTH_SQL + " AS month, "
    + ", ".join(
        f"CAST(sum(CASE WHEN route_code = '{r}' THEN total_fare ELSE 0 END) AS DECIMAL(22,2)) AS {r.lower()}_revenue"
        for r in ("RT001", "RT002", "RT003")
    )
    + " FROM trips GROUP BY 1 ORDER BY month ASC NULLS LAST"
)
