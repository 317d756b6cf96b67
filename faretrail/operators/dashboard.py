"""Dashboard datasets: headline figures and vehicle-type ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.numeric import exact_mean
from faretrail.operators import reference_sql as q


def kpi_summary(trips: DataFrame) -> DataFrame:
    """Total revenue, total seats and mean passenger rating (2 places) of completed trips."""
    return trips.agg(
        F.sum("total_fare").alias("total_revenue"),
        F.sum("seats_booked").alias("total_seats"),
        exact_mean(F.col("trip_rating"), 2, precision=16).alias("avg_trip_rating"),
    )


def vehicle_type_performance(trips: DataFrame) -> DataFrame:
    """Vehicle types ranked by revenue; a NULL revenue ranks after every value.

    Vehicle types are a handful of labels, so the ranking window is tiny.
    """
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last())
    return (
        trips.groupBy("vehicle_type")
        .agg(F.sum("total_fare").alias("total_revenue"))
        .withColumn("rank", F.rank().over(w))
        .orderBy("rank")
    )


# Reference SQL (DuckDB) over the raw tables.
KPI_SUMMARY_SQL = q.with_trips(
    "SELECT CAST(sum(total_fare) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(seats_booked) AS BIGINT) AS total_seats, "
    + q.mean_2dp("trip_rating") + " AS avg_trip_rating FROM trips"
)
VEHICLE_TYPE_PERFORMANCE_SQL = q.with_trips(
    "SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank FROM ("
    "SELECT vehicle_type, CAST(sum(total_fare) AS DECIMAL(22,2)) AS total_revenue FROM trips GROUP BY vehicle_type) "
    "ORDER BY rank"
)
