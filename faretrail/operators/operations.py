"""Operations reports: weekday revenue, busiest departure times and vehicle load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.clock import hour_and_minute
from faretrail.functions.numeric import exact_mean, rounded_quotient
from faretrail.operators.trips import day_number, padded_day_name
from faretrail.operators import reference_sql as q


def weekday_revenue(trips: DataFrame) -> DataFrame:
    """Bookings, revenue and mean booking value (2 places) per weekday, Sunday (0) first."""
    d = F.col("departure_date")
    return (
        trips.groupBy(day_number(d).alias("day_num"), padded_day_name(d).alias("day_name"))
        .agg(
            F.count(F.lit(1)).alias("total_bookings"),
            F.sum("total_fare").alias("total_revenue"),
            exact_mean(F.col("total_fare"), 2, value_scale=2, precision=16).alias("avg_booking_value"),
        )
        .orderBy(F.col("day_num").asc_nulls_last())
    )


def busiest_departure_times(trips: DataFrame) -> DataFrame:
    """Seats per departure time, numbered from the busiest.

    Departure times form a small fixed set (a day's timetable), so the ordered
    window runs over a bounded table.
    """
    w = Window.orderBy(F.col("total_seats").desc_nulls_first(), F.col("departure_time").asc_nulls_last())
    return (
        trips.groupBy("departure_time")
        .agg(F.sum("seats_booked").alias("total_seats"))
        .withColumn("row_number", F.row_number().over(w))
    )


def vehicle_load_bands(bookings: DataFrame, low: int = 2, high: int = 3) -> DataFrame:
    """Mean seats per booking per vehicle type (1 place), banded by the unrounded mean.

    Above `high` is 'High Load', `low` to `high` inclusive 'Medium Load', below
    `low` 'Low Load'. Bands compare the exact sum with count * bound, so no
    rounding can move a mean across a bound.
    """
    per_type = bookings.groupBy("vehicle_type").agg(
        F.sum("seats_booked").alias("_seats"), F.count("seats_booked").alias("_n")
    )
    s, n = F.col("_seats"), F.col("_n")
    band = (
        F.when(n == 0, F.lit(None).cast("string"))
        .when(s > n * high, "High Load")
        .when(s >= n * low, "Medium Load")
        .otherwise("Low Load")
    )
    return per_type.select(
        "vehicle_type",
        rounded_quotient(s, n, 1, precision=15).alias("round"),
        band.alias("seat_rating"),
    )


def departure_capacity(trips: DataFrame) -> DataFrame:
    """Per route, weekday and departure time: departures, mean seats and most seats of one departure.

    A departure is one route, date and time to the minute. Trips whose date or time cannot be read are left out.
    """
    time = hour_and_minute(F.col("departure_time"))
    departures = (
        trips.where(F.col("departure_date").isNotNull() & time.isNotNull())
        .groupBy("route_code", "departure_date", time.alias("departure_time"))
        .agg(F.coalesce(F.sum("seats_booked"), F.lit(0)).alias("_seats"))
    )
    return departures.groupBy("route_code", day_number(F.col("departure_date")).alias("day_of_week"), "departure_time").agg(
        F.count(F.lit(1)).alias("departures"),
        exact_mean(F.col("_seats"), 2, precision=25).alias("avg_seats"),
        F.max("_seats").alias("peak_seats"),
    )


# Reference SQL (DuckDB) over the raw tables.
DEPARTURE_CAPACITY_SQL = q.with_trips(
    ", d AS (SELECT route_code, departure_date, lpad(split_part(departure_time, ':', 1), 2, '0') || ':' || "
    "split_part(departure_time, ':', 2) AS t, coalesce(sum(seats_booked), 0) AS seats FROM trips WHERE departure_date IS NOT NULL AND "
    + q.is_clock("departure_time") + " GROUP BY ALL) SELECT route_code, CAST(dayofweek(departure_date) AS INTEGER) AS day_of_week, "
    "t AS departure_time, count(*) AS departures, " + q.mean_2dp("seats", "DECIMAL(25,2)") + " AS avg_seats, "
    "CAST(max(seats) AS BIGINT) AS peak_seats FROM d GROUP BY ALL"
)
WEEKDAY_REVENUE_SQL = q.with_trips(
    "SELECT CAST(dayofweek(departure_date) AS INTEGER) AS day_num, "
    "rpad(strftime(departure_date, '%A'), 9, ' ') AS day_name, count(*) AS total_bookings, "
    "CAST(sum(total_fare) AS DECIMAL(22,2)) AS total_revenue, "
    + q.round_div(q.cents("sum(total_fare)"), "count(total_fare)", 2, "DECIMAL(16,2)", num_scale=2)
    + " AS avg_booking_value FROM trips GROUP BY 1, 2 ORDER BY day_num ASC NULLS LAST"
)
BUSIEST_DEPARTURE_TIMES_SQL = q.with_trips(
    "SELECT departure_time, total_seats, CAST(row_number() OVER (ORDER BY total_seats DESC NULLS FIRST, "
    "departure_time ASC NULLS LAST) AS INTEGER) AS row_number FROM (SELECT departure_time, "
    "CAST(sum(seats_booked) AS BIGINT) AS total_seats FROM trips GROUP BY departure_time)"
)
VEHICLE_LOAD_BANDS_SQL = q.with_bookings(
    "SELECT vehicle_type, " + q.round_div("s", "n", 1, "DECIMAL(15,1)") + " AS round, "
    "CASE WHEN n = 0 THEN NULL WHEN s > 3 * n THEN 'High Load' WHEN s >= 2 * n THEN 'Medium Load' "
    "ELSE 'Low Load' END AS seat_rating FROM (SELECT vehicle_type, sum(seats_booked) AS s, "
    "count(seats_booked) AS n FROM bookings GROUP BY vehicle_type)"
)
