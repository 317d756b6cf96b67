"""Completed trips: the base every route, driver, revenue and passenger report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from faretrail.operators import reference_sql as q


def satisfaction_label(rating):
    """4-5 Satisfied, 3 Neutral, 1-2 Unsatisfied, anything else (NULL, 0, 6) No Rating."""
    return (
        F.when(rating.between(4, 5), "Satisfied")
        .when(rating == 3, "Neutral")
        .when(rating.between(1, 2), "Unsatisfied")
        .otherwise("No Rating")
    )


def padded_day_name(d):
    """English weekday name right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(d, "EEEE"), 9, " ")


def day_number(d):
    """Weekday number, Sunday 0 to Saturday 6."""
    return F.dayofweek(d) - 1


def clean_trips(bookings: DataFrame) -> DataFrame:
    """Completed bookings (status exactly 'Completed') with seven derived columns.

    The filter sits directly above the scan, so Parquet row groups are skipped
    by the pushed predicate, and reports that read a few columns prune the rest.
    """
    d = F.col("departure_date")
    return bookings.where(F.col("booking_status") == "Completed").withColumns(
        {
            "travel_month": F.date_format(d, "yyyy-MM"),
            "month_label": F.concat(F.rpad(F.date_format(d, "MMMM"), 9, " "), F.lit(" "), F.date_format(d, "yyyy")),
            "day_name": padded_day_name(d),
            "month_num": F.dayofmonth(d),
            "day_of_week": day_number(d),
            "calculated_fare": F.col("fare_per_seat") * F.col("seats_booked"),
            "satisfaction": satisfaction_label(F.col("trip_rating")),
        }
    )


# Reference SQL (DuckDB): completed trips over the cleaned bookings.
TRIPS_SQL = (
    "SELECT *, strftime(departure_date, '%Y-%m') AS travel_month, "
    "rpad(strftime(departure_date, '%B'), 9, ' ') || ' ' || strftime(departure_date, '%Y') AS month_label, "
    "rpad(strftime(departure_date, '%A'), 9, ' ') AS day_name, "
    "CAST(day(departure_date) AS INTEGER) AS month_num, "
    "CAST(dayofweek(departure_date) AS INTEGER) AS day_of_week, "
    "CAST(fare_per_seat * seats_booked AS DECIMAL(23,2)) AS calculated_fare, "
    "CASE WHEN trip_rating BETWEEN 4 AND 5 THEN 'Satisfied' WHEN trip_rating = 3 THEN 'Neutral' "
    "WHEN trip_rating BETWEEN 1 AND 2 THEN 'Unsatisfied' ELSE 'No Rating' END AS satisfaction "
    "FROM bookings WHERE booking_status = 'Completed'"
)

V_CLEAN_TRIPS_SQL = q.with_trips("SELECT * FROM trips")
