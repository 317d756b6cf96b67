"""Report views in the catalog, for SQL users and other tools.

Each view is SQL text over the location of a bookings table, so every read sees the files
that are there then, appended and overwritten ones included. With a catalog that outlives
the session (a Hive metastore), later sessions and other tools read the same views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOKINGS_VIEW = "bookings"

# In the order in which they build on each other.
VIEWS = {
    "v_clean_trips": """
        SELECT *,
            date_format(departure_date, 'yyyy-MM') AS travel_month,
            concat(rpad(date_format(departure_date, 'MMMM'), 9, ' '), ' ', date_format(departure_date, 'yyyy')) AS month_label,
            rpad(date_format(departure_date, 'EEEE'), 9, ' ') AS day_name,
            dayofmonth(departure_date) AS month_num,
            dayofweek(departure_date) - 1 AS day_of_week,
            fare_per_seat * seats_booked AS calculated_fare,
            CASE WHEN trip_rating BETWEEN 4 AND 5 THEN 'Satisfied' WHEN trip_rating = 3 THEN 'Neutral'
                WHEN trip_rating BETWEEN 1 AND 2 THEN 'Unsatisfied' ELSE 'No Rating' END AS satisfaction
        FROM bookings WHERE booking_status = 'Completed'""",
    "v_route_performance": """
        SELECT route_code, route_from, route_to, sum(total_fare) AS total_revenue
        FROM v_clean_trips GROUP BY route_code, route_from, route_to
        ORDER BY total_revenue DESC NULLS FIRST""",
    # Drivers are numbered within narrow bands of revenue, after those in higher bands. There are a few
    # thousand bands whatever the number of drivers, so only the bands are summed up in one place.
    "v_driver_performance": """
        WITH per_driver AS (
            SELECT *, CAST(sign(total_revenue) * floor(100 * ln(1 + abs(total_revenue))) AS INT) AS band FROM (
                SELECT driver_name, sum(fare_per_seat) AS total_revenue,
                    try_divide(CAST(sum(driver_rating) AS DOUBLE), CAST(count(driver_rating) AS DOUBLE)) AS avg_driver_rating
                FROM v_clean_trips GROUP BY driver_name)),
        bands AS (
            SELECT band, coalesce(sum(drivers) OVER (
                ORDER BY band DESC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
            FROM (SELECT band, count(*) AS drivers FROM per_driver GROUP BY band))
        SELECT d.driver_name, d.total_revenue, d.avg_driver_rating,
            CAST(b.ahead + row_number() OVER (
                PARTITION BY d.band ORDER BY d.total_revenue DESC NULLS FIRST, d.driver_name ASC NULLS LAST) AS INT) AS row_number
        FROM per_driver d JOIN bands b ON d.band <=> b.band
        ORDER BY avg_driver_rating DESC NULLS FIRST""",
    "v_monthly_revenue": """
        SELECT travel_month, total_revenue, lag(total_revenue) OVER (ORDER BY travel_month ASC NULLS LAST) AS prev_month_rev
        FROM (SELECT travel_month, sum(total_fare) AS total_revenue FROM v_clean_trips GROUP BY travel_month)
        ORDER BY travel_month ASC NULLS LAST""",
    "v_cancellation_analysis": """
        SELECT route_code, concat(route_from, ' → ', route_to) AS route, total, completed, cancelled, no_show,
            CAST(round(CAST(100 * (cancelled + no_show) AS DECIMAL(20,0)) / CAST(total AS DECIMAL(18,0)), 1) AS DECIMAL(25,1))
                AS cancel_rate_pct
        FROM (
            SELECT route_code, route_from, route_to, count(*) AS total,
                count_if(booking_status = 'Completed') AS completed,
                count_if(booking_status = 'Cancelled') AS cancelled,
                count_if(booking_status = 'No Show') AS no_show
            FROM bookings GROUP BY route_code, route_from, route_to)
        ORDER BY cancel_rate_pct DESC NULLS FIRST""",
    "v_passenger_insights": """
        SELECT passenger_city, count(*) AS total_bookings, sum(seats_booked) AS total_seats, sum(total_fare) AS total_revenue,
            try_divide(CAST(sum(total_fare) AS DOUBLE), CAST(count(total_fare) AS DOUBLE)) AS avg_fare
        FROM v_clean_trips GROUP BY passenger_city
        ORDER BY total_bookings DESC, passenger_city ASC NULLS LAST LIMIT 3""",
}


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Publish the Parquet table at `path` as the view `name`; publishing again moves the name to another table."""
    location = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`")


def publish_views(spark: SparkSession, bookings_path: str) -> dict[str, DataFrame]:
    """Publish the bookings table at `bookings_path` as `bookings`, with the trips and report views over it."""
    publish_table(spark, BOOKINGS_VIEW, bookings_path)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return {name: spark.table(name) for name in (BOOKINGS_VIEW, *VIEWS)}
