"""Driver reports: leaderboard, passenger satisfaction, rank by vehicle type, rating bands.

Drivers are grouped by cleaned name, so namesakes merge. The number of driver
names grows with the data (spelling variants included), so global numberings
and ranks over drivers use the distributed positions of
`faretrail.functions.ordering` instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.numeric import exact_mean, float_mean
from faretrail.functions.ordering import ranks_of_value, row_numbers
from faretrail.operators import reference_sql as q


def driver_leaderboard(trips: DataFrame, revenue_col: str = "fare_per_seat") -> DataFrame:
    """Summed unit fares, mean driver rating, and a number by that sum.

    Revenue here is the sum of `revenue_col`, the unit fare by default, as the
    source reports compute it. Numbered by revenue descending (NULL first), then
    name ascending (NULL last); rows ordered by mean rating descending, NULL first.
    """
    per_driver = trips.groupBy("driver_name").agg(
        F.sum(revenue_col).alias("total_revenue"),
        float_mean(F.col("driver_rating")).alias("avg_driver_rating"),
    )
    numbered = row_numbers(
        per_driver,
        [F.col("total_revenue").desc_nulls_first(), F.col("driver_name").asc_nulls_last()],
    )
    return numbered.select("driver_name", "total_revenue", "avg_driver_rating", "row_number").orderBy(
        F.col("avg_driver_rating").desc_nulls_first()
    )


def driver_satisfaction(trips: DataFrame, revenue_col: str = "fare_per_seat") -> DataFrame:
    """Summed unit fares, mean driver rating and mean passenger rating per driver."""
    return (
        trips.groupBy("driver_name")
        .agg(
            F.sum(revenue_col).alias("total_revenue"),
            float_mean(F.col("driver_rating")).alias("avg_driver_rating"),
            exact_mean(F.col("trip_rating"), 2, precision=16).alias("avg_trip_rating"),
        )
        .orderBy(F.col("avg_trip_rating").desc_nulls_first())
    )


def driver_rank_by_vehicle(trips: DataFrame) -> DataFrame:
    """Per driver and vehicle type: trips, revenue, passenger rating and two revenue ranks."""
    pairs = trips.groupBy("driver_name", "vehicle_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_fare").alias("total_revenue"),
        exact_mean(F.col("trip_rating"), 2, precision=16).alias("avg_passenger_rating"),
    )
    ranked = ranks_of_value(pairs, "total_revenue", "vehicle_type", "overall_rank", "vehicle_rank")
    return ranked.select(
        "driver_name", "vehicle_type", "total_trips", "total_revenue", "avg_passenger_rating",
        "overall_rank", "vehicle_rank",
    ).orderBy("overall_rank")


def driver_rating_bands(trips: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Mean passenger rating of trips with drivers rated at least `threshold` versus the rest."""
    band = F.when(F.col("driver_rating") >= F.lit(threshold).cast("decimal(3,2)"), "High-rated").otherwise("Standard")
    return (
        trips.groupBy(band.alias("driver_group"))
        .agg(exact_mean(F.col("trip_rating"), 2, precision=16).alias("avg_passenger_rating"))
        .orderBy(F.col("avg_passenger_rating").desc_nulls_first())
    )


def top_rated_driver(trips: DataFrame) -> DataFrame:
    """The driver or drivers with the greatest mean driver rating (6 places), the promotion pick."""
    per_driver = trips.groupBy("driver_name").agg(
        exact_mean(F.col("driver_rating"), 6, value_scale=2, precision=10).alias("avg_driver_rating")
    ).where(F.col("avg_driver_rating").isNotNull())
    best = per_driver.agg(F.max("avg_driver_rating").alias("_best"))
    return per_driver.join(F.broadcast(best), F.col("avg_driver_rating") == F.col("_best")).drop("_best")


def driver_consistency(trips: DataFrame, target: str = "4.0") -> DataFrame:
    """Per driver: months with passenger ratings, months whose mean reaches `target`, the longest run of those, the worst mean.

    A month without a rating breaks a run. Trips are summed per month first, so a driver's window holds one row a month.
    """
    d = F.col("departure_date")
    monthly = (
        trips.where(F.col("driver_name").isNotNull() & d.isNotNull() & F.col("trip_rating").isNotNull())
        .groupBy("driver_name", (F.year(d) * 12 + F.month(d)).alias("_month"))
        .agg(
            (F.sum("trip_rating") >= F.count("trip_rating") * F.lit(target).cast("decimal(4,2)")).cast("long").alias("_good"),
            exact_mean(F.col("trip_rating"), 2, precision=16).alias("_rating"),
        )
    )
    so_far = F.sum("_good").over(Window.partitionBy("driver_name").orderBy("_month"))
    # Good months that follow each other share the difference between month and number.
    runs = monthly.withColumn("_run", F.col("_month") - so_far).groupBy("driver_name", "_run").agg(
        F.count(F.lit(1)).alias("_rated"), F.sum("_good").alias("_good"), F.min("_rating").alias("_rating"))
    return runs.groupBy("driver_name").agg(
        F.sum("_rated").alias("rated_months"), F.sum("_good").alias("good_months"),
        F.max("_good").alias("longest_run"), F.min("_rating").alias("worst_rating"))


def driver_rating_before_trip(trips: DataFrame) -> DataFrame:
    """Each trip beside its driver's mean rating on the latest earlier day with one: booking_id, driver_name, departure_date, rating_before, trip_rating.

    Trips of the same day never count. A driver's trips are folded to one row per day before the days are put in order, so a busy
    driver's trips never come together.
    """
    known = trips.where("driver_name is not null and departure_date is not null")
    days = known.groupBy("driver_name", "departure_date").agg(exact_mean(F.col("driver_rating"), 2, value_scale=2, precision=3).alias("rating"))
    earlier = Window.partitionBy("driver_name").orderBy("departure_date").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("driver_name", "departure_date", F.last("rating", ignorenulls=True).over(earlier).alias("rating_before"))
    return known.join(before, ["driver_name", "departure_date"]).select("booking_id", "driver_name", "departure_date", "rating_before", "trip_rating")


# Reference SQL (DuckDB) over the raw tables.
DRIVER_CONSISTENCY_SQL = q.with_trips(
    ", m AS (SELECT driver_name, date_diff('month', DATE '1970-01-01', departure_date) AS month, "
    "sum(trip_rating) >= 4 * count(*) AS good, " + q.mean_2dp("trip_rating") + " AS rating FROM trips "
    "WHERE driver_name IS NOT NULL AND departure_date IS NOT NULL AND trip_rating IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT driver_name, count(*) AS run FROM (SELECT driver_name, month - row_number() OVER (PARTITION BY driver_name "
    "ORDER BY month) AS part FROM m WHERE good) GROUP BY driver_name, part) "
    "SELECT driver_name, count(*) AS rated_months, count(*) FILTER (WHERE good) AS good_months, "
    "coalesce((SELECT max(run) FROM r WHERE r.driver_name = m.driver_name), 0) AS longest_run, min(rating) AS worst_rating "
    "FROM m GROUP BY driver_name"
)
DRIVER_LEADERBOARD_SQL = q.with_trips(
    "SELECT driver_name, total_revenue, avg_driver_rating, "
    "CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, driver_name ASC NULLS LAST) AS INTEGER) "
    "AS row_number FROM (SELECT driver_name, CAST(sum(fare_per_seat) AS DECIMAL(22,2)) AS total_revenue, "
    + q.float_mean("driver_rating") + " AS avg_driver_rating FROM trips GROUP BY driver_name) "
    "ORDER BY avg_driver_rating DESC NULLS FIRST"
)
DRIVER_SATISFACTION_SQL = q.with_trips(
    "SELECT driver_name, CAST(sum(fare_per_seat) AS DECIMAL(22,2)) AS total_revenue, "
    + q.float_mean("driver_rating") + " AS avg_driver_rating, "
    + q.mean_2dp("trip_rating") + " AS avg_trip_rating FROM trips GROUP BY driver_name "
    "ORDER BY avg_trip_rating DESC NULLS FIRST"
)
DRIVER_RANK_BY_VEHICLE_SQL = q.with_trips(
    "SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS overall_rank, "
    "CAST(rank() OVER (PARTITION BY vehicle_type ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) "
    "AS vehicle_rank FROM (SELECT driver_name, vehicle_type, count(*) AS total_trips, "
    "CAST(sum(total_fare) AS DECIMAL(22,2)) AS total_revenue, "
    + q.mean_2dp("trip_rating") + " AS avg_passenger_rating FROM trips GROUP BY driver_name, vehicle_type) "
    "ORDER BY overall_rank"
)
DRIVER_RATING_BANDS_SQL = q.with_trips(
    "SELECT CASE WHEN driver_rating >= 4.5 THEN 'High-rated' ELSE 'Standard' END AS driver_group, "
    + q.mean_2dp("trip_rating") + " AS avg_passenger_rating FROM trips GROUP BY 1 "
    "ORDER BY avg_passenger_rating DESC NULLS FIRST"
)
TOP_RATED_DRIVER_SQL = q.with_trips(
    "SELECT driver_name, avg_driver_rating FROM (SELECT *, max(avg_driver_rating) OVER () AS best FROM ("
    "SELECT driver_name, "
    + q.round_div(q.cents("sum(driver_rating)"), "count(driver_rating)", 6, "DECIMAL(10,6)", num_scale=2)
    + " AS avg_driver_rating FROM trips GROUP BY driver_name)) "
    "WHERE avg_driver_rating IS NOT NULL AND avg_driver_rating = best"
)
DRIVER_RATING_BEFORE_TRIP_SQL = q.with_trips(
    ", d AS (SELECT driver_name AS n, departure_date AS day, " + q.round_div(q.cents("sum(driver_rating)"), "count(driver_rating)", 2, "DECIMAL(3,2)", num_scale=2)
    + " AS rating FROM trips WHERE driver_rating IS NOT NULL AND departure_date IS NOT NULL GROUP BY ALL) "
    "SELECT booking_id, driver_name, departure_date, rating AS rating_before, trip_rating "
    "FROM (FROM trips WHERE driver_name IS NOT NULL AND departure_date IS NOT NULL) t ASOF LEFT JOIN d ON t.driver_name = d.n AND t.departure_date > d.day"
)
