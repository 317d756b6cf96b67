"""Passenger reports: top home cities, gender by seat class, satisfaction split and spend tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.numeric import float_mean, rounded_quotient
from faretrail.functions.ordering import ntiles
from faretrail.operators import reference_sql as q


def top_passenger_cities(trips: DataFrame, n: int = 3, fare_col: str = "fare_per_seat") -> DataFrame:
    """The n home cities with the most trips, with seats, revenue and mean fare.

    `fare_col` is the column averaged: the unit fare by default, or total_fare for
    the published insights view. The top-n is a TakeOrderedAndProject: each task
    keeps its best n, so no sort of all cities is needed.
    """
    return (
        trips.groupBy("passenger_city")
        .agg(
            F.count(F.lit(1)).alias("total_bookings"),
            F.sum("seats_booked").alias("total_seats"),
            F.sum("total_fare").alias("total_revenue"),
            float_mean(F.col(fare_col)).alias("avg_fare"),
        )
        .orderBy(F.col("total_bookings").desc(), F.col("passenger_city").asc_nulls_last())
        .limit(n)
    )


def gender_class_pivot(trips: DataFrame) -> DataFrame:
    """Per gender: Economy and Business trip counts and revenue side by side, 0 when absent."""
    zero = F.lit(0).cast("decimal(12,2)")
    return trips.groupBy("passenger_gender").agg(
        F.count_if(F.col("seat_class") == "Economy").alias("total_economy"),
        F.count_if(F.col("seat_class") == "Business").alias("total_business"),
        F.sum(F.when(F.col("seat_class") == "Economy", F.col("total_fare")).otherwise(zero)).alias("economy_revenue"),
        F.sum(F.when(F.col("seat_class") == "Business", F.col("total_fare")).otherwise(zero)).alias("business_revenue"),
    )


def satisfaction_share(trips: DataFrame) -> DataFrame:
    """Trips per satisfaction label, with their percentage of all trips (1 place).

    The whole-table window runs over the four label rows only.
    """
    counts = trips.groupBy("satisfaction").agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    return counts.withColumn("pct", rounded_quotient(F.col("cnt") * 100, total, 1, precision=25)).orderBy(
        F.col("cnt").desc()
    )


def spend_quartiles(trips: DataFrame, tiles: int = 4, top_label: str = "Top Spender") -> DataFrame:
    """Passengers cut into equal-count spend tiers; the top tier is labelled `top_label`.

    Passengers are ordered by total spend ascending (NULL last), then name
    (NULL last); tile k takes consecutive positions and the first n mod tiles
    tiles take one extra name. Positions come from a distributed range sort,
    since the number of passengers grows with the data.
    """
    spent = trips.groupBy("passenger_name").agg(F.sum("total_fare").alias("total_spent"))
    tiled = ntiles(
        spent,
        [F.col("total_spent").asc_nulls_last(), F.col("passenger_name").asc_nulls_last()],
        tiles,
        name="_tile",
    )
    return tiled.select(
        "passenger_name",
        "total_spent",
        F.when(F.col("_tile") == tiles, top_label).otherwise(F.col("_tile").cast("string")).alias("quartile"),
    ).orderBy(F.col("total_spent").desc_nulls_first())


def passenger_retention(trips: DataFrame) -> DataFrame:
    """How many passengers travel again in the months after their first trip, by month of first trip.

    A passenger is a cleaned phone number. The months of one passenger are few, so they are gathered as a set.
    """
    month = F.trunc("departure_date", "month")
    months = (
        trips.where(F.col("departure_date").isNotNull() & (F.col("passenger_phone") != ""))
        .groupBy("passenger_phone").agg(F.collect_set(month).alias("_months"))
        .select(F.array_min("_months").alias("first_month"), F.explode("_months").alias("_month"))
    )
    counts = months.groupBy(
        "first_month", F.months_between("_month", "first_month").cast("int").alias("months_later")
    ).agg(F.count(F.lit(1)).alias("passengers"))
    everyone = F.max("passengers").over(Window.partitionBy("first_month"))
    return counts.withColumn("retained_pct", rounded_quotient(F.col("passengers") * 100, everyone, 1, precision=25))


# Reference SQL (DuckDB) over the raw tables.
PASSENGER_RETENTION_SQL = q.with_trips(
    ", t AS (SELECT DISTINCT passenger_phone AS p, CAST(date_trunc('month', departure_date) AS DATE) AS m FROM trips "
    "WHERE departure_date IS NOT NULL AND passenger_phone <> ''), "
    "f AS (SELECT p, min(m) AS first_month FROM t GROUP BY p), "
    "size AS (SELECT first_month, count(*) AS n FROM f GROUP BY first_month), "
    "c AS (SELECT first_month, CAST(date_diff('month', first_month, m) AS INTEGER) AS months_later, count(*) AS passengers "
    "FROM t JOIN f USING (p) GROUP BY ALL) SELECT first_month, months_later, passengers, "
    + q.round_div("100 * passengers", "n", 1, "DECIMAL(25,1)") + " AS retained_pct FROM c JOIN size USING (first_month)"
)
def _top_cities_sql(fare_col: str) -> str:
    return q.with_trips(
        "SELECT passenger_city, count(*) AS total_bookings, CAST(sum(seats_booked) AS BIGINT) AS total_seats, "
        "CAST(sum(total_fare) AS DECIMAL(22,2)) AS total_revenue, " + q.float_mean(fare_col) + " AS avg_fare "
        "FROM trips GROUP BY passenger_city ORDER BY total_bookings DESC, passenger_city ASC NULLS LAST LIMIT 3"
    )


TOP_PASSENGER_CITIES_SQL = _top_cities_sql("fare_per_seat")
PASSENGER_INSIGHTS_SQL = _top_cities_sql("total_fare")
GENDER_CLASS_PIVOT_SQL = q.with_trips(
    "SELECT passenger_gender, count(*) FILTER (WHERE seat_class = 'Economy') AS total_economy, "
    "count(*) FILTER (WHERE seat_class = 'Business') AS total_business, "
    "CAST(sum(CASE WHEN seat_class = 'Economy' THEN total_fare ELSE 0 END) AS DECIMAL(22,2)) AS economy_revenue, "
    "CAST(sum(CASE WHEN seat_class = 'Business' THEN total_fare ELSE 0 END) AS DECIMAL(22,2)) AS business_revenue "
    "FROM trips GROUP BY passenger_gender"
)
SATISFACTION_SHARE_SQL = q.with_trips(
    "SELECT satisfaction, cnt, " + q.round_div("100 * cnt", "sum(cnt) OVER ()", 1, "DECIMAL(25,1)")
    + " AS pct FROM (SELECT satisfaction, count(*) AS cnt FROM trips GROUP BY satisfaction) ORDER BY cnt DESC"
)
SPEND_QUARTILES_SQL = q.with_trips(
    "SELECT passenger_name, total_spent, CASE WHEN tile = 4 THEN 'Top Spender' ELSE CAST(tile AS VARCHAR) END "
    "AS quartile FROM (SELECT *, ntile(4) OVER (ORDER BY total_spent ASC NULLS LAST, passenger_name ASC NULLS LAST) "
    "AS tile FROM (SELECT passenger_name, CAST(sum(total_fare) AS DECIMAL(22,2)) AS total_spent FROM trips "
    "GROUP BY passenger_name)) ORDER BY total_spent DESC NULLS FIRST"
)
