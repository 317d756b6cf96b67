"""Approximate answers that stay small however large the data grows.

* Heavy routes: `approx_top_k`, a frequent-items sketch of fixed size that is built in
  each task and merged; NULL is counted beside it.
* Distinct passengers per route: HyperLogLog++ (`approx_count_distinct`).
* Fare quantiles per route: the Greenwald-Khanna style sketch behind
  `percentile_approx`, which returns values that occur in the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, share: float = 0.05, error: float = 0.01) -> DataFrame:
    """Values of `column` holding at least `share` of the rows, with counts within `error` * N.

    Every value with count >= share * N is returned and none with count below
    (share - error) * N; NULL is a value of its own.
    """
    # The sketch is off by at most 3.5 / size, and holds three quarters of its size: half the error allowed.
    tracked = math.ceil(5.25 / error)
    reported = math.ceil(2 / (share - error))
    value = F.col(column).cast("string")
    summary = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(value.isNull()).alias("_nulls"),
        F.call_function("approx_top_k", value, F.lit(reported), F.lit(tracked)).alias("_top"),
    )
    found = summary.select("_rows", "_nulls", F.explode_outer("_top").alias("_t")).select("_rows", "_t.item", "_t.count")
    nulls = summary.select("_rows", F.lit(None).cast("string").alias("item"), F.col("_nulls").alias("count"))
    return (
        found.where(F.col("item").isNotNull()).unionByName(nulls)
        .where((F.col("count") > 0) & (F.col("count") >= F.lit(share - error / 2) * F.col("_rows")))
        .select(F.col("item").alias(column), F.col("count").alias("est_count"))
    )


def frequent_routes_approx(bookings: DataFrame, share: float = 0.05) -> DataFrame:
    """Routes carrying at least `share` of all bookings, with approximate counts."""
    return frequent_items(bookings, "route_code", share).withColumnRenamed("est_count", "est_bookings")


def approx_distinct_passengers_per_route(trips: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct passenger phones per route (HyperLogLog++)."""
    return trips.groupBy("route_code").agg(
        F.approx_count_distinct("passenger_phone", rsd=relative_error).alias("est_passengers")
    )


def approx_fare_quantiles_per_route(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile booking value per route."""
    q = F.percentile_approx("total_fare", [0.5, 0.9], accuracy)
    return (
        trips.where(F.col("total_fare").isNotNull())
        .groupBy("route_code")
        .agg(q.alias("_q"))
        .select(
            "route_code",
            F.col("_q")[0].cast("decimal(12,2)").alias("fare_p50"),
            F.col("_q")[1].cast("decimal(12,2)").alias("fare_p90"),
        )
    )
