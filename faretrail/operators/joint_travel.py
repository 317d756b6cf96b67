"""What the same passengers do on several routes and days."""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.operators import reference_sql as q

SKETCH_SIZE = 14  # 2 ** 14 registers: a standard error of 0.8 %


def routes_used_together(trips: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sets of two and three routes that at least `least_share` of all passengers have travelled on: route_a, route_b, route_c, passengers.

    A passenger is a phone number. Many passengers use the same routes, so sets of routes are counted once each and weigh as many
    passengers as use exactly them. Routes that too few passengers use are left out before pairs are made, and a set of three is
    only counted if its first two routes are used together often enough. What is broadcast is the routes and pairs that pass
    `least_share`: their number follows from the share, not from the number of passengers.
    """
    used = trips.where("route_code is not null and passenger_phone != ''").groupBy("passenger_phone").agg(F.array_sort(F.collect_set("route_code")).alias("routes"))
    baskets = used.groupBy("routes").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.sum("n").alias("total"))
    enough = F.col("passengers") >= F.col("total") * F.lit(Decimal(str(least_share)))

    def frequent(sets: DataFrame, *columns: str) -> DataFrame:
        return sets.groupBy(*columns).agg(F.sum("n").alias("passengers")).join(F.broadcast(total)).where(enough).drop("total")

    single = frequent(baskets.select("n", F.explode("routes").alias("route")), "route").agg(F.collect_list("route").alias("single"))
    busy = baskets.join(F.broadcast(single)).select("n", F.array_intersect("routes", "single").alias("routes")).where(F.size("routes") > 1)
    first = busy.groupBy("routes").agg(F.sum("n").alias("n")).select("n", "routes", F.posexplode("routes").alias("i", "route_a"))
    later = first.select("n", "route_a", F.slice("routes", F.col("i") + 2, F.size("routes")).alias("later"))
    pairs = later.select("n", "route_a", "later", F.posexplode("later").alias("j", "route_b"))
    often = frequent(pairs, "route_a", "route_b")
    after = F.slice("later", F.col("j") + 2, F.size("later"))
    triples = pairs.join(F.broadcast(often.select("route_a", "route_b")), ["route_a", "route_b"]).select("n", "route_a", "route_b", F.explode(after).alias("route_c"))
    return often.select("route_a", "route_b", F.lit(None).cast("string").alias("route_c"), "passengers").unionByName(frequent(triples, "route_a", "route_b", "route_c"))


def reach_summary(trips: DataFrame) -> DataFrame:
    """One mergeable sketch of passengers per day and route: departure_date, route_code, passengers."""
    return trips.where("departure_date is not null and passenger_phone != ''").groupBy("departure_date", "route_code").agg(
        F.hll_sketch_agg("passenger_phone", F.lit(SKETCH_SIZE)).alias("passengers"))


def passenger_reach(summary: DataFrame, first: str = "2024-01-01", last: str = "2024-12-31", routes: Collection[str] | None = None) -> DataFrame:
    """About how many different passengers travelled from `first` up to each day until `last`, on `routes` or on all.

    Reads a `reach_summary` only. Days are merged over routes first; what runs along the days in one task is one sketch a day.
    """
    chosen = summary.where(F.col("departure_date").between(first, last))
    if routes is not None:
        chosen = chosen.where(F.col("route_code").isin(*routes))
    daily = chosen.groupBy("departure_date").agg(F.hll_union_agg("passengers").alias("passengers"))
    upto = Window.orderBy("departure_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("departure_date", F.hll_sketch_estimate(F.hll_union_agg("passengers").over(upto)).alias("passengers"))


# Reference SQL (DuckDB) over the raw tables.
ROUTES_USED_TOGETHER_SQL = q.with_trips(
    ", p AS (SELECT DISTINCT passenger_phone AS p, route_code AS r FROM trips WHERE route_code IS NOT NULL AND passenger_phone <> ''), "
    "s AS (SELECT a.r AS route_a, b.r AS route_b, NULL AS route_c, count(*) AS passengers FROM p a JOIN p b ON a.p = b.p AND a.r < b.r GROUP BY ALL "
    "UNION ALL SELECT a.r, b.r, c.r, count(*) FROM p a JOIN p b ON a.p = b.p AND a.r < b.r JOIN p c ON c.p = b.p AND b.r < c.r GROUP BY ALL) "
    "SELECT * FROM s WHERE passengers * 100 >= (SELECT count(DISTINCT p) FROM p)"
)
