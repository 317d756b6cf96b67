"""What fares usually are, and those that were likely misread."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.operators import reference_sql as q
from faretrail.session import work_dir


def suspicious_fares(bookings: DataFrame, factor: float = 5) -> DataFrame:
    """Bookings whose fare per seat is over `factor` times their route and class's median, or under the median by that factor.

    The median is exact: of n fares in order, the one at place n/2, rounded up. It is found among the different fares with their
    counts, which each task sums first, so a busy route's bookings never come together.
    """
    group = ["route_code", "seat_class"]
    counts = bookings.where("fare_per_seat is not null").groupBy(*group, "fare_per_seat").agg(F.count(F.lit(1)).alias("n"))
    by_group = Window.partitionBy(*group)
    upto = F.sum("n").over(by_group.orderBy("fare_per_seat").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select(*group, "fare_per_seat", upto.alias("upto"), F.sum("n").over(by_group).alias("total"))
    usual = ranked.where(F.col("upto") * 2 >= F.col("total")).groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.min("fare_per_seat").alias("usual_fare"))
    times = F.lit(Decimal(str(factor)))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return bookings.join(usual, same).where(
        (F.col("fare_per_seat") > F.col("usual_fare") * times) | (F.col("fare_per_seat") * times < F.col("usual_fare"))
    ).select("booking_id", *group, "fare_per_seat", "usual_fare")


def fare_quantiles_per_route(trips: DataFrame, shares: tuple[float, ...] = (0.5, 0.9), parts: int = 1024) -> DataFrame:
    """Exact quantiles of the booking value per route, by default fare_p50 and fare_p90.

    For a share q of a route's n fares in order, it is the one at place q * n, rounded up. Null fares don't count, and a
    route without others is left out.

    The different fares are counted once. Every pass then splits the range in which a quantile lies into `parts` and
    keeps the part that holds its place, until one fare is left. So no task sorts or holds the fares of a route.
    """
    work_dir(trips.sparkSession)
    cents = (F.col("total_fare") * 100).cast("long")
    counts = trips.where("total_fare is not null").groupBy("route_code", cents.alias("cents")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    places = F.array(*[F.ceil(F.sum("n") * F.lit(Decimal(str(share)))).cast("long") for share in shares])
    ranges = counts.groupBy(F.col("route_code").alias("route")).agg(F.min("cents").alias("low"), places.alias("places"))
    wanted = ranges.select("route", "low", F.posexplode("places").alias("share", "place"))
    width = counts.agg(F.max("cents") - F.min("cents") + 1).first()[0] or 1
    while width > 1:
        held = (F.col("cents") >= F.col("low")) & (F.col("cents") < F.col("low") + width)
        width = -(-width // parts)
        split = counts.join(wanted, F.col("route_code").eqNullSafe(F.col("route")) & held).groupBy(
            "route", "share", "place", "low", F.expr(f"(cents - low) div {width}").alias("part")).agg(F.sum("n").alias("n"))
        before = F.sum("n").over(Window.partitionBy("route", "share").orderBy("part")) - F.col("n")
        wanted = split.withColumn("before", before).where("before < place and place <= before + n").select(
            "route", "share", (F.col("low") + F.col("part") * width).alias("low"), (F.col("place") - F.col("before")).alias("place"))
    fare = (F.col("low").cast("decimal(14,0)") / 100).cast("decimal(12,2)")
    return wanted.groupBy(F.col("route").alias("route_code")).agg(
        *[F.max(F.when(F.col("share") == i, fare)).alias(f"fare_p{share * 100:g}") for i, share in enumerate(shares)])


# Reference SQL (DuckDB) over the raw tables.
FARE_QUANTILES_PER_ROUTE_SQL = q.with_trips(
    ", f AS (SELECT route_code, total_fare, row_number() OVER (PARTITION BY route_code ORDER BY total_fare) AS i, "
    "count(*) OVER (PARTITION BY route_code) AS n FROM trips WHERE total_fare IS NOT NULL) "
    "SELECT route_code, max(total_fare) FILTER (WHERE i = (n + 1) // 2) AS fare_p50, "
    "max(total_fare) FILTER (WHERE i = (9 * n + 9) // 10) AS fare_p90 FROM f GROUP BY route_code"
)
SUSPICIOUS_FARES_SQL = q.with_bookings(
    ", f AS (SELECT booking_id, route_code, seat_class, fare_per_seat, row_number() OVER w AS i, "
    "count(*) OVER (PARTITION BY route_code, seat_class) AS n FROM bookings WHERE fare_per_seat IS NOT NULL "
    "WINDOW w AS (PARTITION BY route_code, seat_class ORDER BY fare_per_seat)), "
    "u AS (SELECT *, max(CASE WHEN i = (n + 1) // 2 THEN fare_per_seat END) OVER (PARTITION BY route_code, seat_class) AS usual_fare FROM f) "
    "SELECT booking_id, route_code, seat_class, fare_per_seat, usual_fare FROM u "
    "WHERE fare_per_seat > 5 * usual_fare OR fare_per_seat * 5 < usual_fare"
)
