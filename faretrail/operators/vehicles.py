"""Vehicles that cannot have run as booked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.clock import hour_and_minute
from faretrail.operators import reference_sql as q


def vehicle_double_bookings(trips: DataFrame, hours: int = 2) -> DataFrame:
    """Pairs of runs of one vehicle on different routes that depart less than `hours` apart.

    A run is one plate, route, date and time to the minute, however many trips it has. The earlier run comes first, at equal
    times the lesser route code. Plates count without spaces and in upper case, routes in upper case.

    Time is cut into bins as long as a run lasts. A run can only overlap with later ones in its own bin and the next, so a busy
    vehicle's runs never all meet.
    """
    length = hours * 60
    time = hour_and_minute(F.col("departure_time"))
    runs = trips.where(F.col("vehicle_plate").isNotNull() & F.col("route_code").isNotNull() & F.col("departure_date").isNotNull() & time.isNotNull()).select(
        F.upper(F.replace("vehicle_plate", F.lit(" "), F.lit(""))).alias("vehicle_plate"), F.upper("route_code").alias("route"),
        F.concat_ws(" ", F.col("departure_date").cast("string"), time).alias("departure"),
        (F.unix_date("departure_date") * 1440 + F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 4, 2).cast("int")).alias("minute"),
    ).distinct()
    bin_ = F.floor(F.col("minute") / F.lit(max(1, length)))
    first = runs.select("vehicle_plate", F.col("route").alias("first_route"), F.col("departure").alias("first_departure"),
                        F.col("minute").alias("_from"), bin_.alias("_bin"))
    second = runs.select("vehicle_plate", F.col("route").alias("second_route"), F.col("departure").alias("second_departure"),
                         F.col("minute").alias("_to"), F.explode(F.array(bin_, bin_ - 1)).alias("_bin"))
    apart = F.col("_to") - F.col("_from")
    return first.join(second, ["vehicle_plate", "_bin"]).where(
        (F.col("first_route") != F.col("second_route")) & (apart < length) & ((apart > 0) | ((apart == 0) & (F.col("first_route") < F.col("second_route"))))
    ).select("vehicle_plate", "first_route", "first_departure", "second_route", "second_departure")


# Reference SQL (DuckDB) over the raw tables.
VEHICLE_DOUBLE_BOOKINGS_SQL = q.with_trips(
    ", r AS (SELECT DISTINCT upper(replace(vehicle_plate, ' ', '')) AS p, upper(route_code) AS r, strftime(departure_date, '%Y-%m-%d') || ' ' || "
    "lpad(split_part(departure_time, ':', 1), 2, '0') || ':' || split_part(departure_time, ':', 2) AS d FROM trips "
    "WHERE vehicle_plate IS NOT NULL AND route_code IS NOT NULL AND departure_date IS NOT NULL AND " + q.is_clock("departure_time") + ") "
    "SELECT a.p AS vehicle_plate, a.r AS first_route, a.d AS first_departure, b.r AS second_route, b.d AS second_departure "
    "FROM r a JOIN r b ON a.p = b.p AND a.r <> b.r AND (a.d, a.r) < (b.d, b.r) AND CAST(b.d AS TIMESTAMP) - CAST(a.d AS TIMESTAMP) < INTERVAL 2 HOUR"
)
