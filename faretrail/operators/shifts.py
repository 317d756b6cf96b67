"""Months in which a route's revenue moved to another level."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.functions.numeric import rounded_quotient, unscaled


def best_cut(values: list[int], strictness: Fraction) -> list[int]:
    """Where the periods of a series start, so that squared distances to the periods' means plus a price per further period are least.

    The price is `strictness` times the squares of the uncut series. Ties go to fewer periods, then to earlier starts. Exact.
    """
    sums, squares = ([0, *accumulate(v)] for v in (values, (x * x for x in values)))

    def apart(i: int, j: int) -> Fraction:
        return squares[j] - squares[i] - Fraction((sums[j] - sums[i]) ** 2, j - i)

    price = strictness * apart(0, len(values))
    # The best way to cut the first j values: its cost, number of periods and their starts.
    best: list[tuple] = [(-price, 0, ())]
    for j in range(1, len(values) + 1):
        best.append(min((best[i][0] + apart(i, j) + price, best[i][1] + 1, (*best[i][2], i)) for i in range(j)))
    return list(best[-1][2])


def route_revenue_shifts(trips: DataFrame, first: str = "2023-01", last: str = "2024-12", strictness: float = 0.1) -> DataFrame:
    """Per route, periods of months with a level revenue: route_code, from_month, to_month, mean_revenue.

    Months run from `first` to `last` (yyyy-MM); one without trips has revenue 0. Routes without any trip in them are left out. A
    smaller `strictness` finds smaller shifts.
    """
    start, end = (dt.date.fromisoformat(f"{m}-01") for m in (first, last))
    months = (end.year - start.year) * 12 + end.month - start.month + 1
    number = (F.year("departure_date") - start.year) * 12 + F.month("departure_date") - start.month
    monthly = (trips.withColumn("month", number).where(F.col("month").between(0, months - 1)).groupBy("route_code", "month")
               .agg(F.coalesce(unscaled(F.sum("total_fare"), 2), F.lit(0)).cast("long").alias("cents")))
    series = monthly.groupBy("route_code").agg(F.map_from_entries(F.collect_list(F.struct("month", "cents"))).alias("by_month"))
    whole = series.select("route_code", F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda m: F.coalesce(F.element_at("by_month", m), F.lit(0))).alias("cents"))
    exact = Fraction(str(strictness))
    starts = F.arrow_udf(lambda c: pa.array([best_cut(v, exact) for v in c.to_pylist()], pa.list_(pa.int32())), "array<int>")
    cut = whole.withColumn("starts", starts("cents")).select("route_code", "cents", "starts", F.posexplode("starts").alias("i", "begin"))
    stop = F.coalesce(F.get("starts", F.col("i") + 1), F.lit(months))
    period = F.slice("cents", F.col("begin") + 1, stop - F.col("begin"))
    total = F.aggregate(period, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))

    def month(n: Column) -> Column:
        return F.add_months(F.lit(start), n)

    return cut.select("route_code", month(F.col("begin")).alias("from_month"), month(stop - 1).alias("to_month"),
                      rounded_quotient(total, stop - F.col("begin"), 2, 2, precision=25).alias("mean_revenue"))
