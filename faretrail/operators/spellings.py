"""One spelling per value, so that reports don't split a route, town or vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.operators import reference_sql as q

STANDARDISED = (
    "passenger_gender", "passenger_city", "route_code", "route_from", "route_to",
    "vehicle_plate", "vehicle_type", "seat_class", "payment_method", "booking_status",
)


def standard_spellings(bookings: DataFrame, columns: tuple[str, ...] = STANDARDISED) -> DataFrame:
    """The spellings to replace: column, value, standard.

    Values of a column belong together when their letters and digits are the same but for case. The most frequent spelling is the
    standard, the least by code point on ties. Values without letter or digit stay.
    """
    values = bookings.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])))
    counts = values.where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    key = F.lower(F.regexp_replace("value", r"[^\p{L}\p{Nd}]", ""))
    keyed = counts.withColumn("key", key).where("key != ''")
    best = keyed.groupBy("column", "key").agg(F.min(F.struct((-F.col("n")).alias("n"), "value"))["value"].alias("standard"))
    return keyed.join(best, ["column", "key"]).where("value != standard").select("column", "value", "standard")


def standardise(bookings: DataFrame, spellings: DataFrame, columns: tuple[str, ...] = STANDARDISED) -> DataFrame:
    """`bookings` with each value of `columns` in its standard spelling. Only the spellings to replace are joined."""
    out = bookings
    for name in columns:
        own = spellings.where(F.col("column") == name).select(F.col("value").alias(name), F.col("standard").alias("_standard"))
        out = out.join(own, name, "left").withColumn(name, F.coalesce("_standard", name)).drop("_standard")
    return out.select(*bookings.columns)


def _standardised_sql() -> str:
    def one(c: str) -> str:
        key = rf"lower(regexp_replace({c}, '[^\p{{L}}\p{{Nd}}]', '', 'g'))"
        return (f"{c}_s AS (SELECT v, first_value(v) OVER (PARTITION BY k ORDER BY n DESC, v) AS s FROM "
                f"(SELECT {c} AS v, {key} AS k, count(*) AS n FROM bookings WHERE {c} IS NOT NULL GROUP BY ALL) WHERE k <> '')")

    replaced = ", ".join(f"coalesce({c}_s.s, {c}) AS {c}" for c in STANDARDISED)
    joins = " ".join(f"LEFT JOIN {c}_s ON {c}_s.v = b.{c}" for c in STANDARDISED)
    return q.with_bookings(f", {', '.join(map(one, STANDARDISED))} SELECT b.* REPLACE ({replaced}) FROM bookings b {joins}")


# Reference SQL (DuckDB) over the raw tables.
STANDARDISE_BOOKINGS_SQL = _standardised_sql()
