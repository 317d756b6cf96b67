"""Names that are likely misspellings of each other.

Two names at distance 2 or less become equal when at most two characters are taken out of each. So every name is
listed under all it can become that way, and names that share an entry are compared. Few others meet. The number of
entries grows with the square of a name's length, so long names go by their thirds instead: of three parts of the
shorter name, one stands unchanged in the longer, at most two places off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST = 2
LONG = 40


def _with_one_less(text: Column) -> Column:
    """Every text with one character taken out; none for an empty text."""
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))).otherwise(F.array().cast("array<string>"))


def _pairs(entries: DataFrame) -> DataFrame:
    """Names of one role that share an entry and are close enough."""
    one = entries.select("role", "_entry", "name", F.length("name").alias("_n"))
    other = entries.select("role", "_entry", F.col("name").alias("other_name"), F.length("name").alias("_m"))
    distance = F.levenshtein("name", "other_name", MOST)
    return (one.join(other, ["role", "_entry"]).where((F.col("name") < F.col("other_name")) & (F.abs(F.col("_n") - F.col("_m")) <= MOST))
            .select("role", "name", "other_name").distinct().withColumn("distance", distance).where(F.col("distance") >= 1))


def similar_names(bookings: DataFrame) -> DataFrame:
    """Driver names, and passenger names, at most two typing errors apart, with how many bookings bear each.

    An error is one character inserted, left out or replaced. Nulls and empty names are left out. Per role and pair: role, name (the
    lesser by code point), other_name, distance, name_rows, other_rows.
    """
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}_name").alias("name")) for r in ("driver", "passenger")])
    names = bookings.select(F.inline(roles)).where("name != ''").groupBy("role", "name").agg(F.count(F.lit(1)).alias("rows"))
    name, n = F.col("name"), F.length("name")

    less = F.array_distinct(F.concat(F.array(name), _with_one_less(name)))
    less = F.array_distinct(F.concat(less, F.flatten(F.transform(less, _with_one_less))))
    short = names.where(n <= LONG + MOST).select("role", "name", F.explode(F.transform(less, lambda x: F.xxhash64(x))).alias("_entry"))

    def third(length: Column, part: int, start: Column) -> Column:
        """The part of `name` from `start` that is as long as third number `part` of a name of `length`."""
        size = F.floor(length * (part + 1) / 3) - F.floor(length * part / 3)
        return F.xxhash64(length, F.lit(part), F.substr(name, (start + 1).cast("int"), size.cast("int")))

    own = [third(n, p, F.floor(n * p / 3)) for p in range(3)]
    shifted = [third(n - less_by, p, F.floor((n - less_by) * p / 3) + off)
               for less_by in range(MOST + 1) for p in range(3) for off in range(-MOST, MOST + 1)]
    long = names.where(n > LONG)
    thirds = long.select("role", "name", F.explode(F.array_distinct(F.array(*own, *shifted))).alias("_entry"))
    found = _pairs(short).unionByName(_pairs(thirds)).distinct()
    rows = names.select("role", "name", F.col("rows").alias("name_rows"))
    others = names.select("role", F.col("name").alias("other_name"), F.col("rows").alias("other_rows"))
    return found.join(rows, ["role", "name"]).join(others, ["role", "other_name"]).select(
        "role", "name", "other_name", "distance", "name_rows", "other_rows")
