"""Comparing staged bookings with the live booking table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.operators import reference_sql as q
from faretrail.schema import STAGING_COLUMNS


def staging_drift(staged: DataFrame, live: DataFrame) -> DataFrame:
    """Live bookings that equal no staged row: 'missing' when their id was never staged, else 'stale'.

    Both sides are cleaned and typed. Live ids are unique, so the join gives at most one row per staged row, and the
    check per id combines in each task before the shuffle, however often one id was staged.
    """
    own = live.select("booking_id", F.struct(*STAGING_COLUMNS).alias("_live"))
    pulled = staged.select(F.col("booking_id").alias("_id"), F.struct(*STAGING_COLUMNS).alias("_staged"))
    compared = own.join(pulled, F.col("booking_id") == F.col("_id"), "left")
    per_booking = compared.groupBy("booking_id").agg(
        F.count("_id").alias("_rows"),
        F.bool_or(F.col("_id").isNotNull() & F.col("_live").eqNullSafe(F.col("_staged"))).alias("_same"),
        F.first("_live.booking_status").alias("live_status"),
    )
    return per_booking.where(~F.col("_same")).select(
        "booking_id", F.when(F.col("_rows") == 0, "missing").otherwise("stale").alias("state"), "live_status")


def _typed(table: str) -> str:
    from faretrail.operators.cleaning import BOOKINGS_SQL

    text = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in STAGING_COLUMNS)
    return BOOKINGS_SQL.replace("booking_staging", f"(SELECT {text} FROM {table})")


# Reference SQL (DuckDB) over the raw tables.
STAGING_DRIFT_SQL = q.with_bookings(
    f", live AS ({_typed('live_bookings')}), changed AS (SELECT * FROM live EXCEPT SELECT * FROM bookings) "
    "SELECT booking_id, CASE WHEN booking_id IN (SELECT booking_id FROM bookings) THEN 'stale' ELSE 'missing' END AS state, "
    "booking_status AS live_status FROM changed"
)
