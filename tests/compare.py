"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("booking_staging", "booking_changes", "booking_exports", "live_bookings")


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff(spark_df: DataFrame, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = rows_of_sql(con, sql)
    if cols != spark_df.columns:
        return f"columns differ: {spark_df.columns} vs {cols}"
    got = rows_of_spark(spark_df)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    if got == expected:
        return None
    missing = [r for r in expected if r not in got][:3]
    extra = [r for r in got if r not in expected][:3]
    return f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}"
