"""Reading and writing the booking tables.

Staging is always read with an explicit all-text schema: inference would turn
'0712...' phone numbers into integers and drop the leading zero, and would
fail the whole load on one odd value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.schema import BOOKING_SCHEMA, CHANGE_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_staging(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Land raw bookings as 21 text columns, from Parquet or headed CSV.

    Parquet columns are cast to text (a no-op for text files); CSV is read with
    the fixed schema and no inference, keeping leading and trailing spaces. In
    CSV an unquoted empty field is NULL and a quoted empty field ("") the empty
    string: the reader's null marker is set to a character that never occurs,
    so the two are not merged.
    """
    if fmt == "csv":
        return (
            spark.read.schema(STAGING_SCHEMA)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .csv(path)
        )
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in STAGING_COLUMNS])


def read_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed bookings table written by the cleaning job."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BOOKING_SCHEMA.fields])


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read the change feed with its declared schema."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a DataFrame as Parquet."""
    df.write.mode(mode).parquet(path)


# Reference SQL (DuckDB): staging as landed.
STAGE_BOOKINGS_SQL = "SELECT * FROM booking_staging"
