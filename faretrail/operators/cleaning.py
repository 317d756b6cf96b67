"""Cleaning staging rows into typed bookings, and checks on a cleaning run.

The rules follow the source system's manual clean-up: names are title-cased,
phones normalised, five date formats read, currency text reduced to digits, and
the text cast to typed columns. Each rule is a projection, so the whole chain
runs as one pass over the rows with no shuffle, and no row is dropped or merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.functions.cleaning import (
    clean_phone,
    digits_only,
    digits_to_decimal,
    iso_date,
    parse_mixed_date,
    strip_white_space,
    title_case_words,
    to_decimal,
    to_int,
)
from faretrail.operators import reference_sql as q
from faretrail.schema import STAGING_COLUMNS

NAME_COLUMNS = ("passenger_name", "driver_name")
AMOUNT_COLUMNS = ("fare_per_seat", "total_fare")


def clean_names(raw: DataFrame, columns=NAME_COLUMNS) -> DataFrame:
    """Trim and title-case every word of the name columns."""
    return raw.withColumns({c: title_case_words(F.col(c)) for c in columns})


def clean_phones(raw: DataFrame, prefix: str = "+254") -> DataFrame:
    """Normalise passenger_phone (hyphens, country prefix, blanks)."""
    return raw.withColumn("passenger_phone", clean_phone(F.col("passenger_phone"), prefix))


def parse_departure_dates(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Read departure_date text in its five formats into a date."""
    return raw.withColumn("departure_date", parse_mixed_date(F.col("departure_date"), strict))


def clean_amounts(raw: DataFrame, columns=AMOUNT_COLUMNS, keep_decimal: bool = False) -> DataFrame:
    """Reduce the fare columns to their ASCII digits (optionally keeping sign and decimal point)."""
    return raw.withColumns({c: digits_only(F.col(c), keep_decimal) for c in columns})


def _typed(strict: bool) -> dict:
    return {
        "driver_rating": to_decimal(F.col("driver_rating"), 3, 2, strict),
        "seats_booked": to_int(F.col("seats_booked"), strict),
        "trip_rating": to_int(F.col("trip_rating"), strict),
    }


def cast_bookings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Convert uncleaned staging text to the booking types, NULL where a value does not convert."""
    typed = {
        **_typed(strict),
        "fare_per_seat": to_decimal(F.col("fare_per_seat"), 12, 2, strict),
        "total_fare": to_decimal(F.col("total_fare"), 12, 2, strict),
        "departure_date": iso_date(F.col("departure_date"), strict),
    }
    return raw.select(*[typed.get(c, F.col(c)).alias(c) for c in STAGING_COLUMNS])


def _clean_exprs(strict: bool) -> dict:
    return {
        "passenger_name": title_case_words(F.col("passenger_name")),
        "driver_name": title_case_words(F.col("driver_name")),
        "passenger_phone": clean_phone(F.col("passenger_phone")),
        "departure_date": parse_mixed_date(F.col("departure_date"), strict),
        "fare_per_seat": digits_to_decimal(digits_only(F.col("fare_per_seat"))),
        "total_fare": digits_to_decimal(digits_only(F.col("total_fare"))),
        **_typed(strict),
    }


def clean_bookings(raw: DataFrame, strict: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean and type every staging row in one projection.

    Names, phones, dates and amounts are cleaned as in the single-rule
    operators above; amounts then become decimal(12,2) from their digits.
    Columns named in `carry` (such as a source file and line) are kept in front.
    """
    cleaned = _clean_exprs(strict)
    return raw.select(*carry, *[cleaned.get(c, F.col(c)).alias(c) for c in STAGING_COLUMNS])


def profile_staging(raw: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank values and values padded with white space.

    One aggregation pass over the table (map-side partial counts), unpivoted to
    one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in raw.columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(strip_white_space(col) == "").alias(f"{c}__blank"),
            F.count_if(col.rlike("^[ \\t\\r\\n]|[ \\t\\r\\n]\\z")).alias(f"{c}__padded"),
        ]
    wide = raw.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__null`, `{c}__blank`, `{c}__padded`" for c in raw.columns)
    return wide.selectExpr(
        f"stack({len(raw.columns)}, {stacked}) AS (column_name, n_null, n_blank, n_padded)", "n_rows"
    ).select("column_name", "n_rows", "n_null", "n_blank", "n_padded")


AUDITED_COLUMNS = (
    "passenger_name",
    "driver_name",
    "passenger_phone",
    "departure_date",
    "fare_per_seat",
    "total_fare",
    "driver_rating",
    "seats_booked",
    "trip_rating",
)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per cleaned column: raw NULLs, values cleaning made NULL, and values kept.

    Raw and cleaned values come from the same projection, row for row, so the
    audit is one aggregation pass with no join.
    """
    side_by_side = raw.select(
        *[F.col(c).alias(f"raw__{c}") for c in AUDITED_COLUMNS],
        *[_clean_exprs(False)[c].alias(f"clean__{c}") for c in AUDITED_COLUMNS],
    )
    aggs = []
    for c in AUDITED_COLUMNS:
        r, k = F.col(f"raw__{c}"), F.col(f"clean__{c}")
        aggs += [
            F.count_if(r.isNull()).alias(f"{c}__raw_null"),
            F.count_if(r.isNotNull() & k.isNull()).alias(f"{c}__made_null"),
            F.count_if(k.isNotNull()).alias(f"{c}__kept"),
        ]
    stacked = ", ".join(f"'{c}', `{c}__raw_null`, `{c}__made_null`, `{c}__kept`" for c in AUDITED_COLUMNS)
    return side_by_side.agg(*aggs).selectExpr(
        f"stack({len(AUDITED_COLUMNS)}, {stacked}) AS (column_name, n_raw_null, n_made_null, n_kept)"
    )


def invalid_departure_dates(raw: DataFrame) -> DataFrame:
    """Rows whose departure date text is present but reads as no date, for review."""
    return raw.where(
        F.col("departure_date").isNotNull() & parse_mixed_date(F.col("departure_date")).isNull()
    ).select("booking_id", F.col("departure_date").alias("raw_departure_date"))


ROWS_PER_TASK = 250_000  # compared in the memory of one task


def drop_repeated_rows(raw: DataFrame, by: str | None = None) -> DataFrame:
    """Keep one copy of each row equal in all text columns (NULLs equal).

    Nearly all rows differ, so they are dealt out before they are compared, to as many tasks as their number asks for. A task then
    holds about ROWS_PER_TASK rows, however large the table and its files are. Dealt out `by` one column, the rows
    need not be moved again for a join on it; Spark moves them all the same if they lie in fewer parts than a shuffle makes.
    """
    tasks = raw.count() // ROWS_PER_TASK + 1
    if by:
        tasks = max(tasks, int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return raw.repartition(tasks, *([by] if by else raw.columns)).dropDuplicates()


def _row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's texts, each after its length and NULL as a dash, so that only equal rows have equal digests."""
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]), 256))


def repeated_booking_ids(raw: DataFrame) -> DataFrame:
    """Booking ids found on more than one row, with their row and version counts.

    Rows are compared by their digests, so that their texts need not be moved or kept in memory. Exact copies are folded
    first by a partial aggregation, so a booking pulled many times never lands in one task as many rows.
    """
    versions = raw.groupBy("booking_id", _row_digest(raw.columns).alias("_digest")).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("booking_id")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


# Reference SQL (DuckDB) over the raw tables.

_CLEANED_SQL = {
    "passenger_name": q.title_words("passenger_name"),
    "driver_name": q.title_words("driver_name"),
    "passenger_phone": q.phone("passenger_phone"),
    "departure_date": q.mixed_date("departure_date"),
    "fare_per_seat": q.amount("fare_per_seat"),
    "total_fare": q.amount("total_fare"),
    "driver_rating": q.decimal_text("driver_rating", 3, 2),
    "seats_booked": q.int_text("seats_booked"),
    "trip_rating": q.int_text("trip_rating"),
}

BOOKINGS_SQL = "SELECT " + ", ".join(
    f"{_CLEANED_SQL.get(c, c)} AS {c}" for c in STAGING_COLUMNS
) + " FROM booking_staging"

CLEAN_NAMES_SQL = (
    f"SELECT booking_id, {_CLEANED_SQL['passenger_name']} AS passenger_name, "
    f"{_CLEANED_SQL['driver_name']} AS driver_name FROM booking_staging"
)
CLEAN_PHONES_SQL = f"SELECT booking_id, {_CLEANED_SQL['passenger_phone']} AS passenger_phone FROM booking_staging"
PARSE_DEPARTURE_DATES_SQL = f"SELECT booking_id, {_CLEANED_SQL['departure_date']} AS departure_date FROM booking_staging"
CLEAN_AMOUNTS_SQL = (
    f"SELECT booking_id, {q.digits('fare_per_seat')} AS fare_per_seat, "
    f"{q.digits('total_fare')} AS total_fare FROM booking_staging"
)

_CAST_SQL = {
    "driver_rating": q.decimal_text("driver_rating", 3, 2),
    "fare_per_seat": q.decimal_text("fare_per_seat", 12, 2),
    "total_fare": q.decimal_text("total_fare", 12, 2),
    "seats_booked": q.int_text("seats_booked"),
    "trip_rating": q.int_text("trip_rating"),
    "departure_date": "CASE WHEN regexp_full_match(departure_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(departure_date AS DATE) END",
}
CAST_BOOKINGS_SQL = "SELECT " + ", ".join(
    f"{_CAST_SQL.get(c, c)} AS {c}" for c in STAGING_COLUMNS
) + " FROM booking_staging"

CLEAN_BOOKINGS_SQL = BOOKINGS_SQL

PROFILE_STAGING_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {q.trim_ws(c)} = '') AS n_blank, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '^{q.WS}|{q.WS}$')) AS n_padded FROM booking_staging"
    for c in STAGING_COLUMNS
)

CLEANING_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_raw_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_CLEANED_SQL[c]}) IS NULL) AS n_made_null, "
    f"count(*) FILTER (WHERE ({_CLEANED_SQL[c]}) IS NOT NULL) AS n_kept FROM booking_staging"
    for c in AUDITED_COLUMNS
)

INVALID_DEPARTURE_DATES_SQL = (
    "SELECT booking_id, departure_date AS raw_departure_date FROM booking_staging "
    f"WHERE departure_date IS NOT NULL AND ({_CLEANED_SQL['departure_date']}) IS NULL"
)

DROP_REPEATED_ROWS_SQL = "SELECT DISTINCT * FROM booking_staging"

REPEATED_BOOKING_IDS_SQL = (
    "SELECT booking_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions FROM "
    "(SELECT booking_id, count(*) AS n FROM booking_staging GROUP BY " + ", ".join(STAGING_COLUMNS) + ") "
    "GROUP BY booking_id HAVING sum(n) > 1"
)
