"""Each cleaning rule on hand-picked inputs, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faretrail.functions import cleaning as c
from faretrail.operators.changes import apply_booking_changes
from faretrail.operators.cleaning import clean_bookings, drop_repeated_rows, repeated_booking_ids
from faretrail.schema import CHANGE_SCHEMA, STAGING_SCHEMA

NAMES = [
    ("  sAM doe ", "Sam Doe"),
    ("ann-marie o'NEIL", "Ann-Marie O'Neil"),
    ("jo  lee", "Jo  Lee"),
    ("ÉLODIE ñuñez", "Élodie Ñuñez"),
    ("3RD-party", "3rd-Party"),
    ("a.b/c", "A.B/C"),
    ("\tmary\t", "Mary"),
    ("", ""),
    ("   ", ""),
    (None, None),
]

PHONES = [
    ("0700-000-001", "0700000001"),
    ("+254700000001", "0700000001"),
    ("+254-700-000001", "254700000001"),
    ("  ", None),
    ("", None),
    ("0700 000 001", "0700 000 001"),
    (" 0700000001", " 0700000001"),
    (None, None),
]

DATES = [
    ("13/05/2024", dt.date(2024, 5, 13)),
    ("2024-05-13", dt.date(2024, 5, 13)),
    ("13-05-24", dt.date(2024, 5, 13)),
    ("01-02-69", dt.date(2069, 2, 1)),
    ("01-02-70", dt.date(1970, 2, 1)),
    ("05-13-2024", dt.date(2024, 5, 13)),
    ("05-12-2024", dt.date(2024, 12, 5)),
    ("5/6/2024", None),
    (" 2024-05-13", None),
    ("2024-05-13\n", None),
    ("2024-13-05", None),
    ("31/02/2024", None),
    ("29/02/2024", dt.date(2024, 2, 29)),
    ("2024/05/13", None),
    ("", None),
    (None, None),
]

AMOUNTS = [("KES 1,200", "1200"), ("1,200.50", "120050"), ("-300", "300"), ("n/a", ""), (None, None)]


def _apply(spark, fn, cases):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r.i: r.out for r in df.select("i", fn(F.col("v")).alias("out")).collect()}
    return [got[i] for i in range(len(cases))], [e for _, e in cases]


@pytest.mark.parametrize("fn,cases", [
    (c.title_case_words, NAMES),
    (c.clean_phone, PHONES),
    (c.parse_mixed_date, DATES),
    (c.digits_only, AMOUNTS),
], ids=["names", "phones", "dates", "amounts"])
def test_rule(spark, fn, cases):
    got, expected = _apply(spark, fn, cases)
    assert got == expected


def test_title_case_ignores_input_case(spark):
    df = spark.createDataFrame([(v,) for v, _ in NAMES if v], "v string")
    rows = df.select(
        c.title_case_words(F.col("v")).alias("a"),
        c.title_case_words(F.upper("v")).alias("b"),
        c.title_case_words(F.lower("v")).alias("d"),
    ).collect()
    assert all(r.a == r.b == r.d for r in rows)


def test_strict_dates_fail_on_impossible_dates(spark):
    df = spark.createDataFrame([("31/02/2024",)], "v string")
    with pytest.raises(Exception):
        df.select(c.parse_mixed_date(F.col("v"), strict=True)).collect()


def test_typed_conversions(spark):
    # Made-up raw values for the typed columns.
    ratings = [(" 4.3", "4.30"), ("4.30", "4.30"), ("N/A", None), ("", None), ("12.5", None), ("4.555", "4.56")]
    got, expected = _apply(spark, lambda v: c.to_decimal(v, 3, 2).cast("string"), ratings)
    assert got == expected
    ints = [("2", 2), (" 3 ", 3), ("2.0", None), ("4.5", None), ("+1", 1), ("99999999999", None), ("", None)]
    got, expected = _apply(spark, c.to_int, ints)
    assert got == expected


def test_clean_bookings_keeps_every_row_and_column(spark):
    # Two made-up staging rows, one a repeat of the other, one with every value NULL.
    row = ("BK1", " jo lee", "+254711000000", "F", "Nairobi ", "RT001", "A", "B", "KAA 001A", "bus",
           "DEE DEE", "4.5", "01-02-24", "06:00", "Economy", "2", "KES 1,000", "2,000", "Cash", "Completed", "5")
    df = spark.createDataFrame([row, row, tuple([None] * 21)], STAGING_SCHEMA)
    out = clean_bookings(df)
    assert out.columns == df.columns
    rows = out.collect()
    assert len(rows) == 3
    r = rows[0]
    assert (r.passenger_name, r.passenger_phone, r.departure_date, str(r.total_fare), r.seats_booked) == (
        "Jo Lee", "0711000000", dt.date(2024, 2, 1), "2000.00", 2)
    assert all(v is None for v in rows[2])


def test_keep_decimal_amounts(spark):
    # Made-up fare texts.
    cases = [("KES -1,200.50", "-1200.50"), ("1,200", "1200"), ("12-3", "123"), (None, None)]
    got, expected = _apply(spark, lambda v: c.digits_only(v, keep_decimal=True), cases)
    assert got == expected


def test_csv_staging_keeps_spaces_and_empty_strings(spark, data_root, tmp_path):
    from faretrail.sources.staging import read_staging

    parquet = read_staging(spark, f"{data_root}/odd/booking_staging.parquet")
    path = str(tmp_path / "staging-csv")
    parquet.write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_staging(spark, path, fmt="csv")
    assert back.exceptAll(parquet).count() == 0 and parquet.exceptAll(back).count() == 0


def test_versions_are_told_apart_without_moving_their_texts(spark):
    # Made-up rows whose texts are alike once joined: only the first two are copies.
    rows = [("B1", "a", "bc"), ("B1", "a", "bc"), ("B1", "ab", "c"), ("B1", None, "abc"), ("B1", "", "abc"), ("B1", "-", "abc"), ("B2", "a", "b")]
    found = repeated_booking_ids(spark.createDataFrame(rows, "booking_id string, passenger_name string, passenger_city string"))
    assert [tuple(r) for r in found.collect()] == [("B1", 6, 5)]
    exchanges = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
    assert exchanges and not any("passenger_name" in x for x in exchanges)


def test_repeated_rows_are_dealt_out_before_they_are_compared(spark, monkeypatch):
    monkeypatch.setattr("faretrail.operators.cleaning.ROWS_PER_TASK", 100)
    # Made-up rows, each twice.
    kept = drop_repeated_rows(spark.range(1000).selectExpr("string(id % 500) AS booking_id", "if(id % 2 = 0, null, 'x') AS passenger_name"))
    assert kept.rdd.getNumPartitions() == 11
    assert kept.count() == 500


def test_merging_changes_moves_the_kept_rows_no_further(spark):
    # Made-up staging rows and changes.
    raw = spark.createDataFrame([(f"B{i % 9}", *["x"] * 20) for i in range(20)], STAGING_SCHEMA)
    changes = spark.createDataFrame([], CHANGE_SCHEMA)
    merged = apply_booking_changes(clean_bookings(drop_repeated_rows(raw, by="booking_id")), changes).hint("merge")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert merged.count() == 9
    assert plan.count("Exchange hashpartitioning(booking_id") <= 2
