"""Properties of the cleaning rules over generated text, checked in one Spark pass per property."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faretrail.functions import cleaning as c

TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=40)


def _column(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_amount_cleaning_leaves_only_digits(spark, values):
    got = [r.out for r in _column(spark, values).select(c.digits_only(F.col("v")).alias("out")).orderBy("i").collect()]
    assert got == ["".join(ch for ch in v if "0" <= ch <= "9") for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ éÑ-' .0123", max_size=30), min_size=1, max_size=200))
def test_name_cleaning_ignores_case_and_is_stable(spark, values):
    df = _column(spark, values)
    rows = df.select(
        c.title_case_words(F.col("v")).alias("once"),
        c.title_case_words(F.upper("v")).alias("upper"),
        c.title_case_words(c.title_case_words(F.col("v"))).alias("twice"),
    ).collect()
    assert all(r.once == r.upper == r.twice for r in rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1970, 1, 1), max_value=dt.date(2069, 12, 31)), min_size=1, max_size=200))
def test_every_written_shape_reads_back(spark, dates):
    shapes = []
    for d in dates:
        shapes += [
            (d.strftime("%d/%m/%Y"), d),
            (d.isoformat(), d),
            (d.strftime("%d-%m-%y"), d),
            (d.strftime("%d-%m-%Y"), d),
        ]
        if d.day > 12:
            shapes.append((d.strftime("%m-%d-%Y"), d))
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(shapes)], "i int, v string")
    got = [r.out for r in df.select(c.parse_mixed_date(F.col("v")).alias("out")).orderBy("i").collect()]
    assert got == [d for _, d in shapes]
