"""Reading clock times written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:MM or HH:MM, or HH:MM:SS.
CLOCK_TIME = r"^(?:(?:[01]?[0-9]|2[0-3]):[0-5][0-9]|(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])\z"


def _part(text: Column, i: int) -> Column:
    return F.coalesce(F.split_part(text, F.lit(":"), F.lit(i)).try_cast("int"), F.lit(0))


def seconds_of_day(text: Column) -> Column:
    """Seconds since midnight; NULL when the text is no clock time."""
    return F.when(text.rlike(CLOCK_TIME), _part(text, 1) * 3600 + _part(text, 2) * 60 + _part(text, 3))


def hour_and_minute(text: Column) -> Column:
    """The time as HH:MM, seconds dropped; NULL when the text is no clock time."""
    return F.when(text.rlike(CLOCK_TIME),
                  F.concat_ws(":", F.lpad(F.split_part(text, F.lit(":"), F.lit(1)), 2, "0"), F.split_part(text, F.lit(":"), F.lit(2))))
