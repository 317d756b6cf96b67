"""Column expressions that clean booking text, one rule per function.

All are native Spark expressions, so a chain of them fuses into one projection
inside whole-stage code generation; none calls Python per row. NULL input gives
NULL output throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing white space (space, tab, carriage return, line feed)."""
    return F.btrim(c, F.lit(" \t\r\n"))


def title_case_words(c: Column) -> Column:
    """Trim the ends, then capitalise every maximal run of letters and digits.

    The first character of each run goes to upper case and the rest to lower
    case, in any script; other characters, inner spaces included, stay as they
    are. So '  ann-marie o'NEIL ' becomes 'Ann-Marie O'Neil'.

    Spark's initcap starts words only after a space, so a space is inserted
    after every other separator, initcap runs (a code-generated expression),
    and the inserted spaces are removed again.
    """
    separator = "([^\\p{L}\\p{N} ])"
    spaced = F.regexp_replace(strip_white_space(c), separator, "$1 ")
    return F.regexp_replace(F.initcap(spaced), separator + " ", "$1")


def clean_phone(c: Column, prefix: str = "+254") -> Column:
    """Normalise a phone number; the first matching rule wins.

    1. text with a hyphen keeps only its ASCII digits;
    2. text starting with the country prefix becomes '0' plus the rest;
    3. text that is blank after trimming becomes NULL;
    4. anything else is kept unchanged.
    """
    return (
        F.when(c.contains("-"), F.regexp_replace(c, "[^0-9]", ""))
        .when(c.startswith(prefix), F.concat(F.lit("0"), F.substr(c, F.lit(len(prefix) + 1))))
        .when(strip_white_space(c) == "", F.lit(None).cast("string"))
        .otherwise(c)
    )


_DATE_SHAPES = (
    "^(?:[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}-[0-9]{2}-[0-9]{2}(?:[0-9]{2})?)\\z"
)


def parse_mixed_date(c: Column, strict: bool = False) -> Column:
    """Read a date written in one of five shapes; NULL when it fits none.

    The whole, untrimmed text must match one shape of ASCII digits:
      dd/dd/dddd  day/month/year
      dddd-dd-dd  year-month-day
      dd-dd-dd    day-month-year, years 00-69 are 2000-2069 and 70-99 are 1970-1999
      dd-dd-dddd  month-day-year when the middle number exceeds 12, else day-month-year
    A text of the right shape that names no calendar date (month 13, 31 February)
    gives NULL, or fails the job when `strict` is set. One pattern test checks
    the shape; the fields are then fixed-position substrings.
    """
    def part(pos: int, length: int) -> Column:
        return F.substr(c, F.lit(pos), F.lit(length))

    first, middle = part(1, 2), part(4, 2)
    short_year = F.concat(F.when(part(7, 2) < "70", F.lit("20")).otherwise(F.lit("19")), part(7, 2))
    iso = (
        F.when(~c.rlike(_DATE_SHAPES), F.lit(None).cast("string"))
        .when(part(5, 1) == "-", c)
        .when(F.length(c) == 8, F.concat_ws("-", short_year, middle, first))
        .when((part(3, 1) == "-") & (middle > "12"), F.concat_ws("-", part(7, 4), first, middle))
        .otherwise(F.concat_ws("-", part(7, 4), middle, first))
    )
    if strict:
        return F.to_date(iso, "yyyy-MM-dd")
    return iso.try_cast("date")


def iso_date(c: Column, strict: bool = False) -> Column:
    """Read only the exact shape yyyy-mm-dd naming a real date; NULL otherwise."""
    shaped = F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), c)
    if strict:
        return F.to_date(shaped, "yyyy-MM-dd")
    return shaped.try_cast("date")


def digits_only(c: Column, keep_decimal: bool = False) -> Column:
    """Delete every character that is not an ASCII digit (sign and decimal point too).

    With `keep_decimal`, a leading minus sign and the decimal point survive, so
    '-1,200.50' becomes '-1200.50' instead of '120050'.
    """
    if keep_decimal:
        sign = F.when(c.rlike("^[^0-9]*-"), F.lit("-")).otherwise(F.lit(""))
        return F.concat(sign, F.regexp_replace(c, "[^0-9.]", ""))
    return F.regexp_replace(c, "[^0-9]", "")


def to_decimal(c: Column, precision: int, scale: int, strict: bool = False) -> Column:
    """Text that, once trimmed, is a plain decimal numeral fitting the type; else NULL."""
    t = strip_white_space(c)
    numeral = F.when(t.rlike("^[+-]?[0-9]+(\\.[0-9]+)?\\z"), t)
    target = f"decimal({precision},{scale})"
    return numeral.cast(target) if strict else numeral.try_cast(target)


def to_int(c: Column, strict: bool = False) -> Column:
    """Text that, once trimmed, is an optional sign and digits fitting an int; else NULL."""
    t = strip_white_space(c)
    numeral = F.when(t.rlike("^[+-]?[0-9]+\\z"), t)
    return numeral.cast("int") if strict else numeral.try_cast("int")


def digits_to_decimal(c: Column, precision: int = 12, scale: int = 2) -> Column:
    """A string of digits as a decimal; the empty string and overflow give NULL."""
    return F.when(c != "", c).try_cast(f"decimal({precision},{scale})")
