"""Exact means and ratios, rounded half away from zero.

Spark's decimal division rounds its quotient to a fixed scale before a later
`round` can see it, which can round twice. These helpers divide in integers
instead: for a numerator of `num_units` (an integral count of 10^-scale units)
and a positive or negative denominator, the result to `places` decimals is

    sign * floor((2 * |num| * 10^places + |den| * 10^scale) / (2 * |den| * 10^scale))

which is exact for any magnitude that fits in decimal(38, 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def rounded_quotient(num_units: Column, den: Column, places: int, num_scale: int = 0,
                     precision: int = 38) -> Column:
    """(num_units / 10^num_scale) / den rounded to `places`, as decimal(precision, places).

    NULL when either side is NULL or the denominator is 0.
    """
    num = num_units.cast(_WIDE)
    d = F.when(den != 0, den).cast(_WIDE) * F.lit(10**num_scale).cast(_WIDE)
    sign = F.signum(num) * F.signum(d)
    q = _int_div(F.lit(2) * F.abs(num) * F.lit(10**places) + F.abs(d), F.lit(2) * F.abs(d))
    scaled = (sign.cast(_WIDE) * q).cast(_WIDE)
    value = scaled / F.lit(10**places).cast(_WIDE)
    return value.cast(f"decimal({precision},{places})")


def _int_div(a: Column, b: Column) -> Column:
    """Integral division of non-negative integral decimals, as decimal(38,0).

    The remainder is taken off first, so the decimal division is exact.
    """
    a, b = a.cast(_WIDE), b.cast(_WIDE)
    return ((a - F.pmod(a, b)).cast(_WIDE) / b).cast(_WIDE)


def unscaled(c: Column, scale: int) -> Column:
    """A decimal column as an integral count of 10^-scale units."""
    return (c * F.lit(10**scale)).cast(_WIDE)


def exact_mean(values: Column, places: int, value_scale: int = 0, precision: int = 38) -> Column:
    """Mean of the non-NULL values rounded half away from zero; NULL when there are none."""
    total = F.sum(unscaled(values, value_scale) if value_scale else values.cast("long"))
    return rounded_quotient(total, F.count(values), places, value_scale, precision)


def float_mean(values: Column) -> Column:
    """Unrounded mean as a double: the exact sum divided by the count of non-NULL values."""
    return F.sum(values).cast("double") / F.count(values).cast("double")
