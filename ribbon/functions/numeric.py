"""Exact rounding of ratios.

Reported ratios are rounded half away from zero.  Rounding a floating point
quotient can land on the wrong side of a tie (1001 cents over 2 gifts is
500.5 cents, which is 5.01 dollars), so ratios of integers are rounded with
integer arithmetic and converted to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(numerator: Column | str, denominator: Column | str, places: int, scale: int = 1) -> Column:
    """``numerator / (denominator * scale)`` rounded half away from zero.

    Both inputs are integer columns; the arithmetic is done in 38-digit
    decimals, so large sums of cents or microseconds cannot overflow.  NULL when either is NULL or the
    denominator is 0.  ``scale`` divides further, for instance by 100 to turn
    cents into dollars.
    """
    num = _col(numerator).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    unit = 10 ** places
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    magnitude = F.abs(num) * F.lit(2 * unit) + F.abs(den)
    safe_den = F.when(den != 0, F.abs(den) * F.lit(2))
    whole = F.call_function("div", magnitude, safe_den)
    return (sign * whole).cast("double") / F.lit(float(unit))


def usd(cents: Column | str) -> Column:
    """Whole cents as dollars (exact to two places)."""
    return _col(cents).cast("double") / F.lit(100.0)
