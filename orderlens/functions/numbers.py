"""Exact arithmetic for money ratios.

Money stays decimal through every sum, so results do not depend on how rows are
partitioned.  Percentages that are reported unrounded are computed in double from those
exact sums; the rounded fan-chart ratio is computed with integer arithmetic so that it is
rounded exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Truncating division (SQL ``a div b``) of exact numbers, as a whole number.

    NULL when either side is NULL; callers guard zero divisors with ``nullif``.
    """
    return F.call_function("div", a, b)


def percent(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as a double; NULL for a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def rounded_percent(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero to ``scale`` places.

    With ``k = 10 ** (scale + 2)`` the rounded value times ``10 ** scale`` is
    ``floor((2k|a| + |b|) / (2|b|))`` with the sign of ``a * b``.  Every step is exact
    decimal or integer arithmetic, so 1.004999 gives 1.00 and -0.125 gives -0.13, where
    rounding an already rounded quotient could give 1.01.  NULL when the denominator is
    zero or either side is NULL.
    """
    k = 10 ** (scale + 2)
    a, b = F.abs(numerator), F.abs(denominator)
    total, part = F.lit(2 * k) * a + b, F.nullif(F.lit(2) * b, F.lit(0))
    # ``div`` gives a 64-bit number, which large ratios exceed; this stays decimal.
    units = ((total - total % part) / part).cast("decimal(36,0)")
    signed = F.when((numerator < 0) != (denominator < 0), -units).otherwise(units)
    return (signed.cast("decimal(36,0)") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
