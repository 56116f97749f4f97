"""Bin-width rule for chart histograms.

A chart asks for about ``nbins`` bins; the width is the smallest "round" number
1, 2 or 5 times a power of ten (``10 ** k``, ``k >= 0``) for which the bins from the one
holding the minimum to the one holding the maximum number at most ``nbins``.  Bin ``i``
covers ``[i * w, (i + 1) * w)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.numbers import int_div

# Mantissas of the round widths, in increasing order.
ROUND_MANTISSAS = (1, 2, 5)
# Largest power of ten tried; 5 * 10**18 still fits a signed 64-bit integer.
MAX_EXPONENT = 18


def round_widths() -> list[int]:
    """All candidate widths in increasing order."""
    return [m * 10 ** k for k in range(MAX_EXPONENT + 1) for m in ROUND_MANTISSAS]


def floor_div(x: Column, w: Column) -> Column:
    """Exact floor division of whole numbers (rounds towards minus infinity)."""
    return int_div(x - F.pmod(x, w), w)


def bin_width(lo: Column, hi: Column, nbins: int) -> Column:
    """The smallest round width giving at most ``nbins`` bins over ``[lo, hi]``.

    Any width ``w`` with ``(hi - lo) / w >= nbins`` gives too many bins and any
    ``w >= (hi - lo) / (nbins - 1)`` gives few enough, so the answer lies between
    ``(hi - lo) / nbins`` and about twice that.  Only the round widths of the powers of
    ten around that estimate are tested (one power either side, for rounding of the
    logarithm), which keeps the expression small.
    """
    if nbins < 2:
        raise ValueError("nbins must be at least 2")
    estimate = F.greatest((hi - lo).cast("double") / F.lit(float(nbins)), F.lit(1.0))
    exponent = F.floor(F.log10(estimate)).cast("int")
    choices = []
    for step in (-1, 0, 1, 2):
        power = F.pow(F.lit(10.0), F.greatest(exponent + step, F.lit(0))).cast("bigint")
        for m in ROUND_MANTISSAS:
            w = power * m
            choices.append(F.when(floor_div(hi, w) - floor_div(lo, w) + 1 <= nbins, w))
    return F.coalesce(*choices).cast("bigint")
