"""Numeric expressions: rounding as the published tables do it, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col


def round_half_even(c, digits: int) -> Column:
    """Scale by 10**digits, round half to even, unscale (NumPy's ``round``).

    ``F.round`` rounds half up and ``F.bround`` works on the decimal expansion
    of the double; scaling first reproduces the array-library result exactly."""
    scale = float(10**digits)
    return F.rint(as_col(c) * F.lit(scale)) / F.lit(scale)


def round_exact_half_even(int_part, frac_part, digits: int, tol: float = 1e-7) -> Column:
    """Round ``int_part + frac_part`` half to even when the fraction is a
    floating-point approximation of an exact rational sum.

    ``int_part`` is an exact integer column, ``frac_part`` a small double.  A
    scaled fraction within ``tol`` of a half is treated as an exact tie, so a
    sum such as 3 x 1/48 = 0.0625 rounds to 0.062 although its double sum may
    be a hair away from the tie."""
    scale = float(10**digits)
    scaled = as_col(frac_part) * F.lit(scale)
    lower = F.floor(scaled)
    is_tie = F.abs(scaled - lower - F.lit(0.5)) < F.lit(tol)
    rounded = F.when(is_tie, lower + F.pmod(lower, F.lit(2))).otherwise(F.rint(scaled))
    # One final division gives the double nearest to the decimal result.
    return (as_col(int_part).cast("double") * F.lit(scale) + rounded.cast("double")) / F.lit(scale)


def safe_ratio(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL (never infinity, never an error)."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))
