"""Region-code and count-cell expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col
from .text import strip_ws

# A plain decimal number, optionally signed, optionally with an exponent.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def pad_code(c, width: int = 5) -> Column:
    """Left-pad a code with zeros to ``width``; longer codes stay unchanged
    (``lpad`` alone would truncate them)."""
    c = as_col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def is_digit_code(c) -> Column:
    """True when the trimmed text is one or more ASCII digits (a full match)."""
    return F.coalesce(strip_ws(c).rlike(r"^[0-9]+\z"), F.lit(False))


def code_to_region_id(c, width: int = 5) -> Column:
    """Trim, keep the last ``width`` characters, zero-pad shorter codes.

    Report id codes carry a one-digit prefix before the five-digit region code,
    so ``141410`` becomes ``41410`` and ``777`` becomes ``00777``."""
    t = strip_ws(c)
    return F.when(F.length(t) >= width, F.substring(t, -width, width)).otherwise(
        F.lpad(t, width, "0")
    )


def coerce_count(c) -> Column:
    """Count text to a double: thousands separators removed and trimmed, then
    parsed; anything that is not a plain number (``-``, empty, ``NaN``,
    ``n/a``, NULL) becomes 0."""
    t = strip_ws(F.regexp_replace(as_col(c), ",", ""))
    return F.when(t.rlike(_NUMBER), t.try_cast("double")).otherwise(F.lit(0.0)).cast(
        "double"
    )
