"""Expressions over patent records: dates, nested code arrays, owners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col

UNASSIGNED = "(unassigned)"


def year_prefix(c) -> Column:
    """First four characters of a date (ISO text or a yyyymmdd integer) as an
    integer; NULL when missing or not a number."""
    return F.substring(as_col(c).cast("string"), 1, 4).try_cast("int")


def any_starts_with(arr, prefix: str, field: str | None = None) -> Column:
    """True when some element (or ``element.field``) starts with ``prefix``.

    NULL elements never match, and a NULL or empty array gives false (SQL
    ``EXISTS`` semantics rather than three-valued ``exists``)."""

    def pick(x):
        return x[field] if field else x

    return F.coalesce(
        F.exists(as_col(arr), lambda x: F.coalesce(pick(x).startswith(prefix), F.lit(False))),
        F.lit(False),
    )


def space_or_aviation(arr, field: str | None = "code", space_prefix: str = "B64G") -> Column:
    """'Space' when any code starts with the space prefix, else 'Aviation'."""
    return F.when(any_starts_with(arr, space_prefix, field), F.lit("Space")).otherwise(
        F.lit("Aviation")
    )


def first_owner(arr, field: str = "name", label: str = UNASSIGNED) -> Column:
    """The smallest owner name in code-point order, NULL names sorting first;
    ``label`` when that name is NULL or empty or there are no names."""
    names = F.sort_array(F.transform(as_col(arr), lambda a: a[field]), asc=True)
    first = F.try_element_at(names, F.lit(1))
    return F.when(first.isNull() | (first == F.lit("")), F.lit(label)).otherwise(first)
