"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def normalize_name(c) -> Column:
    """Upper-case, turn every run of characters outside A-Z and 0-9 into one
    space, and trim.  Accents are not folded: ``Cañon`` becomes ``CA ON``."""
    return F.trim(F.regexp_replace(F.upper(as_col(c)), "[^A-Z0-9]+", " "))


def html_cell_text(c) -> Column:
    """Text of an HTML table cell: tags removed, the five common entities
    decoded (``&amp;`` last, so ``&amp;lt;`` decodes once to ``&lt;``), white
    space trimmed.  NULL becomes the empty string."""
    text = F.regexp_replace(F.coalesce(as_col(c), F.lit("")), r"<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    text = F.replace(text, F.lit("&amp;"), F.lit("&"))
    return strip_ws(text)
