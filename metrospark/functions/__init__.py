"""Column expressions.  All are built-in Spark expressions (JVM side)."""

from .codes import code_to_region_id, coerce_count, is_digit_code, pad_code
from .labels import CLASS_LABELS, PANEL_CATEGORY, class_label, lookup
from .numeric import round_exact_half_even, round_half_even, safe_ratio
from .records import UNASSIGNED, any_starts_with, first_owner, space_or_aviation, year_prefix
from .text import html_cell_text, normalize_name, strip_ws

__all__ = [
    "CLASS_LABELS",
    "PANEL_CATEGORY",
    "UNASSIGNED",
    "any_starts_with",
    "class_label",
    "code_to_region_id",
    "coerce_count",
    "first_owner",
    "html_cell_text",
    "is_digit_code",
    "lookup",
    "normalize_name",
    "pad_code",
    "round_exact_half_even",
    "round_half_even",
    "safe_ratio",
    "space_or_aviation",
    "strip_ws",
    "year_prefix",
]
