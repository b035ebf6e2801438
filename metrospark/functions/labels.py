"""Lookup expressions for class labels and constant panel tags."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col

# Technology classes of the archived reports and their printed labels.
CLASS_LABELS = {
    "244": "Aeronautics and Astronautics",
    "060": "Power plants (propulsion)",
    "701": "Data processing: vehicles/navigation",
}

# Aerospace subclasses of the patent classification.
SUBCLASS_LABELS = {
    "B64B": "Lighter-than-air aircraft",
    "B64C": "Aeroplanes; helicopters",
    "B64D": "Equipment for aircraft",
    "B64F": "Ground or aircraft-carrier installations",
    "B64U": "Unmanned aerial vehicles",
    "B64G": "Cosmonautics; vehicles/equipment",
}

# Category tag every report class receives in the panel.
PANEL_CATEGORY = "Aeronautics & Astronautics"

# Class code, label and level of the recent inventor-located series.
RECENT_CLASS_CODE = "B64"
RECENT_CLASS_LABEL = "Aerospace (CPC B64)"
RECENT_LEVEL = "Metropolitan Statistical Area"


def lookup(c, mapping: dict[str, str]) -> Column:
    """``mapping[c]`` as a literal map lookup, falling back to ``c`` itself."""
    if not mapping:
        return as_col(c)
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(m, as_col(c)), as_col(c))


def subclass_label(c) -> Column:
    """Label of an aerospace subclass, or the code when it has none."""
    return lookup(c, SUBCLASS_LABELS)


def class_label(c, mapping: dict[str, str] | None = None) -> Column:
    """Printed label of a class code, or the code when it has none."""
    return lookup(c, CLASS_LABELS if mapping is None else mapping)
