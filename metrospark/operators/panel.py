"""Report rows -> the conformed region x year x class panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import coerce_count, is_digit_code
from ..functions.labels import PANEL_CATEGORY, class_label
from .conform import attach_areas, source_areas

PANEL_COLUMNS = [
    "region_id",
    "region_name",
    "year",
    "value",
    "class_code",
    "class_label",
    "category",
    "level",
]

PANEL_SCHEMA = (
    "region_id string, region_name string, year int, value double, class_code string,"
    " class_label string, category string, level string"
)

CORE_CLASS = "244"


def statistical_area_rows(df: DataFrame, level_col="regional_level", code_col="id_code"):
    """Keep statistical-area lines with an all-digit code; drops subtotals,
    state lines and lines with a NULL level."""
    return df.filter(
        F.coalesce(F.col(level_col).contains("Statistical Area"), F.lit(False))
        & is_digit_code(code_col)
    )


def unpivot_years(df: DataFrame, year_columns: dict[str, int]) -> DataFrame:
    """Wide report rows -> one row per (report line, year) with the raw count
    text.  ``year_columns`` maps column name to year."""
    ids = [c for c in df.columns if c not in year_columns]
    long = df.unpivot(ids, list(year_columns), "_year_col", "count_text")
    years = F.create_map(*[F.lit(x) for kv in year_columns.items() for x in kv])
    return long.withColumn("year", F.element_at(years, F.col("_year_col")).cast("int")).drop(
        "_year_col"
    )


def conform_report_rows(
    rows: DataFrame,
    boundaries: DataFrame,
    overrides: DataFrame,
    year_columns: dict[str, int] | None = None,
    labels: dict[str, str] | None = None,
    category: str = PANEL_CATEGORY,
    areas: DataFrame | None = None,
) -> DataFrame:
    """Filter, resolve and reshape report rows into the eight panel columns.

    ``rows`` holds class_code, regional_level, id_code, regional_title and
    either wide year columns (pass ``year_columns``) or long ``year`` and
    ``count_text`` columns.  The crosswalk resolves the distinct areas (or
    takes ``areas``, already resolved) and is joined to the wide lines before
    the unpivot multiplies them by the number of years."""
    kept = statistical_area_rows(rows)
    if areas is None:
        areas = source_areas(kept, boundaries, overrides)
    resolved = attach_areas(kept, areas)
    if year_columns is not None:
        resolved = unpivot_years(
            resolved.select(
                "region_id", "region_name", "class_code", "regional_level", *year_columns
            ),
            year_columns,
        )
    return resolved.select(
        "region_id",
        "region_name",
        F.col("year").cast("int").alias("year"),
        coerce_count("count_text").alias("value"),
        "class_code",
        class_label("class_code", labels).alias("class_label"),
        F.lit(category).alias("category"),
        F.col("regional_level").alias("level"),
    )


def core_slice(panel: DataFrame, class_code: str = CORE_CLASS) -> DataFrame:
    """Rows of one class (the core panel)."""
    return panel.filter(F.col("class_code") == F.lit(class_code))


def union_class_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Append per-class report tables (class code -> its rows) into one table
    with a ``class_code`` column, keeping repeated lines.  Columns are matched
    by name; a year column missing from one class is filled with NULL."""
    if not reports:
        raise ValueError("no class reports given")
    frames = [df.withColumn("class_code", F.lit(code)) for code, df in reports.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
