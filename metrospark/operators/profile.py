"""Panel summaries: yearly totals, peak year, profile and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def national_trend(panel: DataFrame) -> DataFrame:
    """Total value per year."""
    return panel.groupBy("year").agg(F.sum("value").alias("value"))


def peak_year(panel: DataFrame) -> DataFrame:
    """Year with the largest total (earliest on ties), that total and the grand
    total; no row for an empty panel.  Works on the per-year totals, whose
    size is the number of years."""
    yearly = national_trend(panel)
    return (
        yearly.agg(
            F.max_by("year", F.struct(F.col("value"), -F.col("year"))).alias("peak_year"),
            F.max("value").alias("peak_value"),
            F.sum("value").alias("total"),
            F.count(F.lit(1)).alias("_n"),
        )
        .filter(F.col("_n") > 0)
        .select(F.col("peak_year").cast("int"), "peak_value", "total")
    )


def panel_profile(panel: DataFrame) -> DataFrame:
    """Rows, distinct regions, distinct years, first and last year."""
    return panel.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("region_id").cast("long").alias("regions"),
        F.count_distinct("year").cast("long").alias("years"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )


def quality_checks(
    panel: DataFrame, boundary_ids: DataFrame, first_year: int = 2000, last_year: int = 2015
) -> DataFrame:
    """One row per check with its measured value and a pass flag (NULL for
    informational checks)."""
    basic = panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("region_id").isNull()).alias("null_region_id"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count_distinct("region_id").alias("regions"),
    )
    repeated = (
        panel.groupBy("region_id", "year", "class_code")
        .count()
        .agg(F.count_if(F.col("count") > 1))
        .scalar()
    )
    ids = boundary_ids.select(F.col("geoid").alias("region_id")).distinct()
    unmatched = (
        panel.select("region_id")
        .distinct()
        .join(ids, "region_id", "left_anti")
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    wide = basic.select("*", repeated.alias("repeated_cells"), unmatched.alias("unmatched_regions"))
    checks = [
        ("rows", F.col("rows"), F.col("rows") > 0),
        ("null_region_id", F.col("null_region_id"), F.col("null_region_id") == 0),
        ("null_value", F.col("null_value"), F.col("null_value") == 0),
        ("min_year", F.col("min_year"), F.col("min_year") >= first_year),
        ("max_year", F.col("max_year"), F.col("max_year") <= last_year),
        ("regions", F.col("regions"), F.lit(None).cast("boolean")),
        ("repeated_cells", F.col("repeated_cells"), F.lit(None).cast("boolean")),
        ("unmatched_regions", F.col("unmatched_regions"), F.lit(None).cast("boolean")),
    ]
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                val.cast("long").alias("value"),
                ok.cast("boolean").alias("passed"),
            )
            for name, val, ok in checks
        ]
    )
    return wide.select(F.inline(arr))
