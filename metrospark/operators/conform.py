"""Crosswalk: resolve report areas to canonical region ids.

Resolution is name first: when an area's normalised title equals a boundary's
normalised name, that boundary's id wins (the largest id when several share a
name).  Otherwise the id is derived from the report code (last five characters,
zero-padded) and replaced by an override where one exists.  Rows are never
dropped: a code-derived id without a boundary is kept and can be reported.

The dimension tables (one row per boundary name, per boundary id and per
override) follow the number of regions, not the number of report rows.  The
joins are plain equi-joins, so adaptive execution broadcasts them after
measuring their real size and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import code_to_region_id
from ..functions.text import normalize_name


def boundary_names(boundaries: DataFrame) -> DataFrame:
    """One row per boundary id with its name (copies of a row collapse)."""
    return boundaries.groupBy(F.col("geoid").alias("_b_id")).agg(
        F.min("name").alias("_b_name")
    )


def name_index(boundaries: DataFrame) -> DataFrame:
    """Normalised boundary name -> the largest boundary id carrying it."""
    return (
        boundaries.select(normalize_name("name").alias("_n_key"), F.col("geoid"))
        .groupBy("_n_key")
        .agg(F.max("geoid").alias("_n_id"))
    )


def resolve_regions(
    df: DataFrame,
    boundaries: DataFrame,
    overrides: DataFrame,
    code_col: str = "id_code",
    title_col: str = "regional_title",
) -> DataFrame:
    """Add ``region_id``, ``region_name``, ``matched_by`` and ``has_boundary``."""
    ov = overrides.select(F.col("old_code").alias("_o_old"), F.col("new_code").alias("_o_new"))
    out = (
        df.withColumn("_code_id", code_to_region_id(code_col))
        .withColumn("_n_key", normalize_name(title_col))
        .join(ov, F.col("_code_id") == F.col("_o_old"), "left")
        .join(name_index(boundaries), "_n_key", "left")
        .withColumn("region_id", F.coalesce("_n_id", "_o_new", "_code_id"))
        .withColumn(
            "matched_by", F.when(F.col("_n_id").isNotNull(), "name").otherwise("code")
        )
    )
    out = out.join(boundary_names(boundaries), F.col("region_id") == F.col("_b_id"), "left")
    return out.withColumn(
        "region_name", F.coalesce(F.col("_b_name"), F.col(title_col))
    ).withColumn("has_boundary", F.col("_b_id").isNotNull()).drop(
        "_code_id", "_n_key", "_o_old", "_o_new", "_n_id", "_b_id", "_b_name"
    )


def source_areas(rows: DataFrame, boundaries: DataFrame, overrides: DataFrame) -> DataFrame:
    """Distinct (id_code, regional_title) pairs and how each resolved."""
    pairs = rows.select("id_code", "regional_title").distinct()
    return resolve_regions(pairs, boundaries, overrides).select(
        "id_code", "regional_title", "region_id", "region_name", "matched_by", "has_boundary"
    )


def attach_areas(
    rows: DataFrame, areas: DataFrame, columns: tuple[str, ...] | list[str] = ("region_id", "region_name")
) -> DataFrame:
    """Give report rows the region id and name, or other ``columns``, of their resolved area.

    Resolving the distinct (code, title) areas once and joining them back is
    cheaper than running the crosswalk joins over every report line: the area
    table is as small as the list of places, and adaptive execution broadcasts
    it.  Every row finds its area, one without code or title too, so no row is dropped.

    The join is a left join so that Spark can broadcast the areas only.  Stored report
    lines repeat a lot and take little disk; by their file size Spark would broadcast
    them, which needs many times that in memory."""
    own = areas.select(
        F.col("id_code").alias("_code"), F.col("regional_title").alias("_title"), *columns
    )
    same = F.col("id_code").eqNullSafe(F.col("_code")) & F.col("regional_title").eqNullSafe(F.col("_title"))
    return rows.join(own, same, "left").drop("_code", "_title")


def _pairs(areas: DataFrame) -> DataFrame:
    return areas.groupBy("region_id", "regional_title").agg(
        F.bool_or("has_boundary").alias("has_boundary")
    )


def resolved_pairs(rows: DataFrame, boundaries: DataFrame, overrides: DataFrame) -> DataFrame:
    """Distinct (region_id, regional_title) pairs with their boundary flag."""
    return _pairs(source_areas(rows, boundaries, overrides))


def coverage_of(areas: DataFrame) -> DataFrame:
    """Matched, total and rate over the distinct (region, title) pairs of a
    resolved area table."""
    return _pairs(areas).agg(
        F.count_if("has_boundary").cast("long").alias("matched"),
        F.count(F.lit(1)).cast("long").alias("total"),
    ).withColumn(
        "rate", F.try_divide(F.col("matched").cast("double"), F.col("total").cast("double"))
    )


def coverage(rows: DataFrame, boundaries: DataFrame, overrides: DataFrame) -> DataFrame:
    """Matched, total and rate over distinct resolved (region, title) pairs."""
    return coverage_of(source_areas(rows, boundaries, overrides))


def unmatched_of(areas: DataFrame, n: int = 15) -> DataFrame:
    """First ``n`` unmatched areas by title (code-point order), then region id."""
    return (
        _pairs(areas)
        .filter(~F.col("has_boundary"))
        .select("region_id", "regional_title")
        .orderBy(F.col("regional_title").asc(), F.col("region_id").asc())
        .limit(n)
    )


def unmatched(
    rows: DataFrame, boundaries: DataFrame, overrides: DataFrame, n: int = 15
) -> DataFrame:
    return unmatched_of(source_areas(rows, boundaries, overrides), n)
