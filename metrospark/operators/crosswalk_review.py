"""How well the crosswalk works: what names alone would lose, and where code overrides
have a likelier target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import coerce_count
from ..functions.text import normalize_name
from .conform import attach_areas, boundary_names


def name_join_losses(rows: DataFrame, areas: DataFrame, year_columns: list[str]) -> DataFrame:
    """Regions with a boundary that would lose counts if areas were matched by name only.

    ``rows`` are report lines of one class.  ``rank`` and ``name_rank`` order all regions
    by their whole total and by what the names keep; both windows run over one row per
    region.  A region of which no line is matched by name has no ``name_rank``."""
    counts = sum((coerce_count(c) for c in year_columns), F.lit(0.0))
    by_name = F.col("matched_by") == F.lit("name")
    traced = attach_areas(rows, areas, ["region_id", "region_name", "matched_by", "has_boundary"])
    own = (
        traced.withColumn("_n", counts)
        .groupBy("region_id")
        .agg(
            F.min(F.when(F.col("has_boundary"), F.col("region_name"))).alias("region_name"),
            F.sum("_n").alias("total"),
            F.coalesce(F.sum(F.when(by_name, F.col("_n"))), F.lit(0.0)).alias("kept"),
            F.coalesce(F.sum(F.when(~by_name, F.col("_n"))), F.lit(0.0)).alias("lost"),
            F.bool_or(by_name).alias("_survives"),
        )
    )
    place = lambda window, column: F.row_number().over(window.orderBy(F.desc(column), "region_id"))
    ranked = own.withColumns(
        {
            "rank": place(Window.partitionBy(F.lit(0)), "total"),
            "name_rank": F.when(F.col("_survives"), place(Window.partitionBy("_survives"), "kept")),
        }
    )
    return ranked.filter(F.col("region_name").isNotNull() & (F.col("lost") > 0)).drop("_survives")


def lead_city(name) -> Column:
    """The normalised first city of a region name: ``SPRING LAKE`` of
    ``Spring Lake-Bay City, TX``."""
    return normalize_name(F.regexp_extract(name, "^[^-–,]*", 0))


def states(name) -> Column:
    """The two-letter words after the last comma of a region name."""
    words = F.split(normalize_name(F.regexp_extract(name, ",([^,]*)$", 1)), " ")
    return F.filter(words, lambda w: w.rlike("^[A-Z]{2}$"))


def override_review(areas: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Current regions that each area resolved by its code was probably renamed to.

    Regions are candidates if they share the lead city and a state.  The city is the key
    of the join, so only regions of that name are compared."""
    current = boundary_names(boundaries).select(
        F.col("_b_id").alias("candidate_id"),
        F.col("_b_name").alias("candidate_name"),
        lead_city("_b_name").alias("city"),
        states("_b_name").alias("_now"),
    )
    unnamed = areas.filter(F.col("matched_by") == F.lit("code")).select(
        "id_code",
        "regional_title",
        F.col("region_id").alias("resolved_id"),
        "has_boundary",
        lead_city("regional_title").alias("city"),
        states("regional_title").alias("_then"),
    )
    found = unnamed.filter(F.col("city") != "").join(current, "city").filter(F.arrays_overlap("_then", "_now"))
    # Areas without a title equal each other here.
    area = lambda df: F.struct(df["id_code"], df["regional_title"])
    candidates = found.select(area(found).alias("_area"), "candidate_id", "candidate_name")
    rows = unnamed.withColumn("_area", area(unnamed)).join(candidates, "_area", "left")
    verdict = (
        F.when(F.col("candidate_id").isNull(), "no_candidate")
        .when(F.col("candidate_id") == F.col("resolved_id"), "confirmed")
        .when(F.col("has_boundary"), "conflict")
        .otherwise("suggested")
    )
    return rows.select(
        "id_code", "regional_title", "resolved_id", "candidate_id", "candidate_name", verdict.alias("verdict")
    )
