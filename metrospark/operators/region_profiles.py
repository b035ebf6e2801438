"""One record per region, from the tables of a built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even, safe_ratio

#: What a missing layer counts as: a table without rows.
LAYERS = {
    "core": "region_id string, region_name string, year int, value double",
    "recent_split": "region_id string, region_name string, category string, value double",
    "regions": "region_id string, region_name string, geometry string",
    "centroids": "region_id string, lon double, lat double",
    "population": "region_id string, year int, population long",
}


def region_profiles(layers: dict[str, DataFrame], spark, year: int = 2015) -> DataFrame:
    """Totals, rank, peak and recent counts of every region, with its shape.

    Regions without a boundary, population or recent patents stay; what the missing
    layer would tell is NULL, or 0 for counts.  Only one row per region takes part in the
    ranking."""
    layer = {name: layers.get(name, spark.createDataFrame([], schema)) for name, schema in LAYERS.items()}
    this_year = F.col("year") == F.lit(year)
    by_year = layer["core"].groupBy("region_id", "year").agg(
        F.sum("value").alias("value"), F.min("region_name").alias("name")
    )
    reported = by_year.groupBy("region_id").agg(
        F.sum("value").alias("total"),
        F.sum(F.when(this_year, F.col("value"))).alias("now"),
        F.min("name").alias("reported_name"),
        F.min(F.struct(-F.col("value"), "year"))["year"].alias("peak_year"),
    )
    of = lambda category: F.sum(F.when(F.col("category") == category, F.col("value")))
    recent = layer["recent_split"].groupBy("region_id").agg(
        F.min("region_name").alias("recent_name"), of("Aviation").alias("aviation"), of("Space").alias("space")
    )
    people = layer["population"].filter(this_year).select("region_id", "population")
    rows = (
        reported.join(recent, "region_id", "full")
        .join(layer["regions"].select("region_id", "region_name", "geometry"), "region_id", "left")
        .join(layer["centroids"].select("region_id", "lon", "lat"), "region_id", "left")
        .join(people, "region_id", "left")
        .fillna(0.0, ["total", "now", "aviation", "space"])
    )
    national = reported.agg(F.coalesce(F.sum("now"), F.lit(0.0))).scalar()
    return rows.select(
        "region_id",
        F.coalesce("region_name", "recent_name", "reported_name").alias("region_name"),
        "geometry",
        "lon",
        "lat",
        "total",
        F.col("now").alias(f"value_{year}"),
        F.row_number().over(Window.orderBy(F.desc("total"), "region_id")).alias("rank"),
        "peak_year",
        round_half_even(safe_ratio(F.col("now"), national) * 100, 3).alias(f"share_{year}"),
        round_half_even(safe_ratio(F.col("now"), F.col("population")) * 100000, 3).alias(f"per_100k_{year}"),
        "aviation",
        "space",
    )
