"""How patenting moves: inventors between regions, and the centre of all activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.projection import albers_lonlat, albers_xy
from .attribution import region_names


def inventor_moves(placed: DataFrame, regions: DataFrame) -> DataFrame:
    """How many inventors moved from one region to another, per year of arrival.

    ``placed`` holds ``inventor_id``, ``patent_id``, ``year`` and ``region_ids``.  An
    inventor's home in a year is the region with most of their patents, the smallest id on
    ties.  Years without a home are passed over.  The last window has at most one row per
    inventor and year."""
    homes = (
        placed.select("inventor_id", "year", "patent_id", F.explode("region_ids").alias("region_id"))
        .distinct()
        .groupBy("inventor_id", "year", "region_id")
        .agg(F.count("*").alias("n"))
        .groupBy("inventor_id", "year")
        .agg(F.min(F.struct((-F.col("n")).alias("n"), "region_id"))["region_id"].alias("to_id"))
    )
    before = F.lag("to_id").over(Window.partitionBy("inventor_id").orderBy("year"))
    names = region_names(regions)
    return (
        homes.withColumn("from_id", before)
        .filter(F.col("from_id") != F.col("to_id"))
        .groupBy("from_id", "to_id", "year")
        .agg(F.count("*").alias("inventors"))
        .join(names.toDF("from_id", "from_name"), "from_id", "left")
        .join(names.toDF("to_id", "to_name"), "to_id", "left")
        .select("from_id", "to_id", "year", "from_name", "to_name", "inventors")
    )


def geographic_drift(panel: DataFrame, centres: DataFrame) -> DataFrame:
    """Per year, the centre of all activity and how far it spreads around it.

    ``centres`` holds ``region_id``, ``lon`` and ``lat``.  Regions without a centre are
    left out; ``covered`` is the percentage of the year's total that the others hold.
    Rows are summed by region first, so a year has no more rows than there are regions."""
    x, y = albers_xy("lon", "lat")
    here = (
        panel.groupBy("year", "region_id")
        .agg(F.sum("value").alias("value"))
        .join(centres.select("region_id", x.alias("x"), y.alias("y")), "region_id", "left")
        .withColumn("v", F.when(F.col("x").isNotNull(), F.col("value")))
    )
    year = Window.partitionBy("year")
    mean = lambda c: F.try_divide(F.sum(F.col("v") * F.col(c)).over(year), F.sum("v").over(year))
    off = lambda c: F.pow(F.col(c) - F.col(f"m{c}"), F.lit(2))
    lon, lat = albers_lonlat("mx", "my")
    return (
        here.withColumns({"mx": mean("x"), "my": mean("y")})
        .groupBy("year", "mx", "my")
        .agg(
            F.sum("v").alias("inside"),
            F.sum("value").alias("total"),
            F.sum(F.col("v") * (off("x") + off("y"))).alias("squares"),
        )
        .filter(F.col("inside") > 0)
        .select(
            "year",
            lon.alias("lon"),
            lat.alias("lat"),
            (F.sqrt(F.col("squares") / F.col("inside")) / 1000).alias("spread_km"),
            (F.col("inside") / F.col("total") * 100).alias("covered"),
        )
    )
