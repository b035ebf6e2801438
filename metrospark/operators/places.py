"""Place records in regions by the names of cities, learned from located points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.records import space_or_aviation, year_prefix
from ..functions.text import strip_ws
from .attribution import exact_reciprocal_sum, region_names
from .spatial import points_in_polygons


def place_key(city, state) -> Column:
    """A city and its state, without regard to case and outer white space."""
    return F.struct(F.lower(strip_ws(city)).alias("city"), F.lower(strip_ws(state)).alias("state"))


def place_index(locations: DataFrame, regions: DataFrame, cell: float) -> DataFrame:
    """``place`` and ``region_id``: the region that holds most of the US locations of that
    name, or the first by id of several.

    Only counts per place and region are compared, however many locations a city has."""
    us = locations.filter((F.col("country") == F.lit("US")) & F.col("city").isNotNull() & F.col("state").isNotNull())
    points = us.select(F.col("id").alias("location_id"), F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    inside = points_in_polygons(points, regions, cell=cell)
    votes = (
        us.select(F.col("id").alias("location_id"), place_key(F.col("city"), F.col("state")).alias("place"))
        .join(inside, "location_id")
        .groupBy("place", "region_id")
        .agg(F.count("*").alias("n"))
    )
    first = F.min(F.struct(-F.col("n"), "region_id"))
    return votes.groupBy("place").agg(first.alias("first")).select("place", "first.region_id")


def place_attribution(records: DataFrame, index: DataFrame, regions: DataFrame) -> DataFrame:
    """Per (region_id, year, category): records, each split equally over its inventors
    with a city and a state.  The share of an inventor from an unknown place is lost."""
    people = F.filter(
        F.arrays_zip(F.col("inventor_cities").alias("city"), F.col("inventor_states").alias("state")),
        lambda p: p["city"].isNotNull() & p["state"].isNotNull(),
    )
    shares = records.select(
        year_prefix("patent_date").alias("year"),
        space_or_aviation("cpc_subclass_ids", None).alias("category"),
        F.transform(people, lambda p: place_key(p["city"], p["state"])).alias("places"),
    ).select("year", "category", F.size("places").alias("n"), F.explode("places").alias("place"))
    # A city that many inventors share is counted before the join.
    keys = ["year", "category", "n", "place"]
    counted = shares.groupBy(*keys).agg(F.count("*").alias("people"))
    sums = exact_reciprocal_sum(
        counted.join(index, "place"), ["region_id", "year", "category"], "n", 3, times="people"
    )
    return sums.join(region_names(regions), "region_id", "left").select(
        "region_id", "region_name", "year", "category", "value"
    )
