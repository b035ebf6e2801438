"""Which companies own the patents: leaders of each region, and one record per company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from ..functions.records import UNASSIGNED
from .attribution import exact_reciprocal_sum, region_names
from .rankings import numbered


def record_owners(records: DataFrame) -> DataFrame:
    """``patent_id`` and ``owner`` of the API records that name one: the smallest
    organisation in code-point order.  A missing name sorts first, so it leaves the
    record without an owner."""
    first = F.try_element_at(F.sort_array("assignee_organizations"), F.lit(1))
    return records.select("patent_id", first.alias("owner")).filter(F.col("owner") != "")


def region_owner_counts(placed: DataFrame, owners: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region and category, every owner with its share of the patents invented there.

    ``placed`` holds located inventor rows with their regions (see ``placed_rows``); the
    weight of patents without an owner goes to nobody."""
    inside = placed.select("patent_id", "category", "n_rows", F.explode("region_ids").alias("region_id"))
    keys = ["region_id", "category", "owner"]
    values = exact_reciprocal_sum(inside.join(owners, "patent_id"), keys, "n_rows", 3)
    order = Window.partitionBy("region_id", "category").orderBy(F.desc("value"), "owner")
    return values.join(region_names(regions), "region_id", "left").select(
        "region_id", "region_name", "category", F.row_number().over(order).alias("rank"), "owner", "value"
    )


def company_key(owner: Column) -> Column:
    """What all spellings of a company share: lower-case letters and digits of any
    script, with one space for anything between them."""
    return F.trim(F.regexp_replace(F.lower(owner), r"[^\p{L}\p{Nd}]+", " "))


def company_profiles(counts: DataFrame, region_owners: DataFrame) -> DataFrame:
    """One record per company from the national counts (year, category, owner, records)
    and ``region_owner_counts``, which gives its home region.

    Counts are far fewer than records, and each grouping starts from them."""
    named = counts.filter(F.col("owner") != UNASSIGNED).withColumn("_key", company_key(F.col("owner")))
    named = named.filter(F.col("_key") != "")
    most = lambda value, *ties: F.min(F.struct((-F.col(value)).alias("_n"), *ties))
    spelled = (
        named.groupBy("_key", "owner")
        .agg(F.sum("records").alias("_all"))
        .groupBy("_key")
        .agg(most("_all", "owner")["owner"].alias("company"), F.count("*").alias("spellings"))
    )
    of = lambda category: F.sum(F.when(F.col("category") == category, F.col("records")).otherwise(0))
    yearly = (
        named.groupBy("_key", "year")
        .agg(of("Aviation").alias("aviation"), of("Space").alias("space"), F.sum("records").alias("_all"))
        .groupBy("_key")
        .agg(
            F.sum("aviation").alias("aviation"),
            F.sum("space").alias("space"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            most("_all", "year")["year"].alias("peak_year"),
        )
    )
    homes = (
        region_owners.groupBy(company_key(F.col("owner")).alias("_key"), "region_id", "region_name")
        .agg(round_half_even(F.sum("value"), 3).alias("_here"))
        .groupBy("_key")
        .agg(most("_here", "region_id", "region_name").alias("_home"))
        .select("_key", F.col("_home.region_id").alias("home_id"), F.col("_home.region_name").alias("home_name"))
    )
    profiles = spelled.join(yearly, "_key").join(homes, "_key", "left")
    ranked = numbered(profiles, [F.desc(F.col("aviation") + F.col("space")), F.col("company")], "rank")
    return ranked.select(
        "company",
        "spellings",
        "aviation",
        "space",
        F.col("rank").cast("int").alias("rank"),
        "first_year",
        "last_year",
        "peak_year",
        "home_id",
        "home_name",
    )
