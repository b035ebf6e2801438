"""Fractional attribution of patents to regions through their inventors.

Each inventor row of a patent carries weight 1 / (the patent's number of
located rows); rows whose point lies in no region lose their weight.  Sums of
such weights are exact: rows are first counted per denominator (integers), and
each group adds its few ``count / denominator`` terms in a fixed order, with the
integer parts kept apart.  Rounding then sees the same value however the data
was partitioned, and true halfway cases (3 x 1/48 = 0.0625) round to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import PANEL_CATEGORY, RECENT_CLASS_CODE, RECENT_CLASS_LABEL, RECENT_LEVEL
from ..functions.numeric import round_exact_half_even, round_half_even, safe_ratio
from .joins import skew_split_join
from .records import scoped_inventor_rows
from .spatial import points_in_polygons


def exact_reciprocal_sum(
    rows: DataFrame,
    keys: list[str],
    denom: str,
    digits: int | None = 3,
    out: str = "value",
    times: str | None = None,
) -> DataFrame:
    """Per ``keys``: the sum over rows of 1 / ``denom`` (an integer column), or of
    ``times`` / ``denom``.

    ``digits`` rounds half to even; None leaves the sum unrounded.  The list
    gathered per group has one entry per distinct denominator, so its size is
    bounded by the largest denominator, not by the group's row count."""
    per_d = rows.groupBy(*keys, denom).agg((F.sum(times) if times else F.count(F.lit(1))).alias("_c"))
    d, c = F.col(denom).cast("long"), F.col("_c")
    g = per_d.groupBy(*keys).agg(
        F.sum(F.floor(c / d)).alias("_ip"),
        F.array_sort(F.collect_list(F.struct(d.alias("d"), F.pmod(c, d).alias("r")))).alias(
            "_terms"
        ),
    )
    frac = F.aggregate(
        "_terms", F.lit(0.0), lambda acc, t: acc + t["r"].cast("double") / t["d"].cast("double")
    )
    g = g.withColumn("_fp", frac)
    value = (
        round_exact_half_even("_ip", "_fp", digits)
        if digits is not None
        else F.col("_ip").cast("double") + F.col("_fp")
    )
    return g.select(*keys, value.alias(out))


def location_regions(locations: DataFrame, regions: DataFrame, cell: float) -> DataFrame:
    """Every location with its country, coordinates and the (possibly empty)
    list of regions strictly containing it; only US points with coordinates
    are tested.  One row per location id."""
    loc = locations.select(
        F.col("id").alias("location_id"),
        F.col("country").alias("loc_country"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
    us = loc.filter(
        (F.col("loc_country") == F.lit("US")) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    inside = (
        points_in_polygons(us, regions, cell=cell)
        .groupBy("location_id")
        .agg(F.array_sort(F.collect_set("region_id")).alias("region_ids"))
    )
    return loc.join(inside, "location_id", "left")


def contributor_rows(
    cpc, patents, inventors, locations, regions, y0: int, y1: int, cell: float
) -> DataFrame:
    """Located contributor rows (US location with coordinates) with year,
    category, region list and weight 1 / (patent's located row count)."""
    rows = scoped_inventor_rows(cpc, patents, inventors, y0, y1)
    return placed_rows(rows, locations, regions, cell)


def placed_rows(rows: DataFrame, locations: DataFrame, regions: DataFrame, cell: float) -> DataFrame:
    """The inventor rows with a US location and coordinates, with the regions that
    hold them and ``n_rows``, how many such rows their patent has."""
    dim = location_regions(locations, regions, cell)
    joined = skew_split_join(rows, dim, "location_id", "inner").filter(
        (F.col("loc_country") == F.lit("US")) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    w = Window.partitionBy("patent_id")
    return joined.withColumn("n_rows", F.count(F.lit(1)).over(w))


def region_names(regions: DataFrame) -> DataFrame:
    return regions.groupBy("region_id").agg(F.min("region_name").alias("region_name"))


def region_split(contrib: DataFrame, regions: DataFrame) -> DataFrame:
    """Per (region_id, year, category): exact sum of the weights of rows inside
    the region, rounded half to even to 3 decimals."""
    inside = contrib.select(
        "year", "category", "n_rows", F.explode("region_ids").alias("region_id")
    )
    sums = exact_reciprocal_sum(inside, ["region_id", "year", "category"], "n_rows", 3)
    return sums.join(region_names(regions), "region_id", "left").select(
        "region_id", "region_name", "year", "category", "value"
    )


def class_year_counts(placed: DataFrame, classes: DataFrame, digits: int | None = 3) -> DataFrame:
    """Per (region_id, year, class_code): the exact sum of the weights of rows inside
    the region, each split equally over the classes of its patent.

    A share is 1 / (located rows x classes), so one whole number still describes it."""
    inside = placed.select("patent_id", "year", "n_rows", F.explode("region_ids").alias("region_id"))
    per_patent = inside.groupBy("patent_id", "year", "n_rows", "region_id").agg(F.count("*").alias("_rows"))
    shares = per_patent.join(classes, "patent_id").select(
        "region_id", "year", "class_code", "_rows", (F.col("n_rows") * F.col("n_classes")).alias("_parts")
    )
    return exact_reciprocal_sum(shares, ["region_id", "year", "class_code"], "_parts", digits, times="_rows")


def specialisation(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """What each region specialises in, from region-year-class counts.

    ``share`` is the class's percentage of the region's total; ``quotient`` compares
    it with the class's share over all regions, so above 1 means specialised."""
    own = counts.groupBy("region_id", "class_code").agg(F.sum("value").alias("value"))
    per_region = own.groupBy("region_id").agg(F.sum("value").alias("_region"))
    per_class = own.groupBy("class_code").agg(F.sum("value").alias("_class"))
    total = own.agg(F.sum("value")).scalar()
    share = F.col("value") / F.col("_region") * 100.0
    return (
        own.join(per_region, "region_id")
        .join(per_class, "class_code")
        .join(region_names(regions), "region_id", "left")
        .select(
            "region_id",
            "region_name",
            "class_code",
            "value",
            share.alias("share"),
            (share / (F.col("_class") / total * 100.0)).alias("quotient"),
        )
    )


def collaboration(placed: DataFrame, regions: DataFrame) -> DataFrame:
    """How many patents link each pair of regions per year, and how many of them are
    'Space'.

    A patent's regions are gathered into one sorted list, as long as its inventors at
    most, and the pairs are made inside it.  So no row is joined with its own table, and
    more inventors in a region change nothing."""
    per_patent = (
        placed.select("patent_id", "year", "category", F.explode("region_ids").alias("region_id"))
        .groupBy("patent_id", "year", "category")
        .agg(F.array_sort(F.collect_set("region_id")).alias("own"))
        .filter(F.size("own") > 1)
    )
    later = lambda i: F.slice("own", i + 2, F.size("own"))
    pairs = F.flatten(
        F.transform(
            "own",
            lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("region_a"), b.alias("region_b"))),
        )
    )
    links = per_patent.select("year", "category", F.inline(pairs))
    names = region_names(regions)
    return (
        links.groupBy("region_a", "region_b", "year")
        .agg(F.count("*").alias("patents"), F.count_if(F.col("category") == "Space").alias("space"))
        .join(names.toDF("region_a", "name_a"), "region_a", "left")
        .join(names.toDF("region_b", "name_b"), "region_b", "left")
        .select("region_a", "region_b", "year", "name_a", "name_b", "patents", "space")
    )


def region_year_rollup(split: DataFrame) -> DataFrame:
    """Sum the (already rounded) split over categories and round again; the
    result has the eight panel columns with constant class tags."""
    return split.groupBy("region_id", "region_name", "year").agg(
        round_half_even(F.sum("value"), 3).alias("value")
    ).select(
        "region_id",
        "region_name",
        "year",
        "value",
        F.lit(RECENT_CLASS_CODE).alias("class_code"),
        F.lit(RECENT_CLASS_LABEL).alias("class_label"),
        F.lit(PANEL_CATEGORY).alias("category"),
        F.lit(RECENT_LEVEL).alias("level"),
    )


def category_map_frame(split: DataFrame, category: str | None = None) -> DataFrame:
    df = split if category is None else split.filter(F.col("category") == F.lit(category))
    return df.groupBy("region_id", "region_name", "year").agg(F.sum("value").alias("value"))


def category_trend(split: DataFrame) -> DataFrame:
    return split.groupBy("year", "category").agg(F.sum("value").alias("value"))


def space_share(split: DataFrame) -> DataFrame:
    g = split.groupBy("region_id", "region_name").agg(
        F.coalesce(F.sum(F.when(F.col("category") == "Aviation", F.col("value"))), F.lit(0.0)).alias(
            "aviation"
        ),
        F.coalesce(F.sum(F.when(F.col("category") == "Space", F.col("value"))), F.lit(0.0)).alias(
            "space"
        ),
    )
    return g.withColumn(
        "space_share", safe_ratio(F.col("space"), F.col("aviation") + F.col("space")) * 100.0
    )


def counting_modes(contrib: DataFrame) -> DataFrame:
    """Per (region_id, year, category, mode): 'fractional' gives each patent 1
    split over its distinct regions, 'whole' gives 1 to each of them."""
    pairs = contrib.select(
        "patent_id", "year", "category", F.explode("region_ids").alias("region_id")
    ).distinct()
    k = pairs.groupBy("patent_id").agg(F.count(F.lit(1)).alias("n_regions"))
    pairs = pairs.join(k, "patent_id")
    frac = exact_reciprocal_sum(pairs, ["region_id", "year", "category"], "n_regions", 3).withColumn(
        "mode", F.lit("fractional")
    )
    whole = (
        pairs.groupBy("region_id", "year", "category")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .withColumn("mode", F.lit("whole"))
    )
    return frac.unionByName(whole).select("region_id", "year", "category", "mode", "value")


def drop_report(cpc, patents, inventors, locations, regions, y0, y1, cell) -> DataFrame:
    """Where every scoped inventor row went: the first reason that applies of
    no_location, non_us, no_coordinates, outside_regions, attributed; rows and
    the exact sum of weights for the last two reasons."""
    rows = scoped_inventor_rows(cpc, patents, inventors, y0, y1)
    dim = location_regions(locations, regions, cell).withColumn("_known", F.lit(True))
    joined = skew_split_join(rows, dim, "location_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), "no_location")
        .when(F.coalesce(F.col("loc_country") != F.lit("US"), F.lit(True)), "non_us")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "no_coordinates")
        .when(F.coalesce(F.size("region_ids"), F.lit(0)) <= 0, "outside_regions")
        .otherwise("attributed")
    )
    tagged = joined.withColumn("reason", reason)
    located = F.col("reason").isin("outside_regions", "attributed")
    w = Window.partitionBy("patent_id")
    tagged = tagged.withColumn("n_located", F.count(F.when(located, F.lit(1))).over(w))
    counts = tagged.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    weights = exact_reciprocal_sum(
        tagged.filter(located), ["reason"], "n_located", None, out="weight"
    )
    return counts.join(weights, "reason", "left").select("reason", "rows", "weight")
