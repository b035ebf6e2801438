"""Patent-record classification and national counts.

Two record shapes are supported: normalised tables (patents, classification
rows, inventor links, locations) and nested publication records with arrays of
codes and owners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.records import UNASSIGNED, any_starts_with, first_owner, space_or_aviation, year_prefix
from .joins import skew_split_join


def classify_by_exists(
    cpc: DataFrame, scope: str = "B64", special_prefix: str = "B64G"
) -> DataFrame:
    """One row per entity having a classification row in subsection ``scope``;
    'Space' when any of its rows has a group starting with ``special_prefix``,
    else 'Aviation'.  Rows that can't matter are left out in the scan, so only
    the others are grouped."""
    return (
        cpc.filter(
            (F.col("subsection_id") == F.lit(scope)) | F.col("group_id").startswith(special_prefix)
        )
        .groupBy("patent_id")
        .agg(
            F.bool_or(F.coalesce(F.col("subsection_id") == F.lit(scope), F.lit(False))).alias("_in"),
            F.bool_or(
                F.coalesce(F.col("group_id").startswith(special_prefix), F.lit(False))
            ).alias("_sp"),
        )
        .filter("_in")
        .select(
            "patent_id",
            F.when(F.col("_sp"), F.lit("Space")).otherwise(F.lit("Aviation")).alias("category"),
        )
    )


def recent_us_patents(
    patents: DataFrame, y0: int, y1: int, country: str = "US", kind: str = "utility"
) -> DataFrame:
    """patent_id and grant year of patents of one country and type within
    [y0, y1]; the year is the first four characters of the ISO date.  The plain
    range on the date says the same in a form that reaches the scan."""
    year = year_prefix("date")
    return patents.filter(
        (F.col("country") == F.lit(country))
        & (F.col("type") == F.lit(kind))
        & (F.col("date") >= F.lit(f"{y0:04d}"))
        & (F.col("date") < F.lit(f"{y1 + 1:04d}"))
        & year.between(y0, y1)
    ).select(F.col("id").alias("patent_id"), year.alias("year"))


def inventor_rows(
    scope: DataFrame, patents: DataFrame, inventors: DataFrame, y0: int, y1: int, columns: tuple[str, ...] = ()
) -> DataFrame:
    """Inventor rows (repeats kept) of the recent US utility patents in ``scope``,
    with year, the columns of ``scope`` and other ``columns`` of the inventors.  The patent-level side is small next to
    the inventor table and filters it before any location work."""
    recent = scope.join(recent_us_patents(patents, y0, y1), "patent_id")
    return inventors.select("patent_id", "location_id", *columns).join(recent, "patent_id")


def scoped_inventor_rows(
    cpc: DataFrame, patents: DataFrame, inventors: DataFrame, y0: int, y1: int
) -> DataFrame:
    """Inventor rows of classified, recent US utility patents, with category."""
    return inventor_rows(classify_by_exists(cpc), patents, inventors, y0, y1)


def patent_classes(cpc: DataFrame, scope: str | None = None) -> DataFrame:
    """Each class of each patent once, with ``n_classes``, how many the patent has;
    only those in subsection ``scope``, if given."""
    rows = cpc if scope is None else cpc.filter(F.col("subsection_id") == F.lit(scope))
    per_patent = rows.groupBy("patent_id").agg(F.collect_set("group_id").alias("classes"))
    return per_patent.select(
        "patent_id", F.size("classes").alias("n_classes"), F.explode("classes").alias("class_code")
    )


def located(rows: DataFrame, locations: DataFrame, how: str = "inner") -> DataFrame:
    """Attach location country and coordinates to inventor rows.

    ``location_id`` is heavily skewed (one location can hold a tenth of all
    rows), so hot keys are salted."""
    loc = locations.select(
        F.col("id").alias("location_id"),
        F.col("country").alias("loc_country"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
    return skew_split_join(rows, loc, "location_id", how)


def contributor_points(
    cpc: DataFrame, patents: DataFrame, inventors: DataFrame, locations: DataFrame, y0: int, y1: int
) -> DataFrame:
    """One located point per inventor row of recent US utility patents of the
    classified set, located in the US with coordinates."""
    rows = scoped_inventor_rows(cpc, patents, inventors, y0, y1)
    us_locations = locations.filter(
        (F.col("country") == F.lit("US"))
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    return located(rows, us_locations).select(
        "lat", "lon", "year", "category", "patent_id"
    )


# ------------------------------------------------------------ publications


def scoped_publications(
    pubs: DataFrame, y0: int, y1: int, country: str = "US", prefix: str = "B64"
) -> DataFrame:
    """Granted publications of one country with a code in scope, with year,
    category, first owner and filing year.  The scalar predicates come first so that the
    Parquet reader can skip row groups before arrays are examined."""
    year = year_prefix("grant_date")
    return (
        pubs.filter((F.col("country_code") == F.lit(country)) & (F.col("grant_date") > 0))
        .filter(any_starts_with("cpc", prefix, "code"))
        .select(
            year.alias("year"),
            space_or_aviation("cpc", "code").alias("category"),
            first_owner("assignee_harmonized", "name").alias("owner"),
            year_prefix("filing_date").alias("filed"),
        )
        .filter(F.col("year").between(y0, y1))
    )


def national_counts(pubs: DataFrame, y0: int = 1976, y1: int = 2024) -> DataFrame:
    """Records per (year, category, owner).  A dominant owner is a hot group;
    partial aggregation collapses it map-side before the shuffle."""
    return (
        scoped_publications(pubs, y0, y1)
        .groupBy("year", "category", "owner")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def category_year_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("year", "category").agg(F.sum("records").cast("long").alias("records"))


def owner_totals(counts: DataFrame) -> DataFrame:
    return (
        counts.filter(F.col("owner") != F.lit(UNASSIGNED))
        .groupBy("category", "owner")
        .agg(F.sum("records").cast("long").alias("records"))
    )


def top_owners(owner_tot: DataFrame, k: int = 10) -> DataFrame:
    """Top k owners per category; planned as a partial WindowGroupLimit."""
    w = Window.partitionBy("category").orderBy(F.col("records").desc(), F.col("owner").asc())
    return (
        owner_tot.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("category", "rank", "owner", "records")
    )


def approx_owner_distinct(pubs: DataFrame, y0: int = 1976, y1: int = 2024, rsd: float = 0.02):
    """HyperLogLog++ estimate of distinct assigned owners per (year, category).
    Sketches merge map-side, so the cost does not grow with owner cardinality."""
    return (
        scoped_publications(pubs, y0, y1)
        .filter(F.col("owner") != F.lit(UNASSIGNED))
        .groupBy("year", "category")
        .agg(F.approx_count_distinct("owner", rsd).cast("long").alias("owners_approx"))
    )
