"""Jobs that classify patents, place inventors in regions and count activity
per region.  Each takes ``(spark, data_dir)``; the recent window defaults to
grants of 2016-2024."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import subclass_label
from ..functions.numeric import round_half_even
from ..functions.projection import albers_xy
from ..operators import attribution, movement, records, scope
from ..operators.concentration import concentration
from ..operators.growth import growth_table, shift_share
from ..operators.places import place_attribution, place_index
from ..operators.rankings import rank_mobility
from ..operators.spatial import DEFAULT_CELL, points_in_polygons
from ..session import new_work_dir
from ..sources import tables
from ..sources.geojson import boundary_scan, geometry_parts
from ..sources.warehouse import read_years, replace_years, write_and_reload
from .api_jobs import api_date_prefix_search

Y0, Y1 = 2016, 2024


def _inputs(spark: SparkSession, data_dir: str):
    return (
        tables.read(spark, data_dir, "patent_cpc"),
        tables.read(spark, data_dir, "patents"),
        tables.read(spark, data_dir, "patent_inventors"),
        tables.read(spark, data_dir, "locations"),
    )


def _regions_by_geoid(b: DataFrame) -> DataFrame:
    """Region polygons keyed by boundary id (unsimplified)."""
    return b.select(
        F.col("geoid").alias("region_id"),
        F.col("name").alias("region_name"),
        geometry_parts("geometry").alias("parts"),
    )


def classify_by_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.classify_by_exists(tables.read(spark, data_dir, "patent_cpc"))


def contributor_points(spark: SparkSession, data_dir: str, y0: int = Y0, y1: int = Y1):
    cpc, pat, inv, loc = _inputs(spark, data_dir)
    return records.contributor_points(cpc, pat, inv, loc, y0, y1)


def point_in_polygon(spark: SparkSession, data_dir: str, cell: float = DEFAULT_CELL):
    """Every located point with every region polygon strictly containing it."""
    loc = tables.read(spark, data_dir, "locations").select(
        F.col("id").alias("location_id"),
        F.col("longitude").alias("lon"),
        F.col("latitude").alias("lat"),
    )
    regions = boundary_scan(tables.region_boundaries(spark, data_dir))
    return points_in_polygons(loc, regions, cell=cell)


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    loc = tables.read(spark, data_dir, "locations").filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    x, y = albers_xy("longitude", "latitude")
    return loc.select(F.col("id").alias("location_id"), x.alias("x"), y.alias("y"))


def located_contributors(spark, data_dir, y0, y1, cell):
    """The placed inventor rows of recent aerospace patents, and the regions."""
    cpc, pat, inv, loc = _inputs(spark, data_dir)
    regions = _regions_by_geoid(tables.region_boundaries(spark, data_dir))
    return attribution.contributor_rows(cpc, pat, inv, loc, regions, y0, y1, cell), regions


def region_split(spark: SparkSession, data_dir: str, y0=Y0, y1=Y1, cell=DEFAULT_CELL):
    """Rounded fractional counts per (region, year, category) (lazy)."""
    contrib, regions = located_contributors(spark, data_dir, y0, y1, cell)
    return attribution.region_split(contrib, regions)


def recent_region_attribution(
    spark: SparkSession, data_dir: str, y0=Y0, y1=Y1, cell=DEFAULT_CELL, warehouse=None
):
    """Whole job: write the region-year-category split and the region-year
    totals; return the split as written."""
    out = warehouse or new_work_dir(spark, "warehouse")
    split = write_and_reload(
        region_split(spark, data_dir, y0, y1, cell), f"{out}/recent_region_year_split"
    )
    write_and_reload(attribution.region_year_rollup(split), f"{out}/recent_region_year")
    return split


def region_year_rollup(spark: SparkSession, data_dir: str, y0=Y0, y1=Y1):
    return attribution.region_year_rollup(region_split(spark, data_dir, y0, y1))


def region_counting_modes(spark: SparkSession, data_dir: str, y0=Y0, y1=Y1, cell=DEFAULT_CELL):
    contrib, _ = located_contributors(spark, data_dir, y0, y1, cell)
    return attribution.counting_modes(contrib)


def region_attribution_by_class(
    spark: SparkSession, data_dir: str, y0=Y0, y1=Y1, cell=DEFAULT_CELL, warehouse=None
):
    """Whole job: the recent series split by aerospace subclass, written and returned.
    A patent in several subclasses counts in equal parts for each."""
    out = warehouse or new_work_dir(spark, "warehouse")
    contrib, regions = located_contributors(spark, data_dir, y0, y1, cell)
    classes = records.patent_classes(tables.read(spark, data_dir, "patent_cpc"), "B64")
    counts = attribution.class_year_counts(contrib, classes)
    code = F.col("class_code")
    labelled = counts.join(attribution.region_names(regions), "region_id", "left").select(
        "region_id",
        "region_name",
        "year",
        "class_code",
        subclass_label(code).alias("class_label"),
        F.when(code.startswith("B64G"), "Space").otherwise("Aviation").alias("category"),
        "value",
    )
    return write_and_reload(labelled, f"{out}/recent_region_year_class")


CLASS_COUNTS = "region_year_class"
CLASS_COUNTS_SCHEMA = "region_id string, class_code string, value double, year int"


def store_class_counts(
    spark: SparkSession, data_dir: str, warehouse: str, y0=Y0, y1=Y1, cell=DEFAULT_CELL
) -> None:
    """Count the patents of all technologies by region, year and class, and store them
    by year.  Years from ``y0`` to ``y1`` are replaced, others stay."""
    cpc, pat, inv, loc = _inputs(spark, data_dir)
    regions = _regions_by_geoid(tables.region_boundaries(spark, data_dir))
    classified = cpc.select("patent_id").distinct()
    placed = attribution.placed_rows(records.inventor_rows(classified, pat, inv, y0, y1), loc, regions, cell)
    counts = attribution.class_year_counts(placed, records.patent_classes(cpc), digits=None)
    rows = counts.select("region_id", "class_code", "value", "year")
    replace_years(rows, warehouse, CLASS_COUNTS, range(y0, y1 + 1))


def region_specialisation(
    spark: SparkSession, data_dir: str, y0=Y0, y1=Y1, cell=DEFAULT_CELL, warehouse=None
):
    """Whole job: store the counts of all technologies, then compare each region's mix
    of classes with that of all regions."""
    out = warehouse or new_work_dir(spark, "warehouse")
    store_class_counts(spark, data_dir, out, y0, y1, cell)
    counts = read_years(spark, out, CLASS_COUNTS, CLASS_COUNTS_SCHEMA, range(y0, y1 + 1))
    regions = _regions_by_geoid(tables.region_boundaries(spark, data_dir))
    return attribution.specialisation(counts, regions)


def region_collaboration(spark: SparkSession, data_dir: str, y0=Y0, y1=Y1, cell=DEFAULT_CELL):
    """Pairs of regions whose inventors share patents, per year."""
    contrib, regions = located_contributors(spark, data_dir, y0, y1, cell)
    return attribution.collaboration(contrib, regions)


def inventor_moves(spark: SparkSession, data_dir: str, y0=1976, y1=Y1, cell=DEFAULT_CELL):
    """Whole job: follow the inventors of all aerospace patents from region to region."""
    cpc, pat, inv, loc = _inputs(spark, data_dir)
    regions = _regions_by_geoid(tables.region_boundaries(spark, data_dir))
    rows = records.inventor_rows(records.classify_by_exists(cpc), pat, inv, y0, y1, ("inventor_id",))
    return movement.inventor_moves(attribution.placed_rows(rows, loc, regions, cell), regions)


def scope_candidates(spark: SparkSession, data_dir: str, y0=Y0, y1=Y1) -> DataFrame:
    """Technology classes that recent aerospace patents share, and what each would add."""
    cpc, pat, _, _ = _inputs(spark, data_dir)
    return scope.scope_candidates(cpc, records.recent_us_patents(pat, y0, y1))


def api_city_attribution(
    spark: SparkSession, data_dir: str, y0=Y0, y1=Y1, cell=DEFAULT_CELL, warehouse=None
):
    """Whole job: place the inventors of the API records, which name cities only, by what
    region the located points of a city lie in; write and return the counts."""
    out = warehouse or new_work_dir(spark, "warehouse")
    regions = _regions_by_geoid(tables.region_boundaries(spark, data_dir))
    index = place_index(tables.read(spark, data_dir, "locations"), regions, cell)
    counts = place_attribution(api_date_prefix_search(spark, data_dir, y0, y1), index, regions)
    return write_and_reload(counts, f"{out}/api_region_year")


def attribution_drop_report(spark: SparkSession, data_dir: str, y0=Y0, y1=Y1, cell=DEFAULT_CELL):
    cpc, pat, inv, loc = _inputs(spark, data_dir)
    regions = _regions_by_geoid(tables.region_boundaries(spark, data_dir))
    return attribution.drop_report(cpc, pat, inv, loc, regions, y0, y1, cell)


def category_map_frame(spark: SparkSession, data_dir: str, category: str | None = None):
    return attribution.category_map_frame(region_split(spark, data_dir), category)


def recent_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.category_trend(region_split(spark, data_dir))


def region_space_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.space_share(region_split(spark, data_dir))


def recent_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration(region_year_rollup(spark, data_dir))


def recent_rank_mobility(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    return rank_mobility(region_year_rollup(spark, data_dir), top_n)


def recent_growth_table(spark: SparkSession, data_dir: str, start=Y0, end=Y1, min_total=30.0):
    return growth_table(region_year_rollup(spark, data_dir), start, end, min_total)


def recent_shift_share(spark: SparkSession, data_dir: str, start=Y0, end=Y1, top_n: int = 12):
    """Why the leading regions' recent counts changed: growth of the whole field, their
    mix of Aviation and Space, and their own performance.  The split is written once,
    since totals and regions both read it."""
    split = write_and_reload(
        region_split(spark, data_dir), f"{new_work_dir(spark, 'warehouse')}/recent_region_year_split"
    )
    parts = shift_share(split, start, end, top_n, group="category")
    # Counts have three decimals; so have their sums.
    sums = {c: F.round(c, 3) for c in ("start_value", "end_value")}
    change = F.round(F.col("end_value") - F.col("start_value"), 3)
    return parts.withColumns({**sums, "actual_change": round_half_even(change, 1)})
