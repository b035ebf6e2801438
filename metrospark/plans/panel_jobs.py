"""Jobs over the class-report panel.  Each takes ``(spark, data_dir)`` where
``data_dir`` holds the raw tables as ``<name>.parquet``; parameters default to
the published analysis (class 244, 2000-2015)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import conform, growth, metrics, profile, rankings, views
from ..operators.concentration import concentration as _concentration
from ..operators.panel import (
    PANEL_COLUMNS,
    conform_report_rows,
    core_slice,
    statistical_area_rows,
)
from ..operators.population import build_population
from ..session import new_work_dir
from ..sources import tables
from ..sources.warehouse import write_and_reload, write_parquet

START, END = 2000, 2015


# ---------------------------------------------------------------- building


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.class_report(spark, data_dir)


def kept_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistical_area_rows(report_rows(spark, data_dir))


def all_class_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed all-class panel (lazy)."""
    rows = report_rows(spark, data_dir)
    return conform_report_rows(
        rows,
        tables.region_boundaries(spark, data_dir),
        tables.code_overrides(spark, data_dir),
        year_columns=tables.report_year_columns(rows),
    ).select(*PANEL_COLUMNS)


def core_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return core_slice(all_class_panel(spark, data_dir))


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_population(tables.population_estimates(spark, data_dir))


def enriched_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.enrich(core_panel(spark, data_dir), population(spark, data_dir))


def panel_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and write the warehouse: all-class panel (partitioned by class),
    core panel, top-40 sample, crosswalk coverage and unmatched areas, and the
    2012 validation against the control list.  Returns the all-class panel as
    written."""
    out = warehouse or new_work_dir(spark, "warehouse")
    rows = report_rows(spark, data_dir)
    bnd = tables.region_boundaries(spark, data_dir)
    ovr = tables.code_overrides(spark, data_dir)
    # the crosswalk is resolved once, written, and shared by every output
    areas = write_and_reload(
        conform.source_areas(statistical_area_rows(rows), bnd, ovr), f"{out}/crosswalk_areas"
    )
    built = conform_report_rows(
        rows, bnd, ovr, year_columns=tables.report_year_columns(rows), areas=areas
    ).select(*PANEL_COLUMNS)
    panel = write_and_reload(built, f"{out}/patents_by_class_region_year", ["class_code"])
    core = write_and_reload(core_slice(panel), f"{out}/core_region_year")
    write_parquet(rankings.top_regions_sample(core, 40), f"{out}/core_region_year_sample")
    write_parquet(conform.coverage_of(areas), f"{out}/crosswalk_coverage")
    write_parquet(conform.unmatched_of(areas), f"{out}/crosswalk_unmatched")
    write_parquet(
        rankings.validation_ranking(core, tables.control_ranking(spark, data_dir)),
        f"{out}/validation_2012",
    )
    return panel.select(*PANEL_COLUMNS)


def population_build(spark: SparkSession, data_dir: str, warehouse: str | None = None):
    """Write and return the yearly population table (backfilled to 1976)."""
    out = warehouse or new_work_dir(spark, "warehouse")
    return write_and_reload(population(spark, data_dir), f"{out}/region_population")


# ---------------------------------------------------------------- crosswalk


def crosswalk_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.source_areas(
        kept_report_rows(spark, data_dir),
        tables.region_boundaries(spark, data_dir),
        tables.code_overrides(spark, data_dir),
    )


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.coverage(
        kept_report_rows(spark, data_dir),
        tables.region_boundaries(spark, data_dir),
        tables.code_overrides(spark, data_dir),
    )


def crosswalk_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.unmatched(
        kept_report_rows(spark, data_dir),
        tables.region_boundaries(spark, data_dir),
        tables.code_overrides(spark, data_dir),
    )


def top_regions_sample(spark: SparkSession, data_dir: str, warehouse: str | None = None):
    """Write and return every core row of the 40 leading regions."""
    out = warehouse or new_work_dir(spark, "warehouse")
    sample = rankings.top_regions_sample(core_panel(spark, data_dir), 40)
    return write_and_reload(sample, f"{out}/core_region_year_sample")


def validation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.validation_ranking(
        core_panel(spark, data_dir), tables.control_ranking(spark, data_dir)
    )


def panel_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.quality_checks(
        all_class_panel(spark, data_dir), tables.region_boundaries(spark, data_dir)
    )


# ---------------------------------------------------------------- analytics


def enriched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_core(spark, data_dir)


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.national_trend(core_panel(spark, data_dir))


def concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _concentration(core_panel(spark, data_dir))


def growth_table(spark: SparkSession, data_dir: str, start=START, end=END, min_total=30.0):
    return growth.growth_table(core_panel(spark, data_dir), start, end, min_total)


def shift_share(spark: SparkSession, data_dir: str, start=START, end=END, top_n=12):
    return growth.shift_share(all_class_panel(spark, data_dir), start, end, top_n)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.panel_profile(core_panel(spark, data_dir))


def peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.peak_year(core_panel(spark, data_dir))


def top_share_overall(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return rankings.top_share_overall(core_panel(spark, data_dir), n)


def rank_mobility(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    return rankings.rank_mobility(core_panel(spark, data_dir), top_n)


def top_n_year(spark: SparkSession, data_dir: str, year=2015, n=15, metric="value"):
    views._check_metric(metric)
    rows = enriched_core(spark, data_dir).filter(F.col("year") == year)
    cols = ["region_id", "region_name", "value", "national_share", "population", "per_100k"]
    return rankings.top_rows(rows, metric, n, cols)


def leaders_overall(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return rankings.leaders(core_panel(spark, data_dir), n)


def per_capita_leaders(spark: SparkSession, data_dir: str, year=2015, min_population=250000, n=8):
    rows = enriched_core(spark, data_dir).filter(
        (F.col("year") == year) & (F.col("population") > min_population)
    )
    cols = ["region_id", "region_name", "value", "population", "per_100k"]
    return rankings.top_rows(rows, "per_100k", n, cols)


def growth_extremes(spark: SparkSession, data_dir: str, start=START, end=END, n=12):
    g = growth.growth_table(core_panel(spark, data_dir), start, end, 30.0, keep_raw=True)
    return rankings.growth_extremes(g, n)


def map_frame(spark: SparkSession, data_dir: str, year: int | None = 2015, metric="value"):
    return views.map_frame(enriched_core(spark, data_dir), year, metric)


def _leader_id(core: DataFrame) -> str | None:
    """Region id of the all-years leader (the default region of the views);
    a single-row top-1 result."""
    row = rankings.leaders(core, 1).select("region_id").first()
    return row["region_id"] if row else None


def region_series(spark: SparkSession, data_dir: str, region_id: str | None = None):
    """One region's series; by default the all-years leader."""
    core = core_panel(spark, data_dir)
    rid = region_id if region_id is not None else _leader_id(core)
    return views.region_series(core, rid if rid is not None else "")


def region_comparison(spark: SparkSession, data_dir: str, ids=None, metric="value"):
    """Series of a metric for ``ids``; by default the five leading regions."""
    enriched = enriched_core(spark, data_dir)
    if ids is None:
        id_frame = rankings.leaders(core_panel(spark, data_dir), 5).select("region_id")
    else:
        id_frame = spark.createDataFrame([(i,) for i in ids], "region_id string")
    return views.region_comparison(enriched, F.broadcast(id_frame), metric)


def class_mix(spark: SparkSession, data_dir: str, region_id: str | None = None):
    """One region's counts by year and class; by default the core leader."""
    rid = region_id if region_id is not None else _leader_id(core_panel(spark, data_dir))
    return views.class_mix(all_class_panel(spark, data_dir), rid if rid is not None else "")


def name_pivot(spark: SparkSession, data_dir: str, pattern: str | None = None):
    """Mean value per (year, name) for names matching ``pattern``; by default
    the names of the two leading regions, compared side by side."""
    core = core_panel(spark, data_dir)
    if pattern is None:
        names = [r["region_name"] for r in rankings.leaders(core, 2).collect()]
        pattern = "|".join(_quote(n) for n in names) if names else "(?!)"
    return views.name_pivot(core, pattern)


def _quote(text: str) -> str:
    """Java-regex literal quoting."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def class_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _concentration(all_class_panel(spark, data_dir), by=["class_code"])


def class_growth_table(spark: SparkSession, data_dir: str, start=START, end=END, min_total=30.0):
    return growth.growth_table(
        all_class_panel(spark, data_dir), start, end, min_total, by=["class_code"]
    )
