"""Jobs that check sources and the crosswalk against each other.  Each takes
``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import comparison, crosswalk_review
from ..operators.panel import core_slice
from ..sources import tables
from ..sources.api_json import flatten_pages
from . import api_jobs, attribution_jobs, panel_jobs


def name_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions that a join by name alone would drop or shrink, and their real rank."""
    rows = panel_jobs.kept_report_rows(spark, data_dir)
    areas = panel_jobs.crosswalk_resolve(spark, data_dir)
    return crosswalk_review.name_join_losses(core_slice(rows), areas, list(tables.report_year_columns(rows)))


def override_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely current regions of every area that no name match resolved."""
    areas = panel_jobs.crosswalk_resolve(spark, data_dir)
    return crosswalk_review.override_review(areas, tables.region_boundaries(spark, data_dir))


def series_seam(spark: SparkSession, data_dir: str, y0: int = 2000, y1: int = 2015) -> DataFrame:
    """How the report series and the inventor-located series differ where they overlap.
    They count different things, so they are compared and never joined into one."""
    ids = tables.region_boundaries(spark, data_dir).select(F.col("geoid").alias("region_id"))
    report = panel_jobs.core_panel(spark, data_dir).join(ids, "region_id", "left_semi")
    located = attribution_jobs.region_year_rollup(spark, data_dir, y0, y1)
    return comparison.series_seam(report, located, y0, y1)


def api_bulk_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the ingested API records and the bulk tables disagree, patent by patent."""
    api = api_jobs.latest_records(flatten_pages(tables.read(spark, data_dir, "api_pages")))
    dates = tables.read(spark, data_dir, "patents").select(F.col("id").alias("patent_id"), "date")
    bulk = attribution_jobs.classify_by_exists(spark, data_dir).join(dates, "patent_id", "left")
    return comparison.reconcile_records(api, bulk)
