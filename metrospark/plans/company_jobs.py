"""Jobs about the companies that own aerospace patents.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import companies
from ..operators.spatial import DEFAULT_CELL
from ..session import new_work_dir
from ..sources import tables
from ..sources.api_json import flatten_pages
from ..sources.warehouse import write_and_reload
from .api_jobs import latest_records
from .attribution_jobs import Y0, Y1, located_contributors
from .national_jobs import national_category_counts


def region_owner_counts(
    spark: SparkSession, data_dir: str, y0=Y0, y1=Y1, cell=DEFAULT_CELL, warehouse: str | None = None
) -> DataFrame:
    """Whole job: write and return the owners of each region's recent aerospace patents,
    ranked.  The bulk tables place the inventors, the API records name the owners."""
    out = warehouse or new_work_dir(spark, "warehouse")
    placed, regions = located_contributors(spark, data_dir, y0, y1, cell)
    owners = companies.record_owners(latest_records(flatten_pages(tables.read(spark, data_dir, "api_pages"))))
    return write_and_reload(companies.region_owner_counts(placed, owners, regions), f"{out}/region_owners")


def company_profiles(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Whole job: build the national counts and the regional owners, and merge both into one
    record per company."""
    out = warehouse or new_work_dir(spark, "warehouse")
    counts = national_category_counts(spark, data_dir, warehouse=out)
    profiles = companies.company_profiles(counts, region_owner_counts(spark, data_dir, warehouse=out))
    return write_and_reload(profiles, f"{out}/company_profiles")
