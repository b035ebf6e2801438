"""Compare two sources that describe the same things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_ratio
from ..functions.records import space_or_aviation


def series_seam(report: DataFrame, located: DataFrame, y0: int, y1: int) -> DataFrame:
    """How two series of regional counts differ, for each year.

    Both have ``region_id``, ``year`` and ``value``.  A region that only one of them has
    counts 0 in the other.  ``correlation`` is NULL where either side has no spread."""
    side = lambda df, name: (
        df.filter(F.col("year").between(y0, y1)).groupBy("region_id", "year").agg(F.sum("value").alias(name))
    )
    pairs = side(report, "a").join(side(located, "b"), ["region_id", "year"], "full").fillna(0.0, ["a", "b"])
    spread = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # As F.corr, which fails for a group without spread.
    correlation = safe_ratio(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return pairs.groupBy("year").agg(
        F.count("*").alias("regions"),
        F.sum("a").alias("report_total"),
        F.sum("b").alias("located_total"),
        safe_ratio(F.sum("b"), F.sum("a")).alias("ratio"),
        F.when(spread, correlation).alias("correlation"),
    )


def reconcile_records(api: DataFrame, bulk: DataFrame) -> DataFrame:
    """Patents of two sources side by side, and whether date and category agree.

    ``api`` has ``patent_id``, ``patent_date`` and ``cpc_subclass_ids``, ``bulk`` has
    ``patent_id``, ``date`` and ``category``, each with one row per patent.  Two missing
    dates agree; a missing and a known one don't."""
    ours = api.select(
        "patent_id", "patent_date", space_or_aviation("cpc_subclass_ids", None).alias("_category"), F.lit(True).alias("_api")
    )
    theirs = bulk.select("patent_id", "date", "category", F.lit(True).alias("_bulk"))
    both = F.col("_api") & F.col("_bulk")
    return ours.join(theirs, "patent_id", "full").select(
        "patent_id",
        F.when(both, "both").when(F.col("_api"), "api_only").otherwise("bulk_only").alias("status"),
        F.when(both, F.col("patent_date").eqNullSafe(F.col("date"))).alias("date_agrees"),
        F.when(both, F.col("category") == F.col("_category")).alias("category_agrees"),
    )
