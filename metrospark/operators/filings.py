"""National counts by the year in which patents were filed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filing_year_trend(records: DataFrame, y0: int, y1: int) -> DataFrame:
    """Patents granted so far per filing year and category, and how many to expect.

    ``records`` holds ``year`` (of the grant), ``filed`` (year) and ``category``.  Recent
    filings still wait for grants.  Older ones show by how much counts grow from a lag of
    k - 1 years to one of k; a filing year is multiplied by the growth of every lag that
    it hasn't reached by ``y1``.  ``expected`` is NULL if one of these can't be known.

    After the first grouping there is one row for each filing year, lag and category."""
    lag = F.col("year") - F.col("filed")
    counts = (
        records.filter((F.col("filed") >= y0) & (lag >= 0))
        .groupBy("category", "filed", lag.alias("lag"))
        .agg(F.count("*").alias("n"))
    )
    # A count takes part in the growth of each lag k from its own up to that of y1.
    first, last = F.greatest("lag", F.lit(1)), F.lit(y1) - F.col("filed")
    parts = counts.filter(first <= last).select("category", "lag", "n", F.explode(F.sequence(first, last)).alias("k"))
    before = F.sum(F.when(F.col("lag") < F.col("k"), F.col("n")))
    growth = (
        parts.groupBy("category", "k")
        .agg((F.sum("n") / before).alias("growth"))
        .groupBy("category")
        .agg(F.map_from_entries(F.collect_list(F.struct("k", "growth"))).alias("growth"))
    )
    longest = counts.groupBy("category").agg(F.max("lag").alias("longest"))
    waiting = F.lit(y1 + 1) - F.col("filing_year")
    lags = F.when(waiting <= F.col("longest"), F.sequence(waiting, "longest")).otherwise(F.array().cast("array<int>"))
    expected = F.aggregate(
        lags, F.col("granted").cast("double"), lambda total, k: total * F.try_element_at("growth", k)
    )
    return (
        counts.groupBy(F.col("filed").alias("filing_year"), "category")
        .agg(F.sum("n").alias("granted"))
        .join(longest, "category")
        .join(growth, "category", "left")
        .select("filing_year", "category", "granted", expected.alias("expected"))
    )
