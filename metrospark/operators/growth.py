"""Smoothed compound growth and shift-share decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even, safe_ratio


def growth_table(
    panel: DataFrame,
    start: int,
    end: int,
    min_total: float = 30.0,
    by: list[str] | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """Per (by..., region_id, region_name): start_value, end_value and
    ``cagr`` = ((end + 1) / (start + 1))^(1 / (end - start)) x 100 - 100,
    rounded half to even to one decimal.

    Groups need a row in the start or end year and an all-years total of at
    least ``min_total``.  One aggregation pass computes everything with
    conditional sums (no pivot)."""
    if end <= start:
        raise ValueError("growth needs end > start")
    keys = (by or []) + ["region_id", "region_name"]
    y, v = F.col("year"), F.col("value")
    g = panel.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(y == start, v)), F.lit(0.0)).alias("start_value"),
        F.coalesce(F.sum(F.when(y == end, v)), F.lit(0.0)).alias("end_value"),
        F.sum(v).alias("_total"),
        F.bool_or(y.isin(start, end)).alias("_has"),
    )
    raw = (
        F.pow(
            (F.col("end_value") + 1.0) / (F.col("start_value") + 1.0),
            F.lit(1.0 / (end - start)),
        )
        * 100.0
        - 100.0
    )
    out = (
        g.filter(F.col("_has") & (F.col("_total") >= F.lit(float(min_total))))
        .withColumn("cagr_raw", raw)
        .withColumn("cagr", round_half_even("cagr_raw", 1))
    )
    cols = keys + ["start_value", "end_value", "cagr"] + (["cagr_raw"] if keep_raw else [])
    return out.select(*cols)


def shift_share(
    panel: DataFrame, start: int, end: int, top_n: int = 12, group: str = "class_label"
) -> DataFrame:
    """Split each region's change between two years into national (ns),
    class-mix (im) and competitive (cs) parts, for the top_n regions by end
    value.

    Cells are (region_id, region_name, class) with a row in either year; s and
    e are their sums.  g = sum e / sum s - 1 over all cells; gi the same per
    class; r = e / s - 1, or 0 when s = 0.  ns = s g, im = s (gi - g),
    cs = s (r - gi).  A zero denominator makes g or gi NULL, and region sums
    skip NULL parts.  The class totals are a small aggregate joined back by
    broadcast (one row per class); the overall rate is a scalar subquery."""
    y, v = F.col("year"), F.col("value")
    cells = (
        panel.filter(y.isin(start, end))
        .groupBy("region_id", "region_name", group)
        .agg(
            F.coalesce(F.sum(F.when(y == start, v)), F.lit(0.0)).alias("s"),
            F.coalesce(F.sum(F.when(y == end, v)), F.lit(0.0)).alias("e"),
        )
    )
    cls = cells.groupBy(group).agg(
        (safe_ratio(F.sum("e"), F.sum("s")) - 1.0).alias("gi")
    )
    g = cells.agg(safe_ratio(F.sum("e"), F.sum("s")) - 1.0).scalar()
    parts = (
        cells.withColumn("g", g)
        .join(F.broadcast(cls), group, "left")
        .withColumn(
            "r", F.when(F.col("s") == 0, F.lit(0.0)).otherwise(F.col("e") / F.col("s") - 1.0)
        )
        .select(
            "region_id",
            "region_name",
            "s",
            "e",
            (F.col("s") * F.col("g")).alias("ns"),
            (F.col("s") * (F.col("gi") - F.col("g"))).alias("im"),
            (F.col("s") * (F.col("r") - F.col("gi"))).alias("cs"),
        )
    )
    regions = parts.groupBy("region_id", "region_name").agg(
        F.sum("s").alias("start_value"),
        F.sum("e").alias("end_value"),
        F.coalesce(F.sum("ns"), F.lit(0.0)).alias("ns"),
        F.coalesce(F.sum("im"), F.lit(0.0)).alias("im"),
        F.coalesce(F.sum("cs"), F.lit(0.0)).alias("cs"),
    )
    top = regions.orderBy(F.col("end_value").desc(), F.col("region_id").asc()).limit(top_n)
    return top.select(
        "region_id",
        "region_name",
        "start_value",
        "end_value",
        round_half_even("ns", 1).alias("ns"),
        round_half_even("im", 1).alias("im"),
        round_half_even("cs", 1).alias("cs"),
        round_half_even(F.col("end_value") - F.col("start_value"), 1).alias("actual_change"),
    )
