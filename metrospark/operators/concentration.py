"""Concentration of activity across panel rows: Herfindahl index and top-k share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def concentration(
    panel: DataFrame, by: list[str] | None = None, k: int = 5, value: str = "value"
) -> DataFrame:
    """Per group (default: year) with total T > 0: ``hhi`` = sum((v / T)^2) on a
    0-1 scale and ``top5_share`` = sum of the k largest row values / T x 100.

    Rows are the units.  Both parts are plain aggregations: the sums are
    combined map-side, and the top-k branch is a ``row_number <= k`` filter
    that Spark plans as a partial ``WindowGroupLimit`` before the shuffle, so
    at most k rows per group and partition move."""
    keys = (by or []) + ["year"]
    v = F.col(value).cast("double")
    sums = panel.groupBy(*keys).agg(
        F.sum(v).alias("_t"), F.sum(v * v).alias("_sq")
    )
    w = Window.partitionBy(*keys).orderBy(F.col("_v").desc())
    top = (
        panel.select(*keys, v.alias("_v"))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .groupBy(*keys)
        .agg(F.sum("_v").alias("_top"))
    )
    return (
        sums.filter(F.col("_t") > 0)
        .join(top, keys, "left")
        .select(
            *keys,
            (F.col("_sq") / (F.col("_t") * F.col("_t"))).alias("hhi"),
            (F.col("_top") / F.col("_t") * 100.0).alias("top5_share"),
        )
    )
