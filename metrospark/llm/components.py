"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all linked nodes.

    ``links`` has the integer columns ``a`` and ``b``.  In each round a node takes the
    smallest component among its neighbours, then that component's own.  So the
    distance that a component travels about doubles each time.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = stored(both, "links")
    if edges.isEmpty():
        return edges.toDF("node", "component")
    found = stored(edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("component")).withColumnRenamed("a", "node"), "components")
    while True:
        near = (
            edges.join(found.toDF("b", "near"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("near").alias("near"))
        )
        lower = found.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        onward = found.select(F.col("node").alias("next"), F.col("component").alias("last"))
        after = stored(
            lower.join(onward, "next").select("node", F.least("next", "last").alias("component"), (F.least("next", "last") < F.col("component")).alias("moved")),
            "components",
        )
        found = after.select("node", "component")
        if after.where("moved").isEmpty():
            return found
