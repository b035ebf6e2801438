"""Which technologies lie close to the chosen scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scope_candidates(cpc: DataFrame, patents: DataFrame, scope: str = "B64") -> DataFrame:
    """Every class outside ``scope`` with its patents, how many of them are in scope
    (``shared``) and how many it would add.

    ``lift`` compares the shared percentage with that of all ``patents`` (ids, once each),
    so above 1 means tied to the scope.  A patent's classes are gathered first; later
    steps then count patents, however often a classification is repeated."""
    inside = F.col("subsection_id") == scope
    per_patent = (
        cpc.join(patents, "patent_id", "left_semi")
        .groupBy("patent_id")
        .agg(F.max(inside).alias("inside"), F.collect_set(F.when(~inside, F.col("group_id"))).alias("classes"))
    )
    usual = per_patent.agg(F.avg(F.col("inside").cast("int")) * 100).scalar()
    share = F.col("shared") / F.col("patents") * 100
    return (
        per_patent.select("inside", F.explode("classes").alias("class_code"))
        .groupBy("class_code")
        .agg(
            F.count("*").alias("patents"),
            F.count_if("inside").alias("shared"),
            F.count_if(~F.col("inside")).alias("added"),
        )
        .withColumns({"share": share, "lift": F.try_divide(share, usual)})
    )
