"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.warehouse import write_and_reload


def hot_keys(keys: DataFrame, key: str, hot_share: float = 0.001) -> DataFrame:
    """Keys holding more than ``hot_share`` of the rows of ``keys``.

    The counts are a map-side-combined aggregate and the total is a scalar
    subquery over them.  Because the threshold is relative to the total, at
    most 1 / hot_share keys qualify: that bound is what makes the result safe
    to broadcast.  NULL keys are not listed (they are handled separately)."""
    counts = keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") > total * F.lit(hot_share)).select(key)


def skew_split_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float = 0.001,
    salts: int = 32,
) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot keys salted.

    Hot keys are found among the rows of ``fact``, since a key can be rare in
    the table behind them; there are at most 1 / hot_share of them, so their
    list is broadcast.  Fact rows of a hot key, and rows with a
    NULL key, get a salt in [0, salts) derived from the row's content
    (deterministic, so a retried task reproduces it); the dimension rows of a
    hot key are repeated once per salt.  The join then runs on (key, salt) as
    one shuffle join in which a key holding a third of the table is spread over
    ``salts`` tasks instead of one.  Results equal the plain join: each fact
    row meets exactly one copy of its dimension rows.

    ``fact`` is written once and read back, since both the search for hot keys and
    the join need it."""
    if how not in ("inner", "left"):
        raise ValueError("skew_split_join supports inner and left joins")
    fact = write_and_reload(fact, f"{new_work_dir(fact.sparkSession, 'joins')}/rows")
    hot = F.broadcast(hot_keys(fact.select(key), key, hot_share).withColumn("_hot", F.lit(True)))
    k = F.col(key)
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot") | k.isNull(), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)),
    ).drop("_hot")
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
                    F.array(F.lit(0))
                )
            ),
        )
        .drop("_hot")
    )
    cols = fact.columns + [c for c in dim.columns if c != key]
    return salted_fact.join(salted_dim, [key, "_salt"], how).select(*cols)
