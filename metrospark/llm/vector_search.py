"""Exact top-k search by inner product, with branch and bound over dimensions.

Vectors are stored by dimension.  A query first multiplies a few dimensions of all
vectors of a block.  What the remaining dimensions can add or take away is at most
the product of the remaining lengths (Cauchy-Schwarz).  Vectors that can't reach the
k best any more are left out before the next dimensions are read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates, and in a block of queries.
CANDIDATES, QUERIES = 16_384, 1024
#: Dimensions read before candidates are left out for the first time, then each time.
STEP = 16


class Block:
    """Candidates in vertical layout, with what each step leaves over."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # ties go to the smaller id
        self.ids = ids[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.cuts = list(range(0, len(self.columns), STEP)) + [len(self.columns)]
        self.rest = [np.sqrt((self.columns[c:] ** 2).sum(axis=0)) for c in self.cuts[1:]]

    def search(self, own: int, query: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best; ``first``: scores after the first step."""
        live = np.flatnonzero(self.ids != own)
        score = first[live]
        for start, stop, rest in zip(self.cuts[1:-1], self.cuts[2:], self.rest, strict=False):
            if len(live) > k:
                reach = rest[live] * math.sqrt(float(query[start:] @ query[start:])) * (1 + 1e-9)
                least = np.partition(score - reach, len(live) - k)[len(live) - k]
                keep = score + reach >= least
                live, score = live[keep], score[keep]
            score = score + query[start:stop] @ self.columns[start:stop, live]
        best = np.lexsort((self.ids[live], -score))[:k]
        return self.ids[live[best]], score[best]


def scaled(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``, the vector with each component as floor(scale * component).

    Vectors that are missing or hold a missing or non-finite component are left out.
    """
    parts = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall(
        F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col(key).cast("long").alias("id"), parts.alias("v")
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = 64,
) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors.

    Components count as floor(``scale`` * component); scores are exact up to 2**53.
    A shorter vector counts as filled up with zeros.  Returns ``query_id``, ``rank``
    from 1, the candidate's key and ``score``; ties go to the smaller key.  A vector
    is no candidate for a query of the same key.  Repeated rows count once.

    Each block of candidates meets each block of queries in a task of its own, which
    returns at most k rows for each query.
    """
    all_rows = scaled(vectors, key, vector, scale).dropDuplicates(["id"])
    asked = scaled(queries, key, vector, scale).dropDuplicates(["id"])
    n_rows, n_asked, width = (
        all_rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("w"))
        .crossJoin(asked.agg(F.count("*").alias("q")))
        .select("n", "q", F.coalesce("w", F.lit(0)))
        .first()
    )
    parts, ways = -(-n_rows // CANDIDATES) or 1, -(-n_asked // QUERIES) or 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = all_rows.select(spread(parts).alias("part"), every(ways).alias("way"), "id", "v")
    right = asked.select(every(parts).alias("part"), spread(ways).alias("way"), "id", "v")

    def table(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        out = np.zeros((rows.num_rows, max(1, width)))
        column = rows.column("v").combine_chunks()
        values, ends = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(ends)), ends)
        place = np.arange(len(values)) - np.repeat(np.cumsum(ends) - ends, ends)
        inside = place < out.shape[1]
        out[row[inside], place[inside]] = values[inside]
        return rows.column("id").to_numpy(), out

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if candidates.num_rows and wanted.num_rows:
            block = Block(*table(candidates))
            ids, rows = table(wanted)
            for at in range(0, len(ids), 128):
                first = rows[at : at + 128, :STEP] @ block.columns[:STEP]
                for own, query, score in zip(ids[at : at + 128], rows[at : at + 128], first, strict=True):
                    near, scores = block.search(own, query, score, k)
                    found.append((np.full(len(near), own), near, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", key, "score"), columns, strict=True)))

    found = (
        left.groupBy("part", "way")
        .cogroup(right.groupBy("part", "way"))
        .applyInArrow(search, f"query_id long, `{key}` long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), key, "score")
    )
