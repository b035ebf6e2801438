import math

import numpy as np
from pyspark.sql import functions as F

from metrospark.llm import vector_search
from metrospark.llm.vector_search import top_k


def brute(rows, asked, k):
    sound = {
        i: [math.floor(64 * x) for x in v]
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for q in asked:
        if q in sound:
            scores = [(-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q]
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 100)
    monkeypatch.setattr(vector_search, "QUERIES", 10)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (5, 40))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.3, 40)).astype("f4").tolist()) for i in range(500)]
    rows += [(i, rows[7][1]) for i in range(600, 640)]  # ties
    rows += [(700, None), (720, [None] * 40), (740, [float("nan")] * 40), (760, [float("inf")] * 40), (780, []), (800, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    asked = frame.where("vec_id % 20 = 0")
    got = top_k(frame, asked, 20)
    assert {tuple(r) for r in got.collect()} == brute(rows, [i for i, _ in rows if i % 20 == 0], 20)
    few = frame.where("vec_id < 6")
    assert {tuple(r) for r in top_k(few, few, 20).collect()} == brute(rows[:6], range(6), 20)
    assert top_k(frame.limit(0), asked.limit(0)).collect() == []
