import random
from collections import Counter

import numpy as np
import pytest

from metrospark.llm import mixing
from metrospark.llm.mixing import FLATTEN, KEEP, attainable, mixture, rake, rake_table


def test_raking_meets_all_targets():
    rng = np.random.default_rng(1)
    cells = np.array([(a, b, c) for a in range(6) for b in range(3) for c in range(2)])
    tokens = rng.integers(100, 2000, len(cells)).astype(float)
    tokens[cells[:, 0] == 0] *= 9
    chance = rake(cells, tokens, 0.6, 0.7)
    assert ((chance > 0) & (chance <= 1)).all()
    for own in cells.T:
        have = np.bincount(own, tokens)
        target = attainable(have, have**0.7, 0.6 * tokens.sum())
        assert np.bincount(own, tokens * chance) == pytest.approx(target, rel=1e-3)


def test_table_of_cells_is_raked_alike(spark):
    rng = np.random.default_rng(3)
    cells = np.array([(a, b) for a in range(40) for b in range(3)])
    tokens = rng.integers(0, 2000, len(cells)) * np.where(cells[:, 0] == 0, 50, 1)
    rows = [(int(a), int(b), int(t)) for (a, b), t in zip(cells, tokens)]
    got = rake_table(spark.createDataFrame(rows, "a int, b int, tokens long"), 0.8, 0.7, rounds=2)
    chances = {(r.a, r.b): r.mix_chance for r in got.collect()}
    assert [chances[a, b] for a, b, _ in rows] == pytest.approx(rake(cells, tokens.astype(float), 0.8, 0.7, rounds=2))


def test_attainable_parts():
    assert attainable(np.array([10.0, 100.0]), np.array([1.0, 1.0]), 60).tolist() == [10, 50]
    assert attainable(np.array([10.0, 20.0]), np.array([1.0, 9.0]), 30).tolist() == [10, 20]


def test_sample_has_the_wanted_shares(spark):
    rng = random.Random(6)
    docs = []
    for i in range(6000):
        source = "big" if rng.random() < 0.5 else f"s{rng.randrange(8)}"
        docs.append((i, "word " * rng.randrange(20, 60), source, rng.choice(["en", "en", "de"]), "x"))
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, topic string")
    rows = mixture(frame).collect()
    assert len(rows) == len(docs)
    have, kept = Counter(), Counter()
    for r in rows:
        have[r.source] += r.n_tokens
        kept[r.source] += r.n_tokens * r.kept
    names = sorted(have)
    tokens = np.array([have[n] for n in names], float)
    target = attainable(tokens, tokens**FLATTEN, KEEP * tokens.sum())
    assert np.array([kept[n] for n in names]) == pytest.approx(target, rel=0.06)
    assert kept["big"] / have["big"] < 0.9 < 0.99 < kept["s1"] / have["s1"]
    assert mixture(frame).sort("doc_id").collect() == sorted(rows)


def test_small_sources_have_their_own_targets(spark, monkeypatch):
    rows = [(i, "word " * 9 + "word", "big" if i % 3 == 0 else f"s{i}", "en") for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = {r.doc_id: r.chance for r in mixture(frame).collect()}
    kept = {big: np.mean([c for i, c in got.items() if (i % 3 == 0) == big]) for big in (True, False)}
    assert kept[True] == pytest.approx(0.7, abs=0.01)
    assert kept[False] == pytest.approx(1, abs=0.01)
    monkeypatch.setattr(mixing, "DRIVER_CELLS", 0)
    assert {r.doc_id: r.chance for r in mixture(frame).collect()} == pytest.approx(got, abs=1e-6)


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, lang string"
    docs = [(1, None, None, None), (2, "", "a", "en"), (3, "a b\nc", "a", None), (3, "a b\nc", "a", None), (None, "x", "b", "en")]
    rows = mixture(spark.createDataFrame(docs, schema)).collect()
    assert sorted((r.n_tokens, r.topic) for r in rows) == [(0, "empty"), (0, "empty"), (1, "prose"), (3, "prose"), (3, "prose")]
    assert all(0 < r.chance <= 1 for r in rows)
    assert len({r.kept for r in rows if r.doc_id == 3}) == 1
    assert mixture(spark.createDataFrame([], schema)).collect() == []
    assert {r.chance for r in mixture(spark.createDataFrame(docs[:2], schema)).collect()} == {KEEP}


def test_tokens_of_scripts_without_spaces(spark):
    texts = {"": 0, "one two\nthree": 3, "Ünder für": 2, "東京タワー": 5, "日本 and ไทย": 8}
    frame = spark.createDataFrame([(t, n) for t, n in texts.items()], "text string, n long")
    got = {r.text: r.found for r in frame.withColumn("found", mixing.n_tokens(frame.text)).collect()}
    assert got == texts
