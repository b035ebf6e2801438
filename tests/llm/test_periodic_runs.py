import random

import numpy as np

from metrospark.llm.number_transform import correlations
from metrospark.llm.periodic_runs import find_runs, runs


def plain_runs(words):
    """All runs, by comparing words at every distance."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            whole = words[at : end + q]
            if len(whole) >= max(6, 4 * q) and all(whole[k:] != whole[:-k] for k in range(1, q)):
                out.append((at, len(whole), q))
            at = end + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def repetitive(rng, n, vocabulary):
    words = []
    while len(words) < n:
        phrase = [rng.choice(vocabulary) for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13, 40]))]
        words += (phrase * rng.randrange(1, 9))[: rng.randrange(1, 200)]
    return words


def test_correlations_are_exact():
    rng = np.random.default_rng(3)
    for size in (1, 2, 8, 64):
        blocks, windows = rng.integers(0, 256, (5, size)), rng.integers(0, 256, (5, 2 * size))
        sums = [[int(b @ w[s : s + size]) for s in range(size)] for b, w in zip(blocks, windows, strict=True)]
        assert correlations(blocks, windows).tolist() == sums


def test_runs_match_a_plain_search():
    rng = random.Random(1)
    for _ in range(600):
        words = repetitive(rng, rng.choice([1, 5, 30, 300]), range(rng.choice([1, 2, 3, 50])))
        assert runs(np.array(words)) == plain_runs(words)


def test_long_periods():
    rng = random.Random(2)
    phrase = [rng.randrange(10**6) for _ in range(30_011)]
    own = [rng.randrange(10**6) for _ in range(5_000)]
    assert runs(np.array(own + phrase * 4 + own)) == [(5_000, 4 * 30_011, 30_011)]
    assert runs(np.array(own + (phrase * 4)[:-1] + own)) == []


def test_documents(spark):
    rng = random.Random(6)
    vocabulary = ["la", "na", "é", " ", "x" * 50, "\U0001f600"]
    texts = [rng.choice([" ", "\n", "\t \r\n"]).join(repetitive(rng, rng.choice([3, 60]), vocabulary)) for _ in range(60)]
    # The same words at the edge of two documents don't make a run.
    texts += [None, "", " \n", "la la la", "la la la", "  la la\x0bla\nla la la la ", "word " * 50_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' runs", "1 collapsed")
    got = {r.doc_id: r for r in frame.transform(find_runs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in got[i].runs] == expected
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert got[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    assert find_runs(frame.limit(0)).collect() == []
