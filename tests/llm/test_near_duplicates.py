import random

import numpy as np
from pyspark.sql import functions as F

from metrospark.llm import near_duplicates as nd
from metrospark.llm.components import components


def pairs_of(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x85", "y").split()
    return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()


def brute(docs):
    sets = [(i, pairs_of(t)) for i, t in docs]
    root = {i: i for i, _ in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def test_matches_brute_force(spark):
    rng = random.Random(12)
    docs = []
    for g in range(25):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 20, 90, 400]))]
        for _ in range(rng.choice([1, 2, 5, 60])):
            own = list(base)
            for _ in range(int(rng.random() * 0.16 * len(own))):
                own[rng.randrange(len(own))] = f"x{rng.randrange(9000)}"
            docs.append((rng.randrange(10**6), " ".join(own)))
    docs = list(dict(docs).items())
    docs += [(-k, docs[k][1].upper()) for k in range(1, 20)]
    docs += [(2 * 10**6, None), (2 * 10**6 + 1, ""), (2 * 10**6 + 2, " \n"), (2 * 10**6 + 3, "One"), (2 * 10**6 + 4, "one\t")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("node", F.lit(1))
    rows = nd.near_duplicates(frame).collect()
    assert len(rows) == len(docs)
    want = brute(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_buckets_of_barely_linked_sets(spark, monkeypatch):
    """Copies at about the limit, so that many have one link or none; several blocks."""
    monkeypatch.setattr(nd, "BLOCK", 2000)
    rng = random.Random(3)
    base = [f"w{k}" for k in range(120)]
    docs = []
    for k in range(300):
        own = list(base)
        for at in rng.sample(range(120), rng.choice([4, 6, 7, 8])):
            own[at] = f"x{rng.randrange(10**6)}"
        docs.append((k, " ".join(own)))
    want = brute(docs)
    assert len({c for _, c in want.values()}) > 3
    rows = nd.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want


def test_repeated_rows_and_empty_table(spark):
    docs = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (9, "a b c d")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = sorted(tuple(r)[1:] for r in nd.near_duplicates(frame).collect() if r.doc_id)
    assert got == [(3, 4, False), (3, 4, True), (3, 4, True)]
    assert nd.near_duplicates(frame.limit(0)).collect() == []


def test_sketches_tell_similar_sets():
    rng = np.random.default_rng(5)
    limit = nd.most_differing_bits(0.8)
    for _ in range(200):
        own = rng.integers(0, 2**63, 1000).astype(np.uint64)
        near, far = own.copy(), own.copy()
        near[:111], far[:500] = rng.integers(0, 2**63, 111), rng.integers(0, 2**63, 500)
        bits = [nd.odd_sketch(nd.samples(np.unique(x))).view(np.uint64) for x in (own, near, far)]
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= limit < np.bitwise_count(bits[0] ^ bits[2]).sum()


def test_components_of_a_long_chain(spark):
    rows = [(k * 7 % 101, (k + 1) * 7 % 101) for k in range(99)] + [(500, 501), (502, 502)]
    got = dict(components(spark.createDataFrame(rows, "a long, b long")).collect())
    assert got == {**{k * 7 % 101: min(j * 7 % 101 for j in range(100)) for k in range(100)}, 500: 500, 501: 500}
