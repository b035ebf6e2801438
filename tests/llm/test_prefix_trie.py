import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrospark.llm import count_min
from metrospark.llm.list_digests import list_digests
from metrospark.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """The nodes of a trie, from a list of turns for each conversation."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        saved = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        leaves = 0 if children[node] else 1
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return {
        (min(own), len(node)): (
            min(members[node[:-1]]) if node else None,
            len(own),
            len(children[node]),
            sum(len(conversations[c]) == len(node) for c in own),
            *below(node),
        )
        for node, own in list(members.items())
    }


#: Turns made up for the tests.
def made_up(rng, n, depth):
    said = ["hello there", "", "what  is\nit", "é è", "yes", "a: b"]
    return {
        c: [(rng.choice(["user", "", "assistant"]), rng.choice(said)) for _ in range(rng.randrange(depth))]
        for c in rng.sample(range(10 * n), n)
    }


@pytest.mark.parametrize("n, depth, cells", [(300, 5, 1 << 16), (60, 12, 8), (1, 4, 1 << 16)])
def test_trie_matches_a_plain_one(spark, monkeypatch, n, depth, cells):
    # With eight cells hardly any beginning can be proven to be alone.
    monkeypatch.setattr(count_min, "LEAST_CELLS", cells)
    monkeypatch.setattr(count_min, "MOST_CELLS", cells)
    given = made_up(random.Random(n), n, depth)
    rows = [(c, 10 * k if k else None, r or None, t or None) for c, turns in given.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], TURNS).withColumn("depth", F.lit("x"))
    nodes, ends = prefix_trie(turns, spark.createDataFrame([(c,) for c in given], "conv_id long"))
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in nodes.collect()}
    assert got == plain_trie(given)
    assert nodes.count() == len(got)
    first = defaultdict(list)
    for c, turns in given.items():
        for d in range(len(turns) + 1):
            first[tuple(turns[:d])].append(c)
    expected = {(c, min(first[tuple(turns)]), len(turns)) for c, turns in given.items()}
    assert {tuple(r) for r in ends.collect()} == expected


def test_repeated_rows_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b")] * 2 + [(2, 0, "user", "a b")], TURNS)
    nodes = {(r.conv_id, r.depth): r for r in prefix_trie(turns)[0].collect()}
    assert set(nodes) == {(1, 0), (1, 1), (1, 2)}
    assert nodes[1, 0].saved_words == nodes[1, 1].saved_words == 2
    assert [x.count() for x in prefix_trie(turns.limit(0))] == [0, 0]


def test_sketch_never_misses_a_repeated_key(spark):
    rng = np.random.default_rng(1)
    keys = rng.integers(-(2**63), 2**63 - 1, (20_000, 2))
    keys[4000:5000] = keys[:1000]
    bits = count_min.fit(spark.createDataFrame(keys.tolist(), "key0 long, key1 long").repartition(5))
    maybe = count_min.may_repeat(bits, list(keys.T))
    assert maybe[:1000].all() and maybe[4000:5000].all() and maybe[5000:].mean() < 0.05


def test_list_digests(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, 3]), "k", v) for v in rng.sample(range(10**6), 3000)] + [(9, "k", 5), (None, None, 7)]
    frame = spark.createDataFrame(rows, "a long, b string, v long")
    got = {(r.a, r.b): r.sha256 for r in list_digests(frame, ["a", "b"], "v").collect()}
    for key in {r[:2] for r in rows}:
        joined = ",".join(str(v) for v in sorted(r[2] for r in rows if r[:2] == key))
        assert got.pop(key) == hashlib.sha256(joined.encode()).hexdigest()
    assert not got and list_digests(frame.limit(0), ["a", "b"], "v").count() == 0
