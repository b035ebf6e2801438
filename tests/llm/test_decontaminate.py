import hashlib
import random
import re

from pyspark.sql import functions as F

from metrospark.llm import decontaminate
from metrospark.llm.decontaminate import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, benchmark, window=13):
    have, hit, found = words(text), set(), set()
    for item, body in benchmark:
        own = words(body)
        size = min(window, len(own))
        for cut in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
            for i in range(len(have) - size + 1):
                if tuple(have[i : i + size]) == cut:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    ids = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(have), len(hit), len(found), ids, bool(hit) and 20 * len(hit) >= len(have)


def check(spark, docs, benchmark):
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_words", F.lit("x"))
    b = spark.createDataFrame(benchmark, "item_id long, text string")
    got = {tuple(r[:6]) for r in find_passages(d, b).collect()}
    assert got == {(i, *expected(t, benchmark)) for i, t in docs}
    return find_passages(d, b)


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["the", "of", "Ünder", "x1", "stone", "river", "y"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    benchmark = [(i, text(rng.choice([3, 13, 20, 40]))) for i in range(12)]
    benchmark += [(90, None), (91, "..."), (92, "river"), (92, "river"), (93, "Stone, y; x1")]
    docs = [(i, text(rng.choice([0, 1, 12, 13, 300]))) for i in range(60)]
    docs += [(100 + i, text(9) + " zz " + b[1] + "\n" + text(400)) for i, b in enumerate(benchmark[:12])]
    docs += [(200, None), (201, ""), (202, "!?"), (203, benchmark[2][1]), (203, benchmark[2][1])]
    check(spark, docs, benchmark)
    check(spark, docs, [x for x in benchmark if len(words(x[1])) >= 13])
    # Many small blocks, each searched in turn, find the same.
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 100)
    check(spark, docs, benchmark)


def test_empty_tables(spark):
    check(spark, [(1, "some words")], [])
    check(spark, [], [(1, "some words")])


def test_spans_cover_the_passage(spark):
    passage = " ".join(f"É{i}w" for i in range(15))
    out = check(spark, [(1, f"Öl vor. {passage}! nach")], [(5, passage)]).first()
    assert [tuple(s) for s in out.spans] == [(8, 8 + len(passage))]
