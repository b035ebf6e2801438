import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from metrospark.llm.exact_duplicates import exact_duplicates


def expected(docs):
    normal = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = {}
    for i, text in docs:
        groups.setdefault(normal(text), []).append(i)
    out = []
    for i, text in docs:
        own = groups[normal(text)]
        keep = min((x for x in own if x is not None), default=None)
        out.append((i, keep, len(own), i == keep, hashlib.sha256(normal(text).encode()).hexdigest()))
    return sorted(out, key=repr)


#: The last two hashes collide for different texts.
@pytest.mark.parametrize("digest", [F.md5, F.length, lambda text: F.lit(1)])
def test_groups_match_a_plain_comparison(spark, digest):
    rng = random.Random(5)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a\r\nb ", " a b", "a b", "b a", "é", "É", "x" * 100_000]
    docs = [(i, rng.choice(texts)) for i in rng.sample(range(1000), 200)] + [(7000, "only one"), (None, "a b"), (None, "no id")]
    docs += [(3000, "twice"), (3000, "twice")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    got = exact_duplicates(frame, digest).collect()
    assert sorted(map(tuple, got), key=repr) == expected(docs)


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
