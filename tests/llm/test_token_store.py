import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrospark.llm import token_store
from metrospark.llm.perfect_hash import PerfectHash
from metrospark.llm.tokens import Encoder, tokenizer_text
from metrospark.session import new_work_dir


@pytest.fixture(scope="module")
def plain():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: t.encode(text, add_special_tokens=False).ids


def texts(n):
    rng = random.Random(2)
    parts = ["word", "Ünü", "don't", " ", "  ", "\n", "\t", " ", " ", "x,y", "123", "<|endoftext|>", "日本", "\x1c", "\x85"]
    return ["".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 4, 30]))) for _ in range(n)]


def test_encoding_by_word_equals_encoding_whole(plain):
    encode = Encoder(tokenizer_text())
    assert encode.by_word
    cases = texts(4000)
    for text in cases:
        assert np.frombuffer(encode.encode(text), encode.type).tolist() == plain(text), repr(text)


def test_round_trip(spark, plain):
    docs = [(k * 3 - 50, t) for k, t in enumerate(texts(300))]
    docs += [(7, None), (10**15, ""), (10**15, ""), (None, "no key"), (5, "a " * 20000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("key", F.lit("x"))
    folder = new_work_dir(spark, "tokens")
    token_store.write_store(frame.repartition(5), folder, tokenizer_text())
    got = sorted(token_store.read_documents(spark, folder).collect(), key=lambda r: r.start)
    at = 0
    for row, (key, text) in zip(got, sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or "")), strict=True):
        ids = np.array([*plain(text or ""), 0], "<u4")
        assert tuple(row) == (key, at, len(ids), zlib.crc32(ids))
        at += len(ids)
    found = dict(token_store.look_up(spark, folder, spark.createDataFrame([(d,) for d in (-50, 8, 5, 10**16)], "doc_id long")).collect())
    assert found == {-50: [*plain(docs[0][1]), 0], 8: None, 5: [*plain("a " * 20000), 0], 10**16: None} or 8 in dict(docs)


def test_empty_table(spark):
    folder = new_work_dir(spark, "tokens")
    token_store.write_store(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_text())
    assert token_store.read_documents(spark, folder).collect() == []


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 50000))
    assert sorted(PerfectHash.build(keys).number(keys).tolist()) == list(range(len(keys)))


def test_look_up_reads_only_the_wanted_ids():
    keys, lengths = np.arange(1000) * 7, np.full(1000, 500)
    ids = [np.full(500, k, "<u2").tobytes() for k in range(1000)]

    class Source:
        def __init__(self, data):
            self.data, self.read = data, 0

        def read_at(self, size, offset):
            self.read += size
            return self.data[offset : offset + size]

    source = Source(b"".join(token_store.shard_bytes(keys, lengths, ids, 2)))
    shard = token_store.TokenShard(source)
    index = source.read
    row = int(shard.find(np.array([7 * 123]))[0])
    assert shard.ids(*shard.span(row)).tolist() == [123] * 500
    assert source.read - index == 1000 and index < len(source.data) / 20
