"""All credentials in these tests are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from metrospark.llm.automaton import Scanner, compile_all
from metrospark.llm.secret_scan import scan_secrets

ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def base(text):
    out = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for k, (kind, pattern, least) in enumerate((("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)), 1):
        out += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return sorted(out)


def test_matches_regular_expressions(spark):
    rng = random.Random(5)
    parts = ["password", "PassWD", "secret", "api_key", "apikey", "token", '"', "'", " ", "=", ":", "AKIA",
             "ABCDEFGH12", "0123456789abcdef", "ab", "é", "\n", "x.y/z+", "ſecret=abcdefghij", "Z"]
    docs = [(i, "".join(rng.choice(parts) for _ in range(rng.choice([0, 3, 12, 60])))) for i in range(800)]
    docs += [(9000, None), (9001, "f" * 70000), (9002, "é" * 50000 + "token:token=abcdefgh1")]
    docs += [(9003, "a\0b token=0123456789")] * 2
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("spans", F.lit(1))
    got = sorted(scan_secrets(frame).collect())
    for row, (i, text) in zip(got, sorted(docs, key=lambda d: d[0]), strict=True):
        want = base(text or "")
        assert row.doc_id == i
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == j for _, k, _ in want) for j in range(3)]
        joined = ",".join(s for _, _, s in want)
        assert row.spans == joined
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    assert sum(r.n_assign > 0 for r in got) > 50


def test_other_kinds_add_spans(spark):
    text = "-----BEGIN RSA PRIVATE KEY----- ghp_" + "aB3" * 12
    row = scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.spans == "private_key:0:31,code_host:32:72"
    assert (row.n_assign, row.n_access, row.n_hex) == (0, 0, 0)


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_automaton_finds_every_start():
    patterns = ["a(?:b|cd)+e?", "[b-d]{3,}", "x\\x20*y"]
    scanner = Scanner(compile_all(patterns))
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice("abcdexy ") for _ in range(rng.randrange(30))).encode()
        want = {}
        for k, p in enumerate(patterns):
            for i in range(len(text)):
                if re.compile(p.encode()).match(text, i):
                    want[i] = want.get(i, 0) | 1 << k
        assert dict(scanner.starts(text)) == want
