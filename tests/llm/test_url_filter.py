import random
import re

from pyspark.sql import functions as F

from metrospark.llm.url_filter import RULES, Rule, judge_urls


def expected(url, rules=RULES):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_decide_first(spark):
    urls = ["http://A.Example.COM/en/x?y", "http://www.example.com/en/", "https://x.net/es/1#a", "http://com", "http://xcom/",
            "http://q.net/de/", None, "", "no scheme", "http://É.com/é://b", "ftp://a.com:80/", "x://net/fr/\ny", "http://a.com/EN/"]
    rows = [(i, u) for i, u in enumerate(urls)] + [(0, urls[0])]
    frame = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit(1))
    got = judge_urls(frame).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = expected(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert judge_urls(frame.limit(0)).collect() == []


def test_spelling_decides_the_rest(spark):
    rng = random.Random(1)
    word = lambda parts: "".join(rng.choice(parts) for _ in range(4))
    good, bad = ["ri", "ver", "sto", "ne"], ["xx", "77", "wi", "zz"]
    rules = (Rule("good.org", "/", "allow"), Rule("bad.org", "/", "block"))
    rows = []
    for i in range(1200):
        parts = good if i % 2 else bad
        host = f"{word(parts)}.{'good' if i % 2 else 'bad'}.org" if i % 3 else f"{word(parts)}.info"
        rows.append((i, f"http://{host}/{word(parts)}"))
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    right = sum((r.verdict == "allow") == bool(r.page_id % 2) for r in got)
    assert len(got) == 400 and right > 360


def test_limit_is_alike_at_every_size(spark):
    # Rules block a third of the .org hosts; unruled hosts are spelled like both kinds.
    rng = random.Random(5)
    rules = (Rule("good.org", "/", "allow"), Rule("bad.org", "/", "block"))
    part = lambda own: "".join(rng.choice(own if rng.random() < 0.8 else "abcdxyz7") for _ in range(8))
    kinds = [("abcd", "good.org"), ("abcd", "good.org"), ("xyz7", "bad.org")]
    rows = []
    for i in range(6000):
        own, host = kinds[i % 3]
        rows.append((i, f"http://{part(own)}.{host if i % 2 else 'info'}/{part(own)}", own))
    table = spark.createDataFrame(rows, "page_id long, url string, own string")
    for size in (300, 6000):
        found = judge_urls(table.where(F.col("page_id") < size), rules).where("rule is null").collect()
        blocked = sum(r.verdict == "block" for r in found) / len(found)
        assert 0.23 < blocked < 0.43
