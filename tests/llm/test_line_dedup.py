import random

from pyspark.sql import functions as F

from metrospark.llm.line_dedup import drop_repeated_lines


def run(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("line", F.lit("x"))
    rows = drop_repeated_lines(frame).collect()
    assert len(rows) == len(docs)
    return {r.doc_id: r.text for r in rows}


def test_repeated_passages_go_but_for_the_first(spark):
    rng = random.Random(8)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = [line(n) for n in (12, 9, 4, 15, 14)]  # 54 words
    long = line(60)
    docs, clean = [], {}
    for i in range(40):
        own = [line(rng.choice([3, 8, 30])) for _ in range(6)]
        clean[i] = "\n".join(own)
        put = passage if i % 4 == 1 else [long] if i % 4 == 2 else []
        docs.append((i, "\n".join(own[:3] + put + own[3:])))
    got = run(spark, docs)
    given = dict(docs)
    for i, text in got.items():
        assert text == (given[i] if i in (1, 2) else clean[i])


def test_an_earlier_part_does_not_hide_the_whole_passage(spark):
    rng = random.Random(4)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(11))
    docs, left = [], {}
    for i in range(0, 100, 5):
        passage = [line() for _ in range(7)]
        for k, put in enumerate((passage[2:5], passage[1:6], passage, passage, passage)):
            own = [line(), line()]
            docs.append((i + k, "\n".join([own[0], *put, own[1]])))
            if k != 1:  # its three lines from before are too short to be always found
                kept = {0: put, 2: [passage[0], passage[6]]}.get(k, [])
                left[i + k] = "\n".join([own[0], *kept, own[1]])
    got = run(spark, docs)
    assert {i: got[i] for i in left} == left


def test_every_long_shared_run_is_found(spark):
    rng = random.Random(2)
    pool = [" ".join(f"p{k}x{j}" for j in range(rng.randrange(1, 20))) for k in range(300)]
    docs, at = [], 0
    for i in range(30):
        start, size = rng.randrange(250), rng.randrange(3, 25)
        docs.append((i, "\n".join(pool[start : start + size])))
    got = run(spark, docs)
    seen = [d.split("\n") for _, d in docs]
    for i, lines in enumerate(seen):
        kept = got[i].split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                cut = lines[a:b]
                if sum(len(x.split()) for x in cut) >= 50 and any(
                    cut == o[k : k + len(cut)] for o in seen[:i] for k in range(len(o))
                ):
                    assert not set(cut) & set(kept)
    everything = {x for t in got.values() for x in t.split("\n")}
    assert everything >= {x for lines in seen for x in lines}


def test_odd_rows(spark):
    same = " ".join(map(str, range(70)))
    docs = [(1, None), (2, ""), (3, "\n\n"), (4, same), (4, same), (5, f"{same}\n{same}\nend"), (None, same), (7, "short")]
    got = run(spark, docs)
    assert got == {1: None, 2: "", 3: "\n\n", 4: "", 5: "end", None: same, 7: "short"}
    assert run(spark, []) == {}


def test_blank_lines_are_no_words(spark):
    blank = "start\n" + "\n \n" * 60 + "end"
    passage = "\n\n".join(" ".join(f"w{k}x{j}" for j in range(15)) for k in range(5))
    docs = [(1, blank), (2, blank), (3, f"one\n\n{passage}\n\ntwo"), (4, f"three\n{passage}\nfour")]
    got = run(spark, docs)
    assert got == dict(docs) | {4: "three\nfour"}
