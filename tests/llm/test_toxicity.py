"""The insults and labels in these tests are made up."""

import random
import zlib

from metrospark.llm.toxicity import score_documents, training_rows


def table(n, rng):
    plain = ["river", "stone", "the", "quiet", "of", "walks", "über", "garden", "slowly", "to", "evening", "lamp"]
    bad = lambda: rng.choice(["blorgh", "snarfle"]) + rng.choice(["", "s", "ing", "er", "x", "ed", "le", "oo", "ib"])
    docs, labels = [], []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(rng.choice([9, 30, 200]))]
        toxic = i % 4 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), bad())
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = table(900, random.Random(4))
    odd = [(5000, None), (5001, ""), (5002, "?!"), (5003, "lamp " * 60000 + "unblorghed snarfle"), (5004, "a"), (5004, "a")]
    frame = spark.createDataFrame([(i, t, 0.5) for i, t in docs + odd], "doc_id long, text string, score double")
    # Labels of held-out rows are turned round: they must not matter.
    told = [(i, 1 - y if zlib.crc32(str(i).encode()) % 3 == 1 else y) for i, y in labels] + [(1, None), (None, 1)]
    rows = score_documents(frame, spark.createDataFrame(told, "doc_id long, toxic int")).collect()
    assert len(rows) == len(docs) + len(odd)
    got = {r.doc_id: r for r in rows}
    truth = dict(labels)
    out = [r for i, r in got.items() if r.held_out and i in truth]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert sum(r.predicted == truth[r.doc_id] for r in out) > 0.97 * len(out) > 200
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    assert got[5000].score == got[5001].score == got[5002].score < 0.7
    assert got[5003].predicted == 1


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "words"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in score_documents(docs, none).collect()] == [0, 0]
    assert score_documents(docs.limit(0), none).collect() == []


def test_long_documents_teach_and_are_judged_whole(spark):
    docs, labels = table(240, random.Random(9))
    filler = "the quiet river walks slowly to the evening garden of stone " * 400
    # Every toxic text has over 20,000 bytes, with its insults in the middle.
    long = [(i, f"{filler} {t} {filler}" if y else t) for (i, t), (_, y) in zip(docs, labels, strict=True)]
    got = score_documents(
        spark.createDataFrame(long, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    ).collect()
    truth = dict(labels)
    assert sum(r.predicted == truth[r.doc_id] for r in got) >= 0.97 * len(got)


def test_training_text_is_bounded(spark):
    docs = spark.createDataFrame([(i, "x" * 100) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    toxic = [r.toxic for r in training_rows(docs, labels, size=10, most=450).collect()]
    assert toxic.count(0) == toxic.count(1) == 5
