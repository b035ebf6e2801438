"""Score documents for toxicity from the character n-grams of their words.

Each word is a bag of hashed n-grams, and each n-gram has a trained vector.  A
passage is the average of its words' vectors, which a linear softmax turns into a
probability.  Vectors and softmax are trained together on labelled documents.
Words nobody has seen, such as misspellings, share n-grams with known ones.

A few words can make a long document toxic, so a document is cut into passages of
``PASSAGE`` words and counts as its most toxic passage, in training too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import letter_words, utf8

#: Most labelled documents of each class for training, and the bytes of text after which
#: no further one is added.
SAMPLE_DOCS, SAMPLE_BYTES = 1500, 16_000_000
PASSAGE = 8
#: Words in training documents that an n-gram must occur in.
LEAST_SEEN = 3
#: Log-odds of a passage of which no n-gram is known.
UNKNOWN = -3.0
ROUNDS, STEPS, DECAY = 8, 20, 1e-7
BUCKETS = 1 << 17
DIMENSIONS = 8
THRESHOLD = 0.7
_SIZES = (3, 4, 5, 6)
#: Words that a task remembers before it starts afresh, and texts scored at a time.
_REMEMBERED, _TEXTS = 500_000, 256


def ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all words, and the word each belongs to.

    A word is framed by ``<`` and ``>``; the framed word itself counts as well.
    """
    framed = [b"<" + w + b">" for w in words]
    size = np.array([len(w) for w in framed])
    text = np.frombuffer(b"".join(framed), np.uint8).astype(np.uint64)
    start = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(words), dtype=np.int32), size)
    room = (start + size)[owner] - np.arange(len(text))
    code = np.zeros(len(text), np.uint64)
    buckets, owners = [], []
    for n in range(1, max(_SIZES) + 1):
        fits = room >= n
        shifted = np.zeros_like(text)
        shifted[: max(0, len(text) - n + 1)] = text[n - 1 :]
        code = (code + shifted + np.uint64(1)) * np.uint64(0x100000001B3)
        if n in _SIZES:
            mixed = (code ^ (code >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed[fits] >> np.uint64(64 - 17)).astype(np.int32))
            owners.append(owner[fits])
    return np.concatenate(buckets), np.concatenate(owners)


class Model(NamedTuple):
    """``weight``: for each n-gram bucket, its vector times the softmax weights."""

    weight: np.ndarray
    bias: float

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.empty(0)
        bucket, owner = ngrams(words)
        count = np.maximum(np.bincount(owner, minlength=len(words)), 1)
        return np.bincount(owner, self.weight[bucket], len(words)) / count


def passages(n: int) -> np.ndarray:
    """Starts of the passages of a text of n words: equal parts of PASSAGE words or
    somewhat more."""
    parts = max(1, n // PASSAGE)
    return np.arange(parts) * n // parts


def means(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Average word score of each passage.  A word said twice in a row counts once,
    but takes up room each time."""
    own = scores.copy()
    own[1:][scores[1:] == scores[:-1]] = 0
    return np.add.reduceat(own, starts) / np.diff(np.append(starts, len(scores)))


def train(texts: list[bytes], labels: np.ndarray, seed: int = 7) -> Model:
    """Fit n-gram vectors and softmax weights together, with Adam.

    Only the labels of whole documents are known.  So each round picks the passage
    of each document that looks most toxic, at first by how often its n-grams occur
    in toxic documents, and trains on all passages picked so far.  With one class
    only there is nothing to learn: every text scores 1, or 0 without toxic ones.
    """
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(BUCKETS), 20.0 if labels.any() else -20.0)
    vocabulary: dict[bytes, int] = {}
    rows = [[vocabulary.setdefault(w, len(vocabulary)) for w in letter_words(t) or [b""]] for t in texts]
    words = np.concatenate([np.array(r, np.int32) for r in rows])
    sizes = np.array([len(r) for r in rows])
    cuts = [passages(n) for n in sizes.tolist()]
    starts = np.concatenate([c + s for c, s in zip(cuts, np.cumsum(sizes) - sizes, strict=True)])
    ends = np.append(starts[1:], len(words))
    document = np.repeat(np.arange(len(rows)), [len(c) for c in cuts])

    bucket, owner = ngrams(list(vocabulary))
    per_word = np.maximum(np.bincount(owner, minlength=len(vocabulary)), 1)
    seen = [np.bincount([w for r, y in zip(rows, labels, strict=True) if y == k for w in set(r)], minlength=len(vocabulary)) for k in (0, 1)]
    seen = [np.bincount(bucket, s[owner], BUCKETS) for s in seen]
    common = (seen[0] + seen[1] >= LEAST_SEEN).astype(float)
    odds = [np.log((s + 1) / s.sum()) for s in seen]
    weight = (odds[1] - odds[0]) * common

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = random.normal(0, 1, DIMENSIONS)
    adam = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax)]
    order = np.argsort(owner, kind="stable").astype(np.int32)
    own_start = np.searchsorted(owner[order], np.arange(len(vocabulary) + 1))
    picked = np.empty(0, np.int64)
    step = 0
    for _ in range(ROUNDS):
        score = np.bincount(owner, weight[bucket], len(vocabulary)) / per_word
        mean = means(score[words], starts)
        by_score = np.lexsort((-mean, document))
        top = by_score[np.unique(document[by_score], return_index=True)[1]]
        # What a toxic document was picked for before may have been a mistake.
        picked = np.union1d(picked[labels[document[picked]] == 0], top)
        y = labels[document[picked]]
        share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
        length = ends[picked] - starts[picked]
        at = np.repeat(np.arange(len(picked), dtype=np.int32), length)
        where = np.arange(len(at)) + np.repeat(starts[picked] - np.cumsum(length) + length, length)
        word = words[where]
        keep = np.append(True, (word[1:] != word[:-1]) | (at[1:] != at[:-1]))
        word, at = word[keep], at[keep]
        count = own_start[word + 1] - own_start[word]
        gram = np.arange(count.sum()) + np.repeat(own_start[word] - np.cumsum(count) + count, count)
        gram = bucket[order[gram]]
        part = np.repeat((1 / (per_word[word] * length[at])).astype(np.float32), count)
        at = np.repeat(at, count)
        part, at, gram = (x[common[gram] > 0] for x in (part, at, gram))
        used, slot = np.unique(gram, return_inverse=True)
        for _ in range(STEPS):
            step += 1
            own = vectors[used]
            logit = np.bincount(at, part * (own @ softmax)[slot], len(picked)) + UNKNOWN
            error = share * (1 / (1 + np.exp(-logit)) - y)
            pull = np.bincount(slot, part * error[at], len(used))
            slopes = (pull[:, None] * softmax + DECAY * own, pull @ own)
            for state, values, rows_, slope in zip(
                adam, (vectors, softmax), (used, slice(None)), slopes, strict=True
            ):
                state[0][rows_] += 0.1 * (slope - state[0][rows_])
                state[1][rows_] += 0.01 * (slope**2 - state[1][rows_])
                move = state[0][rows_] / (1 - 0.9**step)
                values[rows_] -= 0.1 * move / (np.sqrt(state[1][rows_] / (1 - 0.99**step)) + 1e-8)
        weight = (vectors @ softmax) * common
    return Model(weight, UNKNOWN)


class Scorer:
    """Scores texts, remembering the score of each word."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}

    def scores(self, texts: list[bytes]) -> list[float]:
        """Probability that the most toxic passage of each text is toxic."""
        split = [letter_words(t) for t in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.model.word_scores(new).tolist(), strict=True))
        return [self._score(words) for words in split]

    def _score(self, words: list[bytes]) -> float:
        most = 0.0
        if words:
            own = np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))
            most = means(own, passages(len(words))).max()
        return float(1 / (1 + np.exp(-most - self.model.bias)))


def held_out(doc_id: str = "doc_id"):
    """True for a third of the documents, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCS, most: int = SAMPLE_BYTES) -> DataFrame:
    """``text`` (as bytes) and ``toxic`` of at most ``size`` documents of each class that
    aren't held out.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1; others are ignored).  The sample
    is the documents with the smallest hashes of their id.  Texts are never cut; the one
    with which a class exceeds ``most`` bytes is its last.
    """
    own = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("long").alias("toxic"), F.xxhash64("doc_id").alias("draw")
    )
    drawn = [own.where(F.col("toxic") == k).orderBy("draw", "doc_id").limit(size) for k in (0, 1)]
    picked = F.broadcast(drawn[0].unionByName(drawn[1]).dropDuplicates(["doc_id"]))
    texts = docs.select("doc_id", utf8("text").alias("text")).join(picked, "doc_id")
    order = Window.partitionBy("toxic").orderBy("draw", "doc_id", "text")
    before = F.sum(F.length("text")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    sample = texts.withColumn("before", before).where(F.coalesce("before", F.lit(0)) <= most)
    return sample.coalesce(1).sortWithinPartitions("draw", "doc_id", "text").select("text", "toxic")


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on the ``training_rows``, in one task, as their size is bounded."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            toxic += batch.column("toxic").to_pylist()
        model = train(texts, np.array(toxic, np.int64))
        yield pa.RecordBatch.from_pydict({"weight": [model.weight.tobytes()], "bias": [model.bias]})

    found = training_rows(docs, labels).mapInArrow(learn, "weight binary, bias double").collect()
    # Without any labelled document there may be no task.
    return Model(np.frombuffer(found[0].weight), found[0].bias) if found else train([], np.empty(0, np.int64))


def toxicity(spark: SparkSession, text: Column, model: Model) -> Column:
    """The score of a whole text, from 0 to 1.

    A missing or empty text gets the score of no words.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(sent.value)
        for batch in batches:
            texts = batch.cast(pa.binary())
            parts = (texts.slice(at, _TEXTS).to_pylist() for at in range(0, len(texts), _TEXTS))
            yield pa.array([score for part in parts for score in scorer.scores(part)], pa.float64())

    return score(F.coalesce(text.cast("string"), F.lit("")))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``held_out``, ``score`` and ``predicted`` (1 from 0.7).

    ``docs`` needs ``doc_id`` and ``text``; labels of held-out documents are never
    used.  Repeated documents each get a row.
    """
    score = toxicity(docs.sparkSession, F.col("text"), fit(docs, labels))
    return docs.select("doc_id", score.alias("score")).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
