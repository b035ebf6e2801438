"""Find stretches of text that repeat with a period, such as a phrase said ten times.

A *run* is a stretch of words with smallest period q (words q apart are the same), at
least ``LEAST_TIMES`` periods and ``LEAST_WORDS`` words long, which can't be extended.

1. At each scale B = 1, 2, 4, ... the text is cut into blocks of B words.  A run with a
   period from B to 2B - 1 holds a whole block and its repetition one period later.
2. A block is compared with all those later places at once: the sums of squared
   differences between word codes come from a convolution, by an exact integer
   transform.  A sum of zero means that the codes are the same.
3. The distance to such a place is a possible period, if the next block repeats at the
   same distance.  From there the stretch is extended word by word both ways, which also
   settles codes shared by several words.

A block with a word that doesn't come again within 2B words can't repeat there, so it
needs no convolution.  This leaves few blocks of ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .number_transform import correlations
from .words import utf8

LEAST_TIMES, LEAST_WORDS = 4, 6
#: Values that one call of the transform may hold, and bytes of text that are searched together.
_VALUES, _BYTES = 1 << 20, 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


def next_places(words: np.ndarray) -> np.ndarray:
    """How far on each word comes again; the number of words, if it doesn't."""
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    out = np.full(len(words), len(words))
    out[order[:-1][again]] = np.diff(order)[again]
    return out


def repeated_blocks(words: np.ndarray, onward: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the blocks of ``scale`` words that come again ``scale`` to ``2 * scale - 1``
    words later, by their codes, and each distance."""
    n = len(words) // scale
    near = onward[: n * scale].reshape(n, scale).max(axis=1) < 2 * scale
    starts = np.flatnonzero(near) * scale
    # Fewer bits for long blocks, so that a sum of squares stays below the prime.
    bits = min(8, (31 - scale.bit_length()) // 2)
    codes = (words * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - bits)
    codes = np.concatenate((codes, np.zeros(3 * scale, np.int64)))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step = max(1, _VALUES // (2 * scale))
    for at in range(0, len(starts), step):
        own = starts[at : at + step]
        blocks = codes[own[:, None] + np.arange(scale)]
        windows = codes[own[:, None] + np.arange(scale, 3 * scale)]
        squares = np.pad(np.cumsum(windows**2, axis=1), ((0, 0), (1, 0)))
        squares = squares[:, scale : 2 * scale] - squares[:, :scale]
        differences = (blocks**2).sum(axis=1)[:, None] + squares - 2 * correlations(blocks, windows)
        row, distance = np.nonzero(differences == 0)
        found.append((own[row], distance + scale))
    if not found:
        return starts, starts
    start, distance = (np.concatenate(part) for part in zip(*found, strict=True))
    # A run repeats for three periods or more, so the next block repeats too, at the
    # same distance, for at least one of its blocks.
    place = start * 2 + distance
    both = np.isin(place + 2 * scale, place)
    return start[both], distance[both]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays of one length share."""
    at, step = 0, 64
    while at < len(a):
        differs = a[at : at + step] != b[at : at + step]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 2
    return len(a)


def _divisors(n: int) -> list[int]:
    """``n`` divided by each of its prime factors."""
    out, rest, k = [], n, 2
    while k * k <= rest:
        if rest % k == 0:
            out.append(n // k)
            while rest % k == 0:
                rest //= k
        k += 1
    return [*out, n // rest] if rest > 1 else out


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a row of word numbers, by start and period."""
    n, scale, found = len(words), 1, []
    onward = next_places(words)
    # For each word, the period and the end of a run that holds it.
    known, until = np.ones(n, np.int64), np.zeros(n, np.int64)
    while LEAST_TIMES * scale <= n:
        reached: dict[int, int] = {}  # distance -> end of the last stretch that repeats at it
        starts, distances = repeated_blocks(words, onward, scale)
        # Inside a run, multiples of its period are nothing new.
        new = (distances % known[starts] > 0) | (starts + distances + scale > until[starts])
        for at, distance in zip(starts[new].tolist(), distances[new].tolist(), strict=True):
            if at + distance >= n or at < reached.get(distance, 0):
                continue
            ahead = _agreeing(words[at : n - distance], words[at + distance :])
            back = _agreeing(words[:at][::-1], words[distance : at + distance][::-1])
            start, end = at - back, at + ahead + distance
            # Blocks that start before this word repeat within the same stretch or not at all.
            reached[distance] = max(at + ahead, at + 1)
            if end - start < max(LEAST_WORDS, LEAST_TIMES * distance):
                continue
            own = words[start:end]
            if not any(np.array_equal(own[:-k], own[k:]) for k in _divisors(distance)):
                found.append((start, end - start, distance))
                known[start:end], until[start:end] = distance, end
        scale *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def _search(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words and the runs of each text.  Short texts are searched together, with
    word numbers of their own for each text."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split])
    # Words of a text are numbered from where the numbers of the text before end.
    numbers = np.empty(sizes.sum(), np.int64)
    at = first = 0
    for own in split:
        ids = dict(zip(dict.fromkeys(own), range(first, first + len(own))))
        numbers[at : at + len(own)] = np.fromiter(map(ids.__getitem__, own), np.int64, len(own))
        at, first = at + len(own), first + len(ids)
    ends = np.cumsum(sizes)
    each: list[list[tuple[int, int, int]]] = [[] for _ in split]
    for start, length, period in runs(numbers):
        k = int(np.searchsorted(ends, start, side="right"))
        each[k].append((start - int(ends[k] - sizes[k]), length, period))
    return zip(split, each, strict=True)


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words without the repetitions in each run, joined by single spaces."""
    if found:
        keep = np.ones(len(words), bool)
        for start, length, period in found:
            keep[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """Texts in order, those together that make up ``_BYTES`` or are longer alone."""
    group, size = [], 0
    for value in texts:
        group.append(value.as_py())
        size += len(group[-1])
        if size >= _BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``runs``, by start and period, counted in words from 0, and
    ``collapsed``, the text with only the first period of each run.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Words are
    separated by ASCII white space and joined again by single spaces.  A missing text
    counts as empty and has no runs.  Repeated documents each get a row.
    """
    source = docs.select("doc_id", utf8("text").alias("text"))
    key = source.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _groups(batch.column("text")):
                rows = [
                    ([dict(zip(("start", "length", "period"), r, strict=True)) for r in found], collapsed(words, found).decode())
                    for words, found in _search(texts)
                ]
                ids = batch.column("doc_id").slice(at, len(rows))
                at += len(rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([r[0] for r in rows], pa.list_(run)), pa.array([r[1] for r in rows], pa.string())],
                    names=["doc_id", "runs", "collapsed"],
                )

    return source.mapInArrow(search, f"doc_id {key}, runs {RUNS}, collapsed string")
