"""Find benchmark passages in training documents.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A
benchmark item is searched by its windows of ``window`` consecutive words; a
shorter item is one window.  Each task indexes its shard of documents (an FM
index over word ids) and searches all windows at once.  Only stretches of words
that the benchmark knows can hold a window, so only these enter the index.

The benchmark is stored in blocks of bounded size.  Tasks read one block at a time
and search it before the next; a larger benchmark means more blocks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .files import file_system
from .fm_index import FMIndex
from .words import LETTERS_AND_DIGITS, code_points, letter_words, utf8

WINDOW = 13
#: Benchmark characters in a block, on average.
BLOCK_CHARS = 4_000_000
#: Words after which a task closes its index and starts the next one.
SHARD_WORDS = 500_000

COLUMNS = (
    "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean,"
    " items array<string>, spans array<struct<start:long,end:long>>"
)


class Phrases(NamedTuple):
    """Search form of one block of benchmark items."""

    ids: dict[bytes, int]  # word -> symbol, from 1
    windows: np.ndarray  # one row per window, aligned right, -1 before
    items: list[str]
    item_of: np.ndarray  # window -> index in items
    shortest: int


def phrases(rows: list[tuple], window: int = WINDOW) -> Phrases:
    """Number the words of the items and cut the items into windows."""
    ids: dict[bytes, int] = {}
    names: dict[str, int] = {}
    windows, item_of = [], []
    for item, text in rows:
        if item is None or not (words := letter_words((text or "").encode())):
            continue
        row = np.array([ids.setdefault(w, len(ids) + 1) for w in words], np.int64)
        size = min(window, len(row))
        cuts = np.lib.stride_tricks.sliding_window_view(row, size)
        windows.append(np.pad(cuts, ((0, 0), (window - size, 0)), constant_values=-1))
        item_of += [names.setdefault(str(item), len(names))] * len(cuts)
    table = np.concatenate(windows) if windows else np.empty((0, window), np.int64)
    shortest = int((table >= 0).sum(axis=1).min()) if len(table) else 0
    return Phrases(ids, table, list(names), np.array(item_of, np.int64), shortest)


class Shard:
    """Stretches of benchmark words from a run of documents, and their matches."""

    def __init__(self, block: Phrases):
        self.block, self.size = block, 0
        self.parts: list[np.ndarray] = []
        self.places: list[tuple[int, int, int]] = []  # document, first word, length

    def add(self, document: int, words: list[bytes]) -> None:
        n = len(words)
        if n < self.block.shortest:
            return
        row = np.fromiter(map(self.block.ids.get, words, repeat(0)), np.int32, n)
        gaps = np.concatenate(([-1], np.flatnonzero(row == 0), [n]))
        for k in np.flatnonzero(np.diff(gaps) > self.block.shortest):
            a, b = int(gaps[k]) + 1, int(gaps[k + 1])
            self.parts += [row[a:b], np.zeros(1, np.int32)]
            self.places.append((document, a, b - a))
            self.size += b - a + 1

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """(document, item) pairs and (document, word) pairs, each once."""
        none = np.empty((0, 2), np.int64)
        if not self.parts:
            return none, none
        index = FMIndex(np.concatenate(self.parts))
        low, high = index.search(self.block.windows)
        count = np.maximum(high - low, 0)
        if not count.any():
            return none, none
        which = np.repeat(np.arange(len(count)), count)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
        at = index.locate(rows)
        document, first, length = np.array(self.places, np.int64).T
        start = np.cumsum(length + 1) - length - 1
        piece = np.searchsorted(start, at, side="right") - 1
        items = np.unique(np.stack((document[piece], self.block.item_of[which]), 1), axis=0)
        edge = np.zeros(index.n + 1, np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + (self.block.windows[which] >= 0).sum(axis=1), -1)
        hit = np.flatnonzero(np.cumsum(edge)[:-1] > 0)
        piece = np.searchsorted(start, hit, side="right") - 1
        return items, np.stack((document[piece], first[piece] + hit - start[piece]), 1)


_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def removal_spans(text: bytes, words: np.ndarray) -> list[dict[str, int]]:
    """Merged stretches of hit words, as offsets in code points (end exclusive)."""
    found = [m.span() for m in _WORD.finditer(text.translate(LETTERS_AND_DIGITS))]
    runs = np.split(words, np.flatnonzero(np.diff(words) > 1) + 1)
    flat = [x for run in runs for x in (found[run[0]][0], found[run[-1]][1])]
    flat = code_points(text, flat)
    return [{"start": a, "end": b} for a, b in zip(flat[::2], flat[1::2], strict=True)]


def _search(texts: list[bytes], blocks: Iterable[Phrases]) -> dict[str, list]:
    counts: list[int] = []
    items: dict[int, set[str]] = {}
    hits: dict[int, list[np.ndarray]] = {}

    def close(shard: Shard) -> Shard:
        pairs, words = shard.matches()
        for d, i in pairs.tolist():
            items.setdefault(d, set()).add(shard.block.items[i])
        if len(words):
            for part in np.split(words, np.flatnonzero(np.diff(words[:, 0])) + 1):
                hits.setdefault(int(part[0, 0]), []).append(part[:, 1])
        return Shard(shard.block)

    for number, block in enumerate(blocks):
        shard = Shard(block)
        for k, text in enumerate(texts):
            words = letter_words(text)
            if number == 0:
                counts.append(len(words))
            if len(block.windows):
                shard.add(k, words)
            if shard.size >= SHARD_WORDS:
                shard = close(shard)
        close(shard)
    out: dict[str, list] = {c.split()[0]: [] for c in COLUMNS.split(", ")}
    for k, n in enumerate(counts):
        own = sorted(items.get(k, ()))
        hit = np.unique(np.concatenate(hits[k])) if k in hits else np.empty(0, np.int64)
        for name, value in zip(
            out,
            (
                n,
                len(hit),
                len(own),
                hashlib.sha256(",".join(own).encode()).hexdigest(),
                len(hit) > 0 and 20 * len(hit) >= n,
                own,
                removal_spans(texts[k], hit) if len(hit) else [],
            ),
            strict=True,
        ):
            out[name].append(value)
    return out


@dataclass(frozen=True)
class StoredBlocks:
    """Benchmark items in the shared folder, dealt over ``n`` blocks."""

    folder: str
    n: int
    window: int

    def __iter__(self) -> Iterator[Phrases]:
        return (_read_block(self.folder, k, self.window) for k in range(self.n))


def _store_blocks(benchmark: DataFrame, window: int) -> StoredBlocks:
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-chars // BLOCK_CHARS) or 1
    folder = new_work_dir(benchmark.sparkSession, "benchmark")
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    rows.withColumn("block", block).repartition("block").write.partitionBy("block").parquet(folder)
    return StoredBlocks(folder, n, window)


@lru_cache(maxsize=1)
def _read_block(folder: str, number: int, window: int) -> Phrases:
    """The search form of a block.  A process keeps the last one, for its next texts."""
    import pyarrow.parquet as pq

    system, root = file_system(folder)
    path = f"{root}/block={number}"
    if system.get_file_info(path).type == pa.fs.FileType.NotFound:
        return phrases([], window)
    table = pq.read_table(path, filesystem=system, columns=["item_id", "text"], partitioning=None)
    return phrases(list(zip(*(c.to_pylist() for c in table.columns), strict=True)), window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document what it holds of the benchmark.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are left out.  Returns one row per document:
    ``n_words``; ``n_hit``, the words inside any occurrence of a window;
    ``n_items``, ``items`` and ``items_sha256`` (ids sorted as text, joined by
    commas); ``contaminated``, true if hit words make up a twentieth or more; and
    ``spans``, the merged stretches to remove.

    A missing or empty text has no words and is clean.  Items without id or words
    are never found; repeated items count once.  Repeated documents each get a row.
    """
    blocks = _store_blocks(benchmark, window)
    source = docs.select("doc_id", utf8("text").alias("text"))
    key = source.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = _search(batch.column("text").to_pylist(), blocks)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | out, _schema(batch))

    return source.mapInArrow(search, f"doc_id {key}, {COLUMNS}")


def is_contaminated(text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """What ``find_passages`` calls contaminated, for a text column of any table."""
    blocks = _store_blocks(benchmark, window)

    @F.arrow_udf("boolean")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = _search(batch.cast(pa.binary()).to_pylist(), blocks)
            yield pa.array(found["contaminated"], pa.bool_())

    return search(F.coalesce(text.cast("string"), F.lit("")))


def _schema(batch: pa.RecordBatch) -> pa.Schema:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.schema(
        [
            ("doc_id", batch.schema.field("doc_id").type),
            ("n_words", pa.int64()),
            ("n_hit", pa.int64()),
            ("n_items", pa.int64()),
            ("items_sha256", pa.string()),
            ("contaminated", pa.bool_()),
            ("items", pa.list_(pa.string())),
            ("spans", pa.list_(span)),
        ]
    )
