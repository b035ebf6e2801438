"""Token ids of a corpus in binary shards with keyed access.

The store is a folder of shard files and a Parquet table ``manifest`` that lists
them in order.  A shard file holds documents in ascending key order:

* 8 bytes ``IDSHARD1``, then a table of contents: the number of sections and the
  size of each in bytes, as little-endian unsigned 64-bit integers;
* sections ``width`` (bytes of an id), ``levels`` and ``bits`` (the perfect hash of
  the keys), ``prints`` and ``rows`` (for each hash number, 32 other hash bits of
  the key and its first document), ``keys`` and ``ends`` (for each document, its key
  and the number of ids up to its end), and ``ids`` (all ids, one after another).

A failed or repeated task leaves files that the manifest doesn't name.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .files import file_system
from .perfect_hash import PerfectHash, mixed
from .tokens import encoder

#: Ids after which a task closes its file and begins the next one.
SHARD_IDS = 32_000_000
#: Texts encoded at a time.
_TEXTS = 512
_MAGIC = b"IDSHARD1"
_SECTIONS = ("width", "levels", "bits", "prints", "rows", "keys", "ends", "ids")
_PRINT = 1 << 20  # seed of the fingerprints, apart from those of the hash levels
#: Stands for a missing key.
NO_KEY = -(2**63)
_MANIFEST = "partition int, shard int, file string, first_key long, last_key long, n_docs long, n_ids long"


def shard_bytes(keys: np.ndarray, lengths: np.ndarray, ids: list[bytes], width: int) -> list[bytes]:
    """The parts of a shard file.  ``keys`` ascend; the first of equal keys is indexed."""
    own, rows = np.unique(keys, return_index=True)
    index = PerfectHash.build(own)
    number = index.number(own)
    prints, first = np.empty(len(own), "<u4"), np.empty(len(own), "<u4")
    prints[number] = mixed(own, _PRINT) >> np.uint64(32)
    first[number] = rows
    parts = [
        np.array([width], "<u8"),
        np.array(index.sizes, "<u8"),
        index.bits,
        prints,
        first,
        keys.astype("<i8"),
        np.cumsum(lengths).astype("<u8"),
    ]
    sizes = [p.nbytes for p in parts] + [sum(map(len, ids))]
    return [_MAGIC, np.array([len(sizes), *sizes], "<u8").tobytes(), *(p.tobytes() for p in parts), *ids]


class TokenShard:
    """One shard file, open for reading.  Its index is read at once, ids when asked for."""

    def __init__(self, source: pa.NativeFile):
        head = source.read_at(16 + 8 * len(_SECTIONS), 0)
        if head[:8] != _MAGIC:
            raise ValueError("not a token shard")
        sizes = np.frombuffer(head, "<u8", len(_SECTIONS), 16).tolist()
        index = memoryview(source.read_at(sum(sizes[:-1]), len(head)))
        part, at = {}, 0
        for name, size in zip(_SECTIONS[:-1], sizes[:-1], strict=True):
            part[name] = index[at : at + size]
            at += size
        self.source, self.first_id = source, len(head) + at
        self.type = np.dtype(f"<u{np.frombuffer(part['width'], '<u8')[0]}")
        self.hash = PerfectHash(np.frombuffer(part["levels"], "<u8").tolist(), np.frombuffer(part["bits"], "<u8"))
        self.prints, self.rows = np.frombuffer(part["prints"], "<u4"), np.frombuffer(part["rows"], "<u4")
        self.keys, self.ends = np.frombuffer(part["keys"], "<i8"), np.frombuffer(part["ends"], "<u8").astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of the first document of each key in this shard, -1 if there is none.

        The fingerprint turns away all but one in four billion keys from outside;
        the key stored with the document settles the rest.
        """
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        number = self.hash.number(keys)
        prints = (mixed(keys, _PRINT) >> np.uint64(32)).astype(np.uint32)
        known = (number >= 0) & (self.prints[number] == prints)
        row = np.where(known, self.rows[number], 0).astype(np.int64)
        return np.where(known & (self.keys[row] == keys), row, -1)

    def span(self, row: int) -> tuple[int, int]:
        return (int(self.ends[row - 1]) if row else 0), int(self.ends[row])

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``; no other part of the file is read."""
        width = self.type.itemsize
        return np.frombuffer(self.source.read_at((end - start) * width, self.first_id + start * width), self.type)


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every text and write the store to the new folder; return its manifest.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are left out.
    Documents lie in ascending key order, those without a key first, equal keys by
    text.  Each gets ``end_id`` after its ids; a missing or empty text has only that.
    """
    source = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("key"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = source.repartitionByRange("key").sortWithinPartitions("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width, end = encode.type.itemsize, np.array([end_id], encode.type).tobytes()
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        partition, shards, keys, ids = TaskContext.get().partitionId(), 0, [], []
        size = 0

        def close() -> pa.RecordBatch:
            name = f"{partition:06d}-{shards:04d}-{uuid.uuid4().hex}.ids"
            lengths = np.array([len(x) // width for x in ids], np.int64)
            with system.open_output_stream(f"{root}/{name}") as out:
                for part in shard_bytes(np.array(keys, np.int64), lengths, ids, width):
                    out.write(part)
            row = (partition, shards, name, keys[0], keys[-1], len(keys), int(lengths.sum()))
            types = (pa.int32(), pa.int32(), pa.string(), *[pa.int64()] * 4)
            arrays = [pa.array([v], t) for v, t in zip(row, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in _MANIFEST.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                cut = batch.slice(at, _TEXTS)
                found = [encode.encode(x) + end for x in cut.column("text").to_pylist()]
                keys += cut.column("key").to_pylist()
                ids += found
                size += sum(map(len, found)) // width
                if size >= SHARD_IDS:
                    yield close()
                    shards, size, keys, ids = shards + 1, 0, [], []
        if keys:
            yield close()

    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shard files in order; ``start`` counts the ids in the files before each."""
    order = Window.orderBy("partition", "shard")
    before = F.sum("n_ids").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(before, F.lit(0)))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document back through the index of its shard.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.
    Documents that share a key come one after another behind the indexed first.
    """
    files = read_manifest(spark, folder).select("file", "start").repartition("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_file(f"{root}/{file}") as source:
                    shard = TokenShard(source)
                    ids = shard.ids(0, int(shard.ends[-1]))
                rows = shard.find(shard.keys)
                seen = np.arange(len(rows)) - np.searchsorted(shard.keys, shard.keys)
                spans = [shard.span(r) for r in (rows + seen).tolist()]
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in spans]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(shard.keys, mask=shard.keys == NO_KEY),
                        "start": pa.array([start + a for a, _ in spans], pa.int64()),
                        "n_tokens": pa.array([b - a for a, b in spans], pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def look_up(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The ids of the documents with the given keys (column ``doc_id``).

    Returns ``doc_id`` and ``ids``, NULL for keys that the store doesn't hold.
    Each task finds the shard by the key ranges of the manifest, which has one
    short row for each shard file.  Of the shards that its keys need, it reads the index
    and the ids of these documents.
    """
    wanted = keys.select(F.col("doc_id").cast("long").alias("doc_id")).repartitionByRange("doc_id")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        system, root = file_system(folder)
        table = pq.read_table(f"{root}/manifest", filesystem=system).sort_by("first_key")
        first, last = (table.column(c).to_numpy() for c in ("first_key", "last_key"))
        files = table.column("file").to_pylist()
        for batch in batches:
            key = batch.column("doc_id").fill_null(NO_KEY).to_numpy()
            home = np.searchsorted(first, key, side="right") - 1
            out: list[list[int] | None] = [None] * len(key)
            for k in np.unique(home[home >= 0]).tolist():
                own = np.flatnonzero((home == k) & (key <= last[k]))
                if len(own):
                    with system.open_input_file(f"{root}/{files[k]}") as source:
                        shard = TokenShard(source)
                        for i, row in zip(own.tolist(), shard.find(key[own]).tolist(), strict=True):
                            out[i] = shard.ids(*shard.span(row)).tolist() if row >= 0 else None
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out, pa.list_(pa.int64()))], ["doc_id", "ids"]
            )

    return wanted.mapInArrow(find, "doc_id long, ids array<long>")
