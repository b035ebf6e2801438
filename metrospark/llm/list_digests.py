"""SHA-256 of long sorted lists, without holding a list in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame


def list_digests(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key: ``sha256``, of its values in ascending order, joined by commas.

    The values of a common key are sorted and written out in many tasks.  One task then
    hashes the resulting pieces in order, as they stream past.
    """
    types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    first = f"first {rows.schema[value].dataType.simpleString()}"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, own in groupby(batch.to_pylist(), key=lambda r: [r[k] for k in keys]):
                values = [r[value] for r in own]
                out.append([*key, values[0], ",".join(map(str, values))])
            yield _batch(out, [*(batch.schema.field(k) for k in keys), batch.schema.field(value).with_name("first"), pa.field("text", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sha, schema = None, None, None
        for batch in batches:
            done, schema = [], [*(batch.schema.field(k) for k in keys), pa.field("sha256", pa.string())]
            for row in batch.to_pylist():
                key = [row[k] for k in keys]
                if sha and key == at:
                    sha.update(b",")
                else:
                    if sha:
                        done.append([*at, sha.hexdigest()])
                    at, sha = key, hashlib.sha256()
                sha.update(row["text"].encode())
            yield _batch(done, schema)
        if sha:
            yield _batch([[*at, sha.hexdigest()]], schema)

    ordered = rows.select(*keys, value).repartitionByRange(*keys, value).sortWithinPartitions(*keys, value)
    parts = ordered.mapInArrow(pieces, f"{types}, {first}, text string")
    return parts.repartition(*keys).sortWithinPartitions(*keys, "first").mapInArrow(digest, f"{types}, sha256 string")


def _batch(rows: list[list], fields: list[pa.Field]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), f.type) for c, f in zip(columns, fields, strict=True)], names=[f.name for f in fields]
    )
