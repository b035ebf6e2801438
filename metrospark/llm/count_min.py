"""A count-min sketch that tells which keys may occur more than once.

Each key has one cell in each of ``ROWS`` rows of counters.  The smallest of its counters
is never below the times that it occurs, so a count of one proves that the key is
alone.  Counters stop at two, and two bits hold each: ``once`` and ``often``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 2
#: Cells for each key, and bounds on the cells of a row.  At most 4 MB of bits for each row
#: reach a task; beyond that more keys seem to occur often.
CELLS_PER_KEY, LEAST_CELLS, MOST_CELLS = 8, 1 << 16, 1 << 25
#: Cells of a row that are merged together.
_SLICE = 1 << 16


def cells(keys: list[np.ndarray], size: int) -> list[np.ndarray]:
    """The cell of each key in each row; every row takes one of the 64-bit parts."""
    return [part.view(np.uint64) & np.uint64(size - 1) for part in keys]


def _parts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch.column(f"key{k}").to_numpy(zero_copy_only=False) for k in range(ROWS)]


def _count(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    once, often = np.zeros((ROWS, size), bool), np.zeros((ROWS, size), bool)
    for batch in batches:
        for row, own in enumerate(cells(_parts(batch), size)):
            cell, n = np.unique(own, return_counts=True)
            often[row, cell] |= (n > 1) | once[row, cell]
            once[row, cell] = True
    for row in range(ROWS):
        for at in range(0, size, _SLICE):
            own = slice(at, at + _SLICE)
            if once[row, own].any():
                bits = [np.packbits(x[row, own]).tobytes() for x in (once, often)]
                yield pa.RecordBatch.from_pydict({"row": [row], "at": [at], "once": bits[:1], "often": bits[1:]})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counters of all tasks, slice by slice."""
    sums: dict[tuple[int, int], list[np.ndarray]] = {}
    for batch in batches:
        for r in batch.to_pylist():
            once, often = (np.frombuffer(r[name], np.uint8) for name in ("once", "often"))
            if (r["row"], r["at"]) in sums:
                both = sums[r["row"], r["at"]]
                both[1] = both[1] | often | both[0] & once
                both[0] = both[0] | once
            else:
                sums[r["row"], r["at"]] = [once, often]
    for (row, at), (_, often) in sums.items():
        yield pa.RecordBatch.from_pydict({"row": [row], "at": [at], "often": [often.tobytes()]})


def fit(keys: DataFrame) -> np.ndarray:
    """For each row of counters, the bits of the cells that were counted twice or more.

    ``keys`` has the 64-bit columns ``key0`` and ``key1``, parts of one hash.
    """
    wanted = max(LEAST_CELLS, min(MOST_CELLS, keys.count() * CELLS_PER_KEY))
    size = 1 << (wanted - 1).bit_length()
    counted = keys.select("key0", "key1").mapInArrow(partial(_count, size=size), "row long, at long, once binary, often binary")
    merged = counted.repartition("row", "at").mapInArrow(_merge, "row long, at long, often binary")
    bits = np.zeros((ROWS, size // 8), np.uint8)
    for r in merged.toLocalIterator():
        bits[r.row, r.at // 8 : (r.at + _SLICE) // 8] = np.frombuffer(r.often, np.uint8)
    return bits


def may_repeat(bits: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """False for keys that occur once for certain."""
    out = np.ones(len(keys[0]), bool)
    for row, cell in zip(bits, cells(keys, bits.shape[1] * 8), strict=True):
        out &= (row[cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8)) & 1) > 0
    return out
