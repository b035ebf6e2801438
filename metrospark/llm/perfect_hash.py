"""A minimal perfect hash: n distinct 64-bit keys to the numbers 0 to n - 1.

Keys are thrown into a bit array twice their number.  A key alone in its place
stays there; the others go on to the next, smaller array.  A key's number is the
count of set bits before its place, so no key is stored.
"""

from __future__ import annotations

import numpy as np

_WORD = 64


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A different well-spread hash of 64-bit keys for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    def __init__(self, sizes: list[int], bits: np.ndarray):
        """``bits``: the arrays of all levels one after another, as 64-bit words."""
        self.sizes, self.bits = sizes, bits
        count = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(count) - count

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        sizes, levels = [], []
        while len(keys):
            size = -(-2 * len(keys) // _WORD) * _WORD
            place = (mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place]]
        return cls(sizes, np.concatenate(levels) if levels else np.empty(0, "<u8"))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or any number, for a key that wasn't built in."""
        out = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = (mixed(keys[left], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.bits[place // _WORD], (place % _WORD).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            number = self.before[place // _WORD] + np.bitwise_count(below)
            out[left[found]] = number[found]
            left, start = left[~found], start + size
            if not len(left):
                break
        return out
