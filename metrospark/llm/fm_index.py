"""A compressed full-text index over integer symbols.

The text is a row of pieces; each piece ends with the terminator 0, and the
symbols of a piece are 1 or more.  The index holds the Burrows-Wheeler transform
in a wavelet matrix.  Phrases are found from their last symbol to their first,
all phrases at once, and their places come from sampled suffix positions.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Each terminator counts as a symbol of its own, smaller than all words and
    ordered by position, so no suffix equals another.
    """
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + int(ends.sum()))
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        if step < n:
            after[: n - step] = rank[step:] + 1
        key = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search over one shard of text."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        n = len(symbols)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the symbol before each suffix
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        # A piece's first position is always sampled: no walk leaves its piece.
        first = np.concatenate(([True], symbols[:-1] == 0))
        sampled = first[order] | (order % sample == 0)
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.positions = order[sampled]
        self.levels = []
        row = self.last
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (row >> bit) & 1
            zeros_before = np.concatenate(([0], np.cumsum(1 - ones))).astype(np.int32)
            self.levels.append((bit, zeros_before, int(zeros_before[-1])))
            row = np.concatenate((row[ones == 0], row[ones == 1]))
        self.n = n

    def _down(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, zeros_before, zeros in self.levels:
            z = zeros_before[place]
            place = np.where((symbol >> bit) & 1 == 1, zeros + place - z, z)
        return place

    def step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``place`` go once ``symbol`` is put before them."""
        rank = self._down(symbol, place) - self._down(symbol, np.zeros_like(place))
        return self.smaller[symbol] + rank

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range [low, high) of each row of ``phrases``.

        Rows are aligned to the right and filled up with -1 on the left.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.n, np.int64)
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            live = live[(phrases[live, column] >= 0) & (low[live] < high[live])]
            if not len(live):
                break
            symbol = phrases[live, column]
            known = symbol < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.step(symbol, low[live])
            high[live] = self.step(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the given suffixes: walk left to a sampled one."""
        out = np.empty(len(rows), np.int64)
        at, walked, who = rows.copy(), 0, np.arange(len(rows))
        while len(who):
            done = self.sampled[at]
            out[who[done]] = self.positions[self.sample_rank[at[done]]] + walked
            who, at = who[~done], at[~done]
            if len(who):
                at = self.step(self.last[at], at)
            walked += 1
        return out
