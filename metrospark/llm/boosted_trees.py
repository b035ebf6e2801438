"""Gradient-boosted decision trees for yes-or-no labels, in NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Trees(NamedTuple):
    """Complete trees of equal depth: ``feature`` and ``limit`` of each inner node, level
    by level, and the ``value`` of each leaf."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, row = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            at = np.zeros(len(x), np.int64)
            while at[:1].size and at[0] < len(feature):
                at = 2 * at + 1 + (x[row, feature[at]] > limit[at])
            out += value[at - len(feature)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.3) -> Trees:
    """Fit each tree to the gradient of the log-loss, with splits at quantiles."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)])
    width = x.shape[1]
    cell = binned + np.arange(width) * BINS
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    score = np.full(len(y), start)
    inner = 2**depth - 1
    out = [np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))]
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = y - chance, chance * (1 - chance)
        at = np.zeros(len(y), np.int64)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            if len(rows):
                flat = cell[rows].ravel()
                sums = [
                    np.bincount(flat, np.repeat(v[rows], width), width * BINS).reshape(width, BINS).cumsum(axis=1)
                    for v in (slope, bend)
                ]
                g, h = (s[:, -1:] for s in sums)
                gain = sums[0] ** 2 / (sums[1] + 1) + (g - sums[0]) ** 2 / (h - sums[1] + 1) - g**2 / (h + 1)
                feature, cut = divmod(int(gain.argmax()), BINS)
                if gain[feature, cut] > 1e-6 and cut < len(edges[feature]):
                    out[0][t, node], out[1][t, node] = feature, edges[feature][cut]
            right = x[rows, out[0][t, node]] > out[1][t, node]
            at[rows] = 2 * node + 1 + right
        leaf = at - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        out[2][t] = value
        score += value[leaf]
    return Trees(*out, start)
