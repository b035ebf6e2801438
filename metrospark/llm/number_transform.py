"""Exact sums of products by a number-theoretic transform, for many short rows at once."""

from __future__ import annotations

from functools import cache

import numpy as np

#: A prime below 2^31 that allows transforms of up to 2^27 values, and a generator.
PRIME, GENERATOR = 15 * (1 << 27) + 1, 31
_P = np.uint64(PRIME)


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, PRIME - 2, PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        step = np.uint64(pow(root, len(powers), PRIME))
        powers = np.concatenate((powers, powers * step % _P))
    return powers


def forward(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    count, size = rows.shape
    values, width = rows.astype(np.uint64), size
    while width > 1:
        halves = values.reshape(count, -1, 2, width // 2)
        a, b = halves[:, :, 0], halves[:, :, 1]
        values = np.stack(((a + b) % _P, (a + _P - b) * _roots(width, False) % _P), axis=2)
        width //= 2
    return values.reshape(count, size)


def backward(rows: np.ndarray) -> np.ndarray:
    """The rows that ``forward`` made ``rows`` of."""
    count, size = rows.shape
    values, width = rows, 2
    while width <= size:
        halves = values.reshape(count, -1, 2, width // 2)
        a, b = halves[:, :, 0], halves[:, :, 1] * _roots(width, True) % _P
        values = np.stack(((a + b) % _P, (a + _P - b) % _P), axis=2)
        width *= 2
    return values.reshape(count, size) * np.uint64(pow(size, PRIME - 2, PRIME)) % _P


def correlations(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row, the sums over j of ``blocks[j] * windows[j + s]``, for each s from 0
    to the length of the block less 1.

    A window is twice as long as its block, a power of two.  The sums are exact while
    they stay below ``PRIME``.
    """
    size = blocks.shape[1]
    # Reversed, the block's products with the window add up at one place for each s.
    turned = np.zeros_like(windows)
    turned[:, 0] = blocks[:, 0]
    turned[:, size + 1 :] = blocks[:, :0:-1]
    return backward(forward(turned) * forward(windows) % _P)[:, :size].astype(np.int64)
