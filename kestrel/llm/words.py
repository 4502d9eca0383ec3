"""Words of UTF-8 text as numbers, a whole block of texts at a time."""

from __future__ import annotations

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Every ASCII character but digits and letters.
IS_MARK = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
# A random 64-bit value for every byte, so that words that differ get different sums.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
BASE = 0x5851F42D4C957F2D


def powers(n: int, base: int = BASE) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``, modulo 2 ** 64."""
    steps = np.full(max(n, 1), base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)[:n]


def running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(sums, back)``: the bytes ``a..b-1`` have the hash ``(sums[b] - sums[a]) * back[a]``, wherever they stand."""
    n = len(data) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(n - 1), dtype=np.uint64, out=sums[1:])
    return sums, powers(n, pow(BASE, -1, 2**64))


def word_hashes(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """``owner, hash`` of every word (a run without bytes marked in ``breaks``; A-Z count as a-z) of texts between ``bounds``."""
    data = LOWER[data]
    inside = ~breaks[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    starts[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums, back = running_hash(data)
    owner = np.searchsorted(bounds, starts, "right") - 1
    return owner, (sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64)
