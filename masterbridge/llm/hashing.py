"""Vectorised hashes of words and of runs of words, for whole blocks of texts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1, 2 ** 64, 256, np.uint64) | np.uint64(1)
# An odd factor has an inverse modulo 2^64.
FACTOR = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, np.uint64(factor % 2 ** 64))
    powers[0] = 1
    return np.multiply.accumulate(powers)


@lru_cache(maxsize=4)
def _both_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(FACTOR, n), _powers(pow(FACTOR, -1, 2 ** 64), n)


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs `codes[start:end]`; equal runs have equal hashes."""
    up, down = _both_powers(1 << max(16, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block of texts: their first bytes, their ends, and for each
    text the place of its first word (one more entry than texts)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_BLANK[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    starts = inside & ~before
    starts[cut] = inside[cut]
    ends = before & ~inside
    ends[cut] |= before[cut]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and for each text the place of its first word."""
    starts, ends, firsts = word_spans(data, offsets)
    codes = _BYTE_CODES[_LOWER[data]] if lower else _BYTE_CODES[data]
    return run_hashes(codes, starts, ends), firsts


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` neighbouring codes."""
    starts = np.arange(max(0, len(codes) - size + 1))
    return run_hashes(codes, starts, starts + size)
