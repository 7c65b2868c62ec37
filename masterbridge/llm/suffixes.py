"""Indexes over short segments of symbols: suffix order, Burrows-Wheeler
transform, interval expansion and an FM-index on a wavelet matrix."""

from __future__ import annotations

import numpy as np


def joined(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments in one text of small numbers, each followed by a mark of its own
    (0, 1, ...) so that no match crosses it; and which places are no marks."""
    marks = np.cumsum(sizes + 1) - 1
    inside = np.ones(len(symbols) + len(sizes), bool)
    inside[marks] = False
    text = np.empty(len(inside), np.int64)
    text[inside] = np.unique(symbols, return_inverse=True)[1].ravel() + len(sizes)
    text[marks] = np.arange(len(sizes))
    return text, inside


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Numbers all places by the order of the `depth` symbols from there on, by
    doubling; equal strings have equal numbers."""
    rank, reach = text.astype(np.int64), 1
    while reach < depth:
        step = min(reach, depth - reach)
        following = np.zeros(len(text), np.int64)
        following[:max(0, len(text) - step)] = rank[step:] + 1
        rank = np.unique(rank * (int(rank.max(initial=0)) + 2) + following, return_inverse=True)[1].ravel()
        reach += step
    return rank


def last_to_first(bwt: np.ndarray) -> np.ndarray:
    """For each row of a Burrows-Wheeler transform, the row of the suffix one symbol longer."""
    rows = np.empty(len(bwt), np.int64)
    rows[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return rows


def common_prefix_groups(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Numbers the suffixes, in order, so that neighbours have the same number
    if they share a prefix of at least `least` symbols.

    Breadth-first over the intervals of ever longer strings: extending each one
    to the left gives the places where the common prefix has exactly the
    current length. Places that no string of up to `least` symbols ends at have
    longer ones, which are never looked at."""
    n = len(text)
    bwt = text[order - 1]
    rows = last_to_first(bwt)
    edge = np.zeros(n + 1, bool)
    edge[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        size = high - low
        of = np.repeat(np.arange(len(low)), size)
        at = np.arange(len(of)) + np.repeat(low - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
        # Sorted by target row, the rows that one interval and symbol lead to are neighbours.
        target = rows[at]
        by_row = np.argsort(target)
        target, of, symbol = target[by_row], of[by_row], bwt[at[by_row]]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(of) != 0) | (np.diff(symbol) != 0)]))
        low, high = target[first], target[np.concatenate([first[1:], [len(target)]]) - 1] + 1
        new = ~edge[high]
        low, high = low[new], high[new]
        edge[high] = True
        if not len(low):
            break
    return np.cumsum(edge[:n]) - 1


class FmIndex:
    """Finds strings of up to `depth` symbols in a text by backward search; symbols
    are kept in a wavelet matrix, one bit vector for each bit of a symbol.

    Suffixes are in the order of their first `depth` symbols. `group` numbers the
    rows so that those with all these symbols in common share a number, and
    `edges` has each group's first row, then the number of rows."""

    def __init__(self, text: np.ndarray, depth: int):
        rank = suffix_ranks(text, depth)
        self.order = np.argsort(rank, kind="stable")
        self.group = rank[self.order]
        self.edges = np.append(np.flatnonzero(np.diff(self.group, prepend=-1)), len(text))
        bwt = text[self.order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(bwt))])  # rows of smaller symbols
        self.levels = []
        for bit in range(int(text.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (bwt >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), len(bwt) - int(ones.sum())))
            bwt = np.concatenate([bwt[~ones], bwt[ones]])

    def _rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol is among so many first rows."""
        start = np.zeros(len(rows), np.int64)
        for bit, ones, zeros in self.levels:
            up = (symbols >> bit & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            rows = np.where(up, zeros + ones[rows], rows - ones[rows])
        return rows - start

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of strings that are one symbol longer on the left."""
        first = self.before[symbols]
        return first + self._rank(symbols, low), first + self._rank(symbols, high)
