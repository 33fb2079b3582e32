"""Internal pattern matching: find the next occurrence of a block within a sequence.

The suffixes that start with a block form a range of the suffix array. Finding the next occurrence
is a range successor query (the smallest value at or after a given position), which a wavelet tree
answers in one step per bit. Query methods are vectorized over arrays of queries.
"""

from __future__ import annotations

import numpy as np

NOT_FOUND = np.iinfo(np.int64).max


class WaveletTree:
    """A wavelet tree over a permutation, with one array per level (Claude et al., 2015)."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for shift in reversed(range(len(values).bit_length())):
            is_zero = values & (1 << shift) == 0
            zero_counts = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, dtype=np.int32, out=zero_counts[1:])
            self._levels.append((1 << shift, zero_counts))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )
        self._size = len(values)

    def successor(
        self, low: np.ndarray, high: np.ndarray, min_value: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= ``min_value`` in ``values[low:high]``, or ``NOT_FOUND``."""
        rank = self._count_below(low, high, np.minimum(min_value, self._size))
        exists = rank < high - low
        successors = np.full(len(low), NOT_FOUND)
        successors[exists] = self._nth_lowest(low[exists], high[exists], rank[exists])
        return successors

    def _count_below(
        self, low: np.ndarray, high: np.ndarray, threshold: np.ndarray
    ) -> np.ndarray:
        bounds = np.array([low, high])
        count = np.zeros(len(low), np.int64)
        for bit, zero_counts in self._levels:
            left = zero_counts[bounds]
            go_right = threshold & bit != 0
            count += go_right * (left[1] - left[0])
            bounds = np.where(go_right, zero_counts[-1] + bounds - left, left)
        return count

    def _nth_lowest(
        self, low: np.ndarray, high: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        bounds = np.array([low, high])
        value = np.zeros(len(low), np.int64)
        for bit, zero_counts in self._levels:
            left = zero_counts[bounds]
            go_right = rank >= left[1] - left[0]
            value += go_right * bit
            rank = rank - go_right * (left[1] - left[0])
            bounds = np.where(go_right, zero_counts[-1] + bounds - left, left)
        return value


class SuffixIndex:
    """A suffix array index over an integer sequence that ends with a unique sentinel.

    The *blocks* of a level are the substrings of ``2**level`` symbols that start at a multiple of
    that length. Suffixes are sorted by prefix doubling, which also ranks all substrings of each
    such length. Memory is therefore O(n log L), where L is the length of the longest repeat.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.size = size = len(symbols)
        # Per level: the suffix array range start of each substring and range width of each block.
        self._ranks: list[np.ndarray] = []
        self._widths: list[np.ndarray] = []
        suffixes = np.arange(size, dtype=np.int32)
        ranks = np.zeros(size, np.int32)
        slots, sort_keys = np.arange(size), symbols
        while len(slots):
            length = 1 << self.levels
            order = np.argsort(sort_keys)
            suffixes[slots] = tied = suffixes[slots][order]
            group_starts = np.flatnonzero(np.diff(sort_keys[order], prepend=-1))
            sizes = np.diff(group_starts, append=len(slots))
            ranks = ranks.copy()
            widths = np.ones(size, np.int32)
            ranks[tied], widths[tied] = np.repeat(
                slots[group_starts], sizes
            ), np.repeat(sizes, sizes)
            self._ranks.append(ranks)
            self._widths.append(widths[::length].copy())
            slots = slots[widths[tied] > 1]
            tied = suffixes[slots]
            sort_keys = ranks[tied].astype(np.int64) * size + ranks[tied + length]
        self._tree = WaveletTree(suffixes)

    @property
    def levels(self) -> int:
        """The number of levels. Every block in the last level is unique."""
        return len(self._ranks)

    def repeated_blocks(self, level: int) -> np.ndarray:
        """Return the start positions of the blocks that occur more than once."""
        return np.flatnonzero(self._widths[level] > 1) << level

    def next_occurrence(
        self, level: int, blocks: np.ndarray, min_start: np.ndarray
    ) -> np.ndarray:
        """Return each block's first occurrence at or after ``min_start``, or ``NOT_FOUND``."""
        low = self._ranks[level][blocks]
        return self._tree.successor(
            low, low + self._widths[level][blocks >> level], min_start
        )

    def common_after(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at two distinct positions."""
        lcp = np.zeros(len(first), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lcp += (ranks[first + lcp] == ranks[second + lcp]) * (1 << level)
        return lcp

    def common_before(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length just before two positions, ``first < second``."""
        start, distance = first, second - first
        for level, ranks in reversed(list(enumerate(self._ranks))):
            candidate = np.where(start >= 1 << level, start - (1 << level), start)
            start = np.where(
                ranks[candidate] == ranks[candidate + distance], candidate, start
            )
        return first - start
