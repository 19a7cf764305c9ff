"""A run-length compressed Burrows-Wheeler transform (BWT) index over the part of a corpus processed by one task.

The index follows Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space" (2020), and its matching statistics follow Boucher et al., "PHONI" (2021).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Symbols are byte values plus 2, reserving 1 as the text terminator and 0 as padding after the last text.
_END_SYMBOL = 1
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


class RunLengthIndex:
    """The run-length BWT of a collection of non-empty ``texts``, with multiplicities given by ``copies``.

    Each row is one suffix of one copy, in sorted order. Duplicates only lengthen the runs, so a text that occurs
    a billion times costs no more than one that occurs once. The index stores a few integers per run and retains
    neither the texts nor their suffix array.

    ``starts`` holds the offset of each text in the array returned by :meth:`matching_statistics`.
    """

    def __init__(self, texts: Sequence[bytes], copies: np.ndarray):
        self._lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self._ends = np.cumsum(self._lengths + 1) - 1
        self.starts = self._ends - self._lengths
        symbols = np.frombuffer(b" ".join([*texts, b""]), np.uint8) + np.uint16(2)
        symbols[self._ends] = _END_SYMBOL

        suffixes = build_suffix_array(symbols)
        rows = np.r_[0, np.cumsum(np.repeat(copies, self._lengths + 1)[suffixes])]
        bwt = symbols[suffixes - 1]
        bounds = np.r_[0, np.flatnonzero(bwt[1:] != bwt[:-1]) + 1, len(symbols)]
        self._run_rows = rows[bounds]
        # Suffixes that start with a text terminator sort before all others.
        self._end_rows = rows[np.argsort(suffixes[: len(texts)])]

        # LF mapping (one step backward in the text) moves each run as a contiguous block to its position in this order.
        order = np.argsort(bwt[bounds[:-1]], kind="stable")
        run_lengths = np.diff(self._run_rows)[order]
        self._targets, self._above, self._below = np.zeros((3, len(order)), np.int64)
        self._targets[order] = np.cumsum(run_lengths) - run_lengths

        # Only rows at run boundaries get new neighbours under LF mapping, so only their suffixes are sampled.
        first_samples = suffixes[bounds[:-1]]
        last_samples = suffixes[bounds[1:] - 1]
        lcp = _common_prefix_lengths(
            symbols, last_samples[order[:-1]] - 1, first_samples[order[1:]] - 1
        )
        self._below[order[:-1]], self._above[order[1:]] = lcp, lcp

    @property
    def runs(self) -> int:
        return len(self._targets)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        All texts are traversed backward through the index together. A suffix has its longest common prefix (LCP) with
        the row above or below it. Within a run, LF mapping keeps these rows adjacent and their LCP grows by one.
        """
        longest_first = np.argsort(-self._lengths)
        row = self._end_rows[longest_first]
        position = self._ends[longest_first]
        lcp_above = lcp_below = np.zeros(len(row), np.int64)
        statistics = np.zeros(self._ends[-1] + 1, np.int32)
        for n_active in len(row) - np.cumsum(np.bincount(self._lengths))[:-1]:
            row = row[:n_active]
            position = position[:n_active] - 1
            run = np.searchsorted(self._run_rows, row, side="right") - 1
            offset = row - self._run_rows[run]
            lcp_above = np.where(
                offset == 0, self._above[run], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                row + 1 == self._run_rows[run + 1],
                self._below[run],
                lcp_below[:n_active] + 1,
            )
            row = self._targets[run] + offset
            statistics[position] = np.maximum(lcp_above, lcp_below)
        return statistics


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of positive 9-bit symbols by prefix doubling, re-sorting only tied suffixes."""
    size = len(symbols)
    padded = np.r_[symbols, np.zeros(_SYMBOLS_PER_KEY, np.int64)]
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]

    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    slots = np.arange(size)
    suffixes = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(slots):
        sort_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of positions, stopping at the end of either text."""
    lengths = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    while len(pairs):
        symbol = symbols[left]
        matching = np.flatnonzero((symbol == symbols[right]) & (symbol != _END_SYMBOL))
        pairs = pairs[matching]
        left = left[matching] + 1
        right = right[matching] + 1
        lengths[pairs] += 1
    return lengths
