"""Array arithmetic that several operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, in which every bit moves every other."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values, in about log2(width) passes."""
    hashes = values.astype(np.uint64)
    for step in _doubling_steps(width):
        left = (hashes[:-step] + GOLDEN_GAMMA) * _MULTIPLIERS[0]
        left ^= left >> 32
        left += hashes[step:]
        hashes = left
    return hashes * _MULTIPLIERS[1]


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the position of the first that is least in its upper half."""
    tagged = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        tagged = np.minimum(tagged[:-step], tagged[step:])
    return (tagged & 0xFFFFFFFF).view(np.int64)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each position of ``counts`` as often as it says, and beside it the numbers from 0 to that count less one."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true flags starts, and where it has ended."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of consecutive items. The sizes in a run, without its last, add up to less than ``limit``."""
    loads = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(loads, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step
