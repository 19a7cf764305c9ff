"""MinHash LSH candidate generation for shingle sets, with exact Jaccard verification."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from casklake.llm.arrays import GOLDEN_GAMMA, mix64
from casklake.llm.tasks import split_lists

# Tiles with up to this many sets are compared pairwise. For larger tiles, matrix multiplication is cheaper.
_SMALL_TILE_SETS = 6
_SHINGLE_BATCH_SIZE = 2048
# Prevents floating-point error from rejecting pairs exactly at the similarity threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters. Two sets collide if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float = 0.99, max_hashes: int = 48
    ) -> LshBanding:
        """Choose the most rows per band that achieve ``recall`` for pairs at or above ``similarity``.

        More rows per band reduce false positives but require more bands.
        """
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must be in (0, 1], and recall in (0, 1)")

        def build_banding(rows: int) -> LshBanding:
            probability = max(similarity**rows, 1 / 2**64)
            return cls(
                (
                    1
                    if probability == 1
                    else math.ceil(math.log1p(-recall) / math.log1p(-probability))
                ),
                rows,
            )

        candidates = map(build_banding, range(max_hashes, 0, -1))
        within_budget = (
            banding
            for banding in candidates
            if banding.bands * banding.rows <= max_hashes
        )
        return next(within_budget, build_banding(1))

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute an LSH bucket key per set and band from the concatenated shingle hashes of non-empty sets."""
        starts = np.cumsum(sizes) - sizes
        multipliers = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ) | np.uint64(1)
        keys = np.zeros((self.bands, len(sizes)), np.uint64)
        for band_keys, band_multipliers in zip(
            keys, multipliers.reshape(self.bands, self.rows)
        ):
            for multiplier in band_multipliers:
                band_keys[:] = mix64(
                    band_keys + np.minimum.reduceat(shingles * multiplier, starts)
                )
        return keys.T.astype(np.int64)


def find_similar_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row pairs in each tile whose distinct ``shingles`` meet the Jaccard similarity ``threshold``."""
    sets = split_lists(tiles["shingles"])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    is_probe, is_indexed = (
        tiles[side].to_numpy(zero_copy_only=False) for side in ("probes", "indexed")
    )

    def meets_threshold(
        left: np.ndarray, right: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return (
            overlap
            >= threshold * (sizes[left] + sizes[right] - overlap) - _ROUNDING_TOLERANCE
        )

    pair_overlaps = []
    for start, end in pairwise(bounds.tolist()):
        if end - start <= _SMALL_TILE_SETS:
            members = [(row, set(sets[row].tolist())) for row in range(start, end)]
            pair_overlaps += [
                (left, right, len(a & b))
                for (left, a), (right, b) in combinations(members, 2)
            ]
        else:
            left, right = np.flatnonzero(is_probe[start:end]), np.flatnonzero(
                is_indexed[start:end]
            )
            overlaps = _count_shared_shingles(sets[start:end], left, right)
            rows, columns = np.nonzero(
                meets_threshold(left[:, None] + start, right + start, overlaps)
            )
            yield left[rows] + start, right[columns] + start
    left, right, overlap = np.array(pair_overlaps, np.intp).reshape(-1, 3).T
    is_match = meets_threshold(left, right, overlap)
    yield left[is_match], right[is_match]


def _count_shared_shingles(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of ``left`` and ``right`` sets, skipping shingles unique to one set."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_boundary = np.r_[True, np.diff(shingles[order]) != 0, True]
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)))
    for batch_start in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _SHINGLE_BATCH_SIZE])
        )
        incidence_matrix = np.zeros(
            (len(sets), columns[batch][-1] + 1 - batch_start), np.float32
        )
        incidence_matrix[set_indices[batch], columns[batch] - batch_start] = 1
        overlaps += incidence_matrix[left] @ incidence_matrix[right].T
    return overlaps
