"""Hamming distance search using the general pigeonhole principle (Qin et al., "GPH", 2018).

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
d - m + 1. Two fingerprints within distance d are then within the threshold in at least one partition. This holds
for every such allocation, so each fingerprint uses the one that produces the fewest candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np

from casklake.llm.arrays import mix64

BITS = 64
# Number of bits per partition used to build histograms. Any remaining bits are assumed to be uniformly distributed.
COUNTED_BITS = 16
# Shuffling one row costs about as much as verifying this many candidates.
_ROW_COST = 100


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for uniform fingerprints. Larger inputs favor fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        radii = [
            (max_distance + 1 + index) // n_partitions - 1
            for index in range(n_partitions)
        ]
        n_probes = sum(_hamming_ball_size(width, radius) for radius in radii)
        return n_partitions * _ROW_COST + n_probes * (
            _ROW_COST + n_fingerprints / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[list[int]]:
    """Split the bits into evenly sized partitions, greedily adding the most correlated bit to each.

    ``cooccurrence`` counts the fingerprints that have both bits of each pair set. Weakly correlated bits end up
    together in selective partitions, which lets the threshold allocation skip the others.
    """
    joint_probabilities = cooccurrence / max(n_fingerprints, 1)
    covariance = joint_probabilities - np.outer(
        np.diag(joint_probabilities), np.diag(joint_probabilities)
    )
    std_products = np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))
    correlation = np.divide(
        np.abs(covariance),
        std_products,
        out=np.ones_like(std_products),
        where=std_products > 0,
    )
    unassigned, groups = list(range(BITS)), []
    for remaining_partitions in range(n_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_partitions):
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def count_by_partition(
    fingerprints: np.ndarray, partitions: Sequence[Sequence[int]]
) -> np.ndarray:
    """Return a histogram of the fingerprints over the first ``COUNTED_BITS`` bits of each partition."""
    return np.array(
        [
            np.bincount(
                _extract_counted_bits(fingerprints, bits), minlength=2**COUNTED_BITS
            )
            for bits in partitions
        ]
    )


class ProbePlan:
    """Selects the buckets each fingerprint probes, using the global histograms from :func:`count_by_partition`."""

    def __init__(
        self,
        partitions: Sequence[Sequence[int]],
        histograms: np.ndarray,
        max_distance: int,
    ):
        self._partitions = partitions
        self._max_distance = max_distance
        self._costs = [
            _build_cost_table(len(bits), histogram, max_distance)
            for bits, histogram in zip(partitions, histograms)
        ]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Compute the lowest-cost thresholds by dynamic programming, indexed by ``[partition, fingerprint]``.

        A threshold t uses t + 1 units from a budget of d + 1. ``min_costs[u]`` is the minimum cost of allocating
        u units to the partitions processed so far.
        """
        budget = self._max_distance + 1
        min_costs = np.full((budget + 1, len(fingerprints)), np.inf)
        min_costs[0] = 0
        choices = []
        for bits, cost_table in zip(self._partitions, self._costs):
            costs = cost_table[:, _extract_counted_bits(fingerprints, bits)]
            options = [
                min_costs[units::-1] + costs[: units + 1] for units in range(budget + 1)
            ]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_costs = np.array([option.min(axis=0) for option in options])

        remaining_budget = np.full(len(fingerprints), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.insert(
                0, choice[remaining_budget, np.arange(len(remaining_budget))]
            )
            remaining_budget = remaining_budget - allocations[0]
        return np.array(allocations) - 1

    def members(self, fingerprints: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return arrays of row indices, buckets, probe flags and indexed flags, with one entry per bucket membership."""
        memberships = []
        for partition_index, (bits, thresholds) in enumerate(
            zip(self._partitions, self.thresholds(fingerprints))
        ):
            masked_values = fingerprints & np.uint64(_build_bitmask(bits))
            for distance in range(thresholds.max(initial=0) + 1):
                flip_masks = np.fromiter(
                    map(_build_bitmask, combinations(bits, distance)), np.uint64
                )
                active_rows = np.flatnonzero((thresholds >= distance) | (distance == 0))
                rows = np.repeat(active_rows, len(flip_masks))
                buckets = mix64(
                    (masked_values[active_rows, None] ^ flip_masks).ravel()
                ) + np.uint64(partition_index)
                memberships.append(
                    (
                        rows,
                        buckets.view(np.int64),
                        thresholds[rows] >= 0,
                        np.full(len(rows), distance == 0),
                    )
                )
        return tuple(map(np.concatenate, zip(*memberships)))


def _build_cost_table(
    width: int, histogram: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the shuffle cost plus the expected candidate count, indexed by ``[threshold + 1, histogram bin]``."""
    counted_width = min(width, COUNTED_BITS)
    counts_by_distance = np.zeros((max_distance + 1, 2**counted_width))
    counts_by_distance[0] = histogram[: 2**counted_width]
    for bit in range(counted_width):
        counts_by_distance[1:] += counts_by_distance[
            :-1, np.arange(2**counted_width) ^ (1 << bit)
        ]

    uncounted_width = width - counted_width
    cost_table = np.zeros((max_distance + 2, 2**counted_width), np.float32)
    for threshold in range(max_distance + 1):
        probabilities = [
            _hamming_ball_size(uncounted_width, threshold - distance)
            / 2**uncounted_width
            for distance in range(max_distance + 1)
        ]
        cost_table[threshold + 1] = _ROW_COST * _hamming_ball_size(
            width, threshold
        ) + np.dot(probabilities, counts_by_distance)
    return cost_table


def _extract_counted_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position
        for position, bit in enumerate(bits[:COUNTED_BITS])
    ).astype(np.intp)


def _hamming_ball_size(width: int, radius: int) -> int:
    """Return the number of ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _build_bitmask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)
