"""Cluster verified matches from candidate buckets without enumerating the pairs in any bucket.

A *member* is a row with a ``bucket``, a ``node``, a ``weight`` representing its size, and two flags. Each member
flagged ``probes`` is compared with every ``indexed`` member of its bucket. Large buckets are split into tiles of
bounded weight. Tasks verify the tiles and return a spanning forest with the same connectivity as their matches.

A bucket of near-duplicates would still have quadratic cost, so matching runs in two passes. The first compares only
one block of probes with the whole bucket, which merges most of it into one connected component. In the second, only
members outside that component probe, since matches within it cannot change the result. No edge between components is
missed, provided that matching is symmetric: either node of a matching pair finds the other when it probes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.llm.tasks import Batches, rebatch_by_group
from casklake.operators.components import find_connected_components
from casklake.operators.frames import repartition_for_fanout
from casklake.sources.scratch import materialize, materialized, release

# Takes a batch of complete tiles and their start offsets, and yields the row indices of matching pairs.
Verifier = Callable[
    [pa.RecordBatch, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]

_BATCH_BYTES = 2**22


def find_candidate_buckets(members_df: DataFrame) -> DataFrame:
    """Materialize the members of buckets that have candidate pairs, with each bucket's probe and indexed weights."""
    weight_aggs = [
        F.sum(F.when(F.col(side), F.col("weight"))).alias(f"{side}_weight")
        for side in ("probes", "indexed")
    ]
    totals_df = members_df.groupBy("bucket").agg(
        *weight_aggs, F.count("*").alias("members")
    )
    with materialized(
        totals_df.filter(F.col("members") > 1).drop("members").dropna()
    ) as buckets_df:
        return materialize(members_df.join(buckets_df.hint("shuffle_hash"), "bucket"))


def cluster_matches(
    candidates_df: DataFrame,
    verify: Verifier,
    tile_weight: int,
    payload_df: DataFrame | None = None,
) -> DataFrame:
    """Cluster the matches in the output of :func:`find_candidate_buckets` into connected components.

    Returns an edge from each node ``high`` to its root ``low``. ``payload_df`` has one row of large columns per
    ``node``, and is joined only when members are verified.
    """

    def build_forest(members_df: DataFrame) -> DataFrame:
        return _build_spanning_forest(
            (
                members_df
                if payload_df is None
                else members_df.join(payload_df.hint("merge"), "node")
            ),
            verify,
            tile_weight,
        )

    first_block_columns = {
        "probes": F.col("probes") & (_block_id("probes", tile_weight) == 0),
        "probes_weight": F.lit(1),
    }
    components_df = find_connected_components(
        build_forest(candidates_df.withColumns(first_block_columns))
    )
    oversized_df = candidates_df.filter(F.col("probes_weight") > tile_weight)
    if oversized_df.isEmpty():
        return components_df
    pending_df = oversized_df.withColumn(
        "probes", F.col("probes") & (_block_id("probes", tile_weight) > 0)
    )
    remaining_df = _prune_largest_component_probes(
        pending_df.drop("probes_weight", "indexed_weight"), components_df
    )
    all_components_df = find_connected_components(
        components_df.union(build_forest(remaining_df))
    )
    release(components_df, remaining_df)
    return all_components_df


def _prune_largest_component_probes(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Disable probing for the largest component in each bucket and return the remaining candidate buckets.

    Components are ranked globally across buckets, so at most one node of a matching pair stops probing for the other.
    """
    roots_df = components_df.toDF("node", "root").hint("merge")
    sizes_df = components_df.groupBy(F.col("low").alias("root")).count()
    with_root_df = members_df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with materialized(sizes_df) as sizes_df:
        rank_key = F.struct(F.coalesce("count", F.lit(0)).alias("size"), "root")
        ranked_df = (
            with_root_df.join(sizes_df.hint("merge"), "root", "left")
            .withColumn("component", rank_key)
            .drop("root", "count")
        )
        ranked_df = materialize(ranked_df)
    with materialized(
        ranked_df.groupBy("bucket").agg(F.max("component").alias("largest"))
    ) as largest_df:
        should_probe = F.col("probes") & (F.col("component") != F.col("largest"))
        pruned_df = ranked_df.join(largest_df.hint("merge"), "bucket").withColumn(
            "probes", should_probe
        )
        with materialized(pruned_df.drop("component", "largest")) as pruned_df:
            release(ranked_df)
            return find_candidate_buckets(pruned_df)


def _block_count(side: str, tile_weight: int) -> Column:
    return F.ceil(F.col(f"{side}_weight") / tile_weight)


def _block_id(side: str, tile_weight: int) -> Column:
    return F.pmod(F.xxhash64("node"), _block_count(side, tile_weight))


def _build_spanning_forest(
    candidates_df: DataFrame, verify: Verifier, tile_weight: int
) -> DataFrame:
    """Verify each bucket as a grid of tiles and return a spanning forest of each tile's matches.

    Probes are replicated to every tile in their row, and indexed members to every tile in their column.
    """
    tile_row = _block_id("probes", tile_weight)
    tile_col = _block_id("indexed", tile_weight)
    num_rows = _block_count("probes", tile_weight)
    num_cols = _block_count("indexed", tile_weight)
    empty_array = F.array().cast("array<long>")
    row_tiles = F.when(
        F.col("probes"), F.sequence(tile_row * num_cols, (tile_row + 1) * num_cols - 1)
    ).otherwise(empty_array)
    col_tiles = F.when(
        F.col("indexed"), F.sequence(tile_col, num_rows * num_cols - 1, num_cols)
    ).otherwise(empty_array)
    tile = F.col("tile")
    role_flags = {
        "probes": F.col("probes") & (tile - tile % num_cols == tile_row * num_cols),
        "indexed": F.col("indexed") & (tile % num_cols == tile_col),
    }
    tiled_df = candidates_df.withColumn(
        "tile", F.explode(F.array_union(row_tiles, col_tiles))
    ).withColumns(role_flags)
    partitioned_df = repartition_for_fanout(
        tiled_df.drop("weight", "probes_weight", "indexed_weight"), "bucket", "tile"
    )
    node_type = candidates_df.schema["node"].dataType.simpleString()
    sorted_df = partitioned_df.sortWithinPartitions("bucket", "tile", "node")
    return sorted_df.mapInArrow(
        partial(_link_to_tile_roots, verify=verify),
        f"high {node_type}, low {node_type}",
    )


def _link_to_tile_roots(batches: Batches, verify: Verifier) -> Batches:
    """Link each non-root row to the first row of its connected component within the tile."""
    for tiles, offsets in rebatch_by_group(batches, ["bucket", "tile"], _BATCH_BYTES):
        roots = np.arange(len(tiles))
        for left, right in verify(tiles, offsets):
            _union_pairs(roots, left, right)
        child_indices = np.flatnonzero(roots != np.arange(len(tiles)))
        yield pa.record_batch(
            {
                "high": tiles["node"].take(child_indices),
                "low": tiles["node"].take(roots[child_indices]),
            }
        )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorized union-find in place: attach roots to smaller ones and compress paths until each pair shares a root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
