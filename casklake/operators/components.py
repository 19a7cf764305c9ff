"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of
n nodes converges in about log n iterations, and the edge count never grows. Each edge is a row with two
node columns, ``high`` and ``low``.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.operators.joins import fits_broadcast, join_lookup
from casklake.sources.scratch import materialize, materialized, release


def group_by_shared_keys(
    df: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Group nodes that are directly or transitively connected by a shared key.

    Returns ``node_col`` and ``root``, the smallest node in the component, for every non-root node.
    Each node gets an edge only to the smallest node of each key, which avoids generating all pairs.
    """
    node_bounds = df.groupBy(*key_cols).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("high")
    )
    shared_keys = node_bounds.filter(F.col("low") != F.col("high")).drop("high")
    edges = join_lookup(df, shared_keys, key_cols).select(
        F.col(node_col).alias("high"), "low"
    )
    return find_connected_components(edges).select(
        F.col("high").alias(node_col), F.col("low").alias("root")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized edge list mapping each node to its root, the smallest node in its component.

    Roots have no row of their own. Input edges must satisfy ``high >= low``.
    """
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    # The edge count never grows, so one broadcast size check covers all iterations.
    can_broadcast = fits_broadcast(edges)
    while not _has_converged(edges):
        previous_edges = edges
        edges = _contract_edges(edges, can_broadcast)
        release(previous_edges)
    return edges


def _contract_edges(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Repoint each ``low`` to its minimum neighbour, then connect each node and its lower neighbours to their minimum."""
    with ExitStack() as stack:

        def materialize_if_large(df: DataFrame) -> DataFrame:
            return df if can_broadcast else stack.enter_context(materialized(df))

        def with_min_neighbour(df: DataFrame, node_col: str) -> DataFrame:
            min_neighbours = materialize_if_large(
                df.groupBy(F.col("high").alias(node_col)).agg(
                    F.min("low").alias("lowest")
                )
            )
            return (
                df.join(F.broadcast(min_neighbours), node_col, "left")
                if can_broadcast
                else join_lookup(df, min_neighbours, [node_col], "left")
            )

        large_star = materialize_if_large(
            with_min_neighbour(edges, "low").select(
                "high", F.coalesce("lowest", "low").alias("low")
            )
        )
        high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        small_star = with_min_neighbour(large_star, "high").select(
            high.alias("high"), F.col("lowest").alias("low")
        )
        return materialize(small_star.distinct())


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a lower neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()
