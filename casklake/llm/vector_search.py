"""Exact top-k inner product search, using branch and bound over vectors in a columnar layout.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is one unit of
work. Within a block, candidates are stored one row per dimension (Kuffo et al., "PDX", 2025), and scores accumulate
a few dimensions at a time. By the Cauchy-Schwarz inequality, the remaining dimensions add at most the product of
the residual norms, so a candidate whose upper bound cannot beat a query's k-th best score is pruned, and the
remaining candidates are compacted. Each pair of blocks emits at most k rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from casklake.llm.arrays import expand_counts
from casklake.operators.frames import evaluate_once, repartition_for_fanout
from casklake.operators.ranking import top_k_per_group
from casklake.sources.scratch import materialize

_DIMENSIONS_PER_STEP = 16
_QUERIES_PER_SCAN = 128
_CANDIDATES_PER_SCAN = 512
# Once fewer than this fraction of pairs remain, scoring them individually is cheaper than a matrix product.
_SPARSE_THRESHOLD = 1 / 32
# Widens the bounds by more than the rounding error of their square roots.
_TOLERANCE_FACTOR = 1 + 1e-9
# Below this squared norm, the difference of any two integer scores fits into 64 bits.
_MAX_INTEGER_MAGNITUDE = 2**62
_MAX_EXACT_DOUBLE = 2**53


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x), or to null if the result is non-finite or too large for a long."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < float(_MAX_INTEGER_MAGNITUDE), F.floor(scaled))

    return F.transform(vector, quantize_component)


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_values: int = 2**21,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller ``vec_id``.
    Scores are exact longs if both embeddings hold integers, and doubles otherwise. A block holds about
    ``block_values`` components.

    A row is dropped if its id, its vector or a component is null, if its norm is not finite, or if it is an
    integer vector with a norm of 2**31 or more, whose scores could overflow. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Shorter vectors are zero-padded. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    inputs = [df.select("vec_id", "embedding") for df in (queries, candidates)]
    all_integral = all(
        isinstance(df.schema[1].dataType.elementType, IntegralType) for df in inputs
    )
    score_type = "long" if all_integral else "double"
    # Materialize sequentially: on local data, Spark's evaluation of a lambda shared by both inputs is not thread-safe.
    queries, candidates = (
        materialize(_prepare_vectors(df, score_type)) for df in inputs
    )

    (n_queries, n_query_blocks), (_, n_candidate_blocks) = (
        _count_rows_and_blocks(df, block_values) for df in (queries, candidates)
    )
    # Use idle cores by adding query blocks. Extra candidate blocks would each have to rebuild their pruning thresholds.
    cores_per_block = spark.sparkContext.defaultParallelism // n_candidate_blocks
    n_query_blocks = max(
        n_query_blocks, min(cores_per_block, n_queries // _QUERIES_PER_SCAN)
    )

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_blocks(
            query_rows, candidate_rows.sort_by("vec_id"), k, skip_own_id
        )

    block_keys = ["query_block", "candidate_block"]
    left = repartition_for_fanout(
        _replicate_across_blocks(
            queries, block_keys[0], n_query_blocks, block_keys[1], n_candidate_blocks
        ),
        *block_keys,
    ).groupBy(*block_keys)
    right = repartition_for_fanout(
        _replicate_across_blocks(
            candidates, block_keys[1], n_candidate_blocks, block_keys[0], n_query_blocks
        ),
        *block_keys,
    ).groupBy(*block_keys)
    block_top_k = left.cogroup(right).applyInArrow(
        search_block_pair, f"query_id long, vec_id long, score {score_type}"
    )
    top_k = top_k_per_group(block_top_k, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, component_type: str) -> DataFrame:
    vector = evaluate_once(F.col("embedding").cast(f"array<{component_type}>")).alias(
        "embedding"
    )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    max_squared_norm = (
        float(_MAX_INTEGER_MAGNITUDE) if component_type == "long" else math.inf
    )
    valid_vectors = df.select(F.col("vec_id").cast("long"), vector).filter(
        F.isnotnull("vec_id") & (squared_norm < max_squared_norm)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _count_rows_and_blocks(df: DataFrame, block_values: int) -> tuple[int, int]:
    """Return the row count and the number of blocks needed to hold the rows."""
    row_count, n_dims = df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return row_count, max(1, math.ceil(row_count * (n_dims or 1) / block_values))


def _replicate_across_blocks(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Assign each row to a block by hashing its id, and replicate it for every block of the other input."""
    other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    return df.select(
        "*",
        F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int").alias(block_col),
        other_block_ids.alias(other_block_col),
    )


def _search_blocks(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the top ``k`` candidates per query for one pair of blocks. Candidates must be sorted by id."""
    score_type = query_rows.schema.field("embedding").type.value_type
    n_dims = max(
        pc.max(pc.list_value_length(rows["embedding"])).as_py() or 1
        for rows in (query_rows, candidate_rows)
    )
    queries = ColumnarVectorBlock.read(query_rows, n_dims)
    candidates = ColumnarVectorBlock.read(candidate_rows, n_dims)
    if queries.greatest_norm * candidates.greatest_norm < _MAX_EXACT_DOUBLE:
        # Doubles multiply much faster than integers, and represent scores in this range exactly.
        queries.values, candidates.values = queries.values.astype(
            float
        ), candidates.values.astype(float)

    results = [(queries.ids[:0], queries.ids[:0], queries.values[0, :0])]
    for start in range(0, len(queries.ids), _QUERIES_PER_SCAN):
        results.append(
            _scan_top_k(
                queries[start : start + _QUERIES_PER_SCAN], candidates, k, skip_own_id
            )
        )
    query_ids, candidate_ids, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": candidate_ids,
            "score": pa.array(scores).cast(score_type),
        }
    )


def _scan_top_k(
    queries: ColumnarVectorBlock,
    candidates: ColumnarVectorBlock,
    k: int,
    skip_own_id: bool,
) -> tuple[np.ndarray, ...]:
    """Scan the candidates in batches, raising each query's pruning threshold to its k-th best score so far."""
    dtype = queries.values.dtype
    thresholds = np.full(
        len(queries.ids), -np.inf if dtype == float else -_MAX_INTEGER_MAGNITUDE, dtype
    )
    query_idx = np.empty(0, np.intp)
    candidate_ids = np.empty(0, np.int64)
    scores = np.empty(0, dtype)
    for start in range(0, len(candidates.ids), _CANDIDATES_PER_SCAN):
        batch = candidates[start : start + _CANDIDATES_PER_SCAN]
        hit_query_idx, hit_candidate_idx, hit_scores = find_pairs_above_threshold(
            queries, batch, thresholds
        )
        eligible = (
            queries.ids[hit_query_idx] != batch.ids[hit_candidate_idx]
            if skip_own_id
            else slice(None)
        )
        query_idx = np.r_[query_idx, hit_query_idx[eligible]]
        candidate_ids = np.r_[candidate_ids, batch.ids[hit_candidate_idx[eligible]]]
        scores = np.r_[scores, hit_scores[eligible]]
        order = np.lexsort((candidate_ids, -scores, query_idx))
        _, ranks = expand_counts(np.bincount(query_idx))
        top_k = order[ranks < k]
        kth_best = order[ranks == k - 1]
        thresholds[query_idx[kth_best]] = scores[kth_best]
        query_idx = query_idx[top_k]
        candidate_ids = candidate_ids[top_k]
        scores = scores[top_k]
    return queries.ids[query_idx], candidate_ids, scores


class ColumnarVectorBlock:
    """Vectors stored as ``values[dimension, vector]``. ``remains[step, vector]`` is the residual norm after each step."""

    def __init__(
        self, ids: np.ndarray, values: np.ndarray, norms: np.ndarray | None = None
    ):
        if norms is None:
            squared_norms = np.add.reduceat(
                np.square(values, dtype=float),
                range(0, len(values), _DIMENSIONS_PER_STEP),
            )
            norms = (
                np.sqrt(
                    np.cumsum(
                        np.r_[np.zeros((1, len(ids))), squared_norms[::-1]], axis=0
                    )[::-1]
                )
                * _TOLERANCE_FACTOR
            )
        self.ids = ids
        self.values = values
        self._norms = norms
        self.remains = norms[1:]

    @classmethod
    def read(cls, rows: pa.Table, n_dims: int) -> ColumnarVectorBlock:
        vectors = rows["embedding"].combine_chunks()
        components = vectors.flatten().to_numpy()
        padded = np.zeros((len(rows), n_dims), components.dtype)
        padded[
            np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = components
        return cls(rows["vec_id"].to_numpy(), np.ascontiguousarray(padded.T))

    @property
    def greatest_norm(self) -> float:
        return self._norms[0].max(initial=0)

    def __getitem__(self, index: slice) -> ColumnarVectorBlock:
        return ColumnarVectorBlock(
            self.ids[index], self.values[:, index], self._norms[:, index]
        )

    def dimensions(self, step: int) -> np.ndarray:
        return self.values[
            step * _DIMENSIONS_PER_STEP : (step + 1) * _DIMENSIONS_PER_STEP
        ]


def find_pairs_above_threshold(
    queries: ColumnarVectorBlock,
    candidates: ColumnarVectorBlock,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and score of every pair that exceeds its query's threshold."""
    steps = iter(range(len(queries.remains)))
    active_idx = np.arange(len(candidates.ids))
    scores = np.zeros((len(thresholds), len(active_idx)), thresholds.dtype)
    for step in steps:
        scores += (
            queries.dimensions(step).T @ candidates.dimensions(step)[:, active_idx]
        )
        pair_mask = (
            np.outer(queries.remains[step], candidates.remains[step, active_idx])
            > thresholds[:, None] - scores
        )
        if np.count_nonzero(pair_mask) <= _SPARSE_THRESHOLD * pair_mask.size:
            break
        candidate_mask = pair_mask.any(axis=0)
        if not candidate_mask.all():
            active_idx = active_idx[candidate_mask]
            scores = scores[:, candidate_mask]
            pair_mask = pair_mask[:, candidate_mask]

    query_idx, column_idx = np.nonzero(pair_mask)
    candidate_idx = active_idx[column_idx]
    scores = scores[query_idx, column_idx]
    for step in steps:
        scores += np.einsum(
            "dp,dp->p",
            queries.dimensions(step)[:, query_idx],
            candidates.dimensions(step)[:, candidate_idx],
        )
        pair_mask = (
            queries.remains[step, query_idx] * candidates.remains[step, candidate_idx]
            > thresholds[query_idx] - scores
        )
        query_idx = query_idx[pair_mask]
        candidate_idx = candidate_idx[pair_mask]
        scores = scores[pair_mask]
    return query_idx, candidate_idx, scores
