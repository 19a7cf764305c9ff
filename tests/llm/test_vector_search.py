from __future__ import annotations

import math
import random
from operator import mul

import numpy as np
import pytest

from casklake.llm import queries
from casklake.llm.vector_search import (
    ColumnarVectorBlock,
    find_pairs_above_threshold,
    quantize,
    find_top_inner_products,
)
from casklake.operators.frames import create_small_df
from tests.support import assert_matches_sql, assert_same_rows, get_query_plan


def brute_force(vectors: dict, query_ids: list, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(map(mul, vectors[query_id], vectors[candidate_id])), candidate_id)
            for candidate_id in vectors
            if candidate_id != query_id
        ]
        results += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("kind", "draw", "block_values"),
    [
        ("long", lambda rng: rng.randint(-2, 2), 2**21),
        ("long", lambda rng: rng.randint(-9, 9), 15_000),
        ("long", lambda rng: 2**28 + rng.randint(-3, 3), 2**21),
        ("double", lambda rng: rng.gauss(0, 1), 2**21),
    ],
    ids=["many ties", "many blocks", "beyond doubles", "fractions"],
)
def test_top_k_matches_brute_force(spark, kind, draw, block_values):
    rng = random.Random(1)
    vectors = {vec_id: [draw(rng) for _ in range(37)] for vec_id in range(1500)}
    vectors |= dict.fromkeys(range(0, 1500, 3), vectors[0])
    vectors_df = create_small_df(
        spark, vectors.items(), f"vec_id long, embedding array<{kind}>"
    )
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id % 100 = 0"), vectors_df, 7, block_values=block_values
    )
    assert_same_rows(result_df, brute_force(vectors, list(range(0, 1500, 100)), 7))
    assert "Cartesian" not in get_query_plan(
        result_df
    ) and "NestedLoop" not in get_query_plan(result_df)


def test_prunes_candidates_below_threshold_before_reading_remaining_dimensions():
    values = np.zeros((48, 100))
    values[0], values[40] = np.arange(100), 1
    candidates = ColumnarVectorBlock(np.arange(100), values)
    query = ColumnarVectorBlock(np.arange(1), values[:, [99]])
    values[16:, :98] = np.inf
    _, matches, scores = find_pairs_above_threshold(
        query, candidates, np.array([99.0 * 98])
    )
    assert (matches.tolist(), scores.tolist()) == ([98, 99], [99 * 98 + 1, 99 * 99 + 1])


def test_drops_invalid_vectors_pads_short_vectors_and_deduplicates(spark):
    rows = [
        (1, [1.0, 0.5]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, None),
        (None, [9.0]),
        (9, [-0.01, 0.0]),
    ]
    rows += [(5, [1.0, None]), (6, [math.nan]), (7, [-math.inf]), (8, [1e30])]
    vectors_df = create_small_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).selectExpr("*", "'x' AS score", "1 AS rank")
    vectors_df = vectors_df.withColumn("embedding", quantize(vectors_df.embedding, 4))
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id IN (1, 5)"), vectors_df, 9
    )
    assert_same_rows(result_df, [(1, 1, 2, 8), (1, 2, 3, 0), (1, 3, 9, -4)])
    assert_same_rows(
        find_top_inner_products(
            vectors_df.filter("vec_id = 1"), vectors_df, 1, skip_own_id=False
        ),
        [(1, 1, 1, 20)],
    )
    assert (
        find_top_inner_products(vectors_df, vectors_df.limit(0), 3).isEmpty()
        and find_top_inner_products(vectors_df.limit(0), vectors_df, 3).isEmpty()
    )


def test_self_join_on_local_dataframe_preserves_vector_components(spark):
    rows = [(vec_id, [float(vec_id)] * 200) for vec_id in range(1, 301)]
    vectors_df = create_small_df(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = vectors_df.withColumn("embedding", quantize(vectors_df.embedding, 1))
    result_df = find_top_inner_products(vectors_df, vectors_df, 1, skip_own_id=False)
    assert_same_rows(
        result_df, [(vec_id, 1, 300, vec_id * 300 * 200) for vec_id, _ in rows]
    )


def test_nearest_vectors_query_matches_plain_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir), "nearest_vectors", sample_dir
    )
