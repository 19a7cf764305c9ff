"""Test every operator and stage with nulls, duplicates, long texts, empty tables and conflicting column names."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

from casklake.llm import (
    decontamination,
    line_dedup,
    passage_dedup,
    piece_encoding,
    repeated_bytes,
    simhash,
    toxicity,
)
from casklake.llm.token_counts import WordPieceVocabulary, count_tokens
from casklake.operators.frames import create_small_df
from corpus_pipeline import STAGES
from tests.llm.texts import random_text
from tests.support import CLUSTER_LIKE_SETTINGS, settings

RNG = random.Random(11)
TWICE, COPIED, ONE, OTHER = (
    f"{random_text(RNG, 60)}\n{random_text(RNG, 60)}" for _ in range(4)
)
LONG_TEXT = random_text(RNG, 70_000)
ROWS = [(1, TWICE), (1, TWICE), (None, COPIED), (9, COPIED), (2, ONE), (2, OTHER)]
ROWS += [(3, None), (4, ""), (None, None), (-5, LONG_TEXT)]
CONFLICTING_COLUMNS = [
    "key",
    "carried",
    "record",
    "found",
    "chunk",
    "rank",
    "node",
    "bucket",
    "hash",
    "column_0",
    "odd.`name`",
]
RESULT_COLUMNS = ["spans", "SCORE", "ids", "n_words", "n_lines", "kept"]

# Expected diff for each operator: the (doc_id, text) pairs removed from the input, and their replacements.
TRANSFORM_CASES = {
    "repeated_bytes": (
        [(1, TWICE), (1, TWICE), (None, COPIED), (9, COPIED)],
        [(1, ""), (1, ""), (None, ""), (9, "")],
    ),
    "repeated_passages": ([(None, COPIED)], [(None, "")]),
    "repeated_chunks": ([(None, COPIED)], [(None, "")]),
    "encode": ([], []),
    "contamination": ([], []),
    "token_counts": ([], []),
    "scores": ([], []),
    "toxicity": ([], []),
    "line_dedup": ([(None, COPIED)], []),
    "simhash_near_dedup": ([(1, TWICE), (None, COPIED), (4, ""), (None, None)], []),
    "decontamination": ([], []),
}


@pytest.fixture(scope="module")
def docs(spark):
    base_df = create_small_df(spark, ROWS, "doc_id long, text string").coalesce(3)
    null_columns = [
        F.lit(None).cast("string").alias("lang"),
        F.lit(None).cast("long").alias("n_chars"),
    ]
    return base_df.select(
        "*",
        *null_columns,
        *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS + RESULT_COLUMNS),
    )


@pytest.fixture(scope="module")
def outcomes(spark, docs, piece_model, data_root) -> dict[str, Future]:
    """Run the operators in a thread pool. Each future holds the output rows and schemas for full and empty input."""
    benchmark_df = create_small_df(
        spark, [(1, "no such words")], "item_id long, text string"
    )
    operators = {
        "repeated_bytes": repeated_bytes.remove_repeated_bytes,
        "repeated_passages": passage_dedup.remove_repeated_passages,
        "repeated_chunks": line_dedup.remove_repeated_chunks,
        "groups": simhash.near_duplicate_groups,
        "encode": partial(piece_encoding.encode, model=piece_model),
        "contamination": partial(
            decontamination.find_contamination, benchmark=benchmark_df
        ),
        "token_counts": partial(
            count_tokens, vocabulary=WordPieceVocabulary.from_marked(["ka"])
        ),
        "scores": partial(
            toxicity.score_toxicity, model=toxicity.ToxicityModel({}, ())
        ),
        **{
            name: partial(stage, spark, sf_dir=str(data_root / "sf0.001"))
            for name, stage in STAGES
        },
    }

    def run_operator(name: str) -> tuple:
        result_df = operators[name](docs)
        empty_result_df = operators[name](docs.limit(0))
        return (
            result_df.collect(),
            empty_result_df.collect(),
            result_df.dtypes,
            empty_result_df.dtypes,
        )

    with settings(spark, CLUSTER_LIKE_SETTINGS), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_operator, name) for name in operators}


@pytest.mark.parametrize("name", TRANSFORM_CASES)
def test_transforms_edge_case_rows_and_preserves_passthrough_columns(outcomes, name):
    rows, _, dtypes, _ = outcomes[name].result()
    removed_rows, added_rows = TRANSFORM_CASES[name]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS) - Counter(
        removed_rows
    ) + Counter(added_rows)
    assert all(row[column] == "mine" for row in rows for column in CONFLICTING_COLUMNS)
    assert len({column.lower() for column, _ in dtypes}) == len(dtypes)


@pytest.mark.parametrize("name", [*TRANSFORM_CASES, "groups", "sentencepiece"])
def test_empty_input_returns_no_rows_with_same_output_schema(outcomes, name):
    _, rows, dtypes, empty_dtypes = outcomes[name].result()
    assert (rows, empty_dtypes) == ([], dtypes)


def test_all_stages_except_last_preserve_input_schema(outcomes, docs):
    assert all(outcomes[name].result()[2] == docs.dtypes for name, _ in STAGES[:-1])
    assert [row.round_trip for row in outcomes["sentencepiece"].result()[0]] == [
        True
    ] * len(ROWS)


def test_null_doc_id_is_grouped_but_never_used_as_component_id(outcomes):
    expected = [
        (1, 1),
        (1, 1),
        (None, 9),
        (9, 9),
        (2, 2),
        (2, 2),
        (3, 3),
        (4, 3),
        (None, 3),
        (-5, -5),
    ]
    assert Counter(
        (row.doc_id, row.component_id) for row in outcomes["groups"].result()[0]
    ) == Counter(expected)
