"""Tests for the scan counts and output of invoice line deduplication, using synthetic sales data."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from casklake.operators.frames import create_small_df
from casklake.quality.duplicates import publish_deduplicated_lines
from casklake.sources.scratch import materialize
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    collect_sorted_rows,
    count_input_rows,
    settings,
)

UNIQUE_LINES = [(f"N{i}", 1.0) for i in range(2_000)]


def materialize_lines(spark, lines: list[tuple]) -> DataFrame:
    return materialize(
        create_small_df(spark, lines, "invoice_number string, amount double")
    )


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "unique"), str(tmp_path / "quarantine")


@pytest.mark.parametrize(
    ("number", "rows", "scans"), [("A", 2, 3), ("A", 500, 4), (None, 500, 4)]
)
def test_duplicate_and_null_key_rows_share_scan_and_are_materialized_only_if_few(
    spark, folders, number, rows, scans
):
    lines = [
        *UNIQUE_LINES,
        *[(number, 1.0)] * rows,
        ("B", 1.0),
        ("B", 2.0),
        (None, 3.0),
    ]
    sales_df = materialize_lines(spark, lines)
    assert (
        round(
            count_input_rows(
                spark, lambda: publish_deduplicated_lines(sales_df, *folders)
            )
            / len(lines),
            1,
        )
        <= scans
    )


@pytest.mark.parametrize(
    "session", [{}, CLUSTER_LIKE_SETTINGS], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize(
    "single", [UNIQUE_LINES, []], ids=["few doubtful rows", "only doubtful rows"]
)
def test_counts_exact_duplicates_and_quarantines_invalid_rows_unchanged(
    spark, folders, session, single
):
    null_key_lines = [(None, None), (None, 1.0), (None, 1.0)]
    conflicting_lines = [("B", -0.0), ("B", -0.0), ("B", None)]
    sales_df = materialize_lines(
        spark,
        [
            *single,
            ("", None),
            ("", None),
            ("b", 1.0),
            ("B ", 1.0),
            *null_key_lines,
            *conflicting_lines,
        ],
    )
    with settings(spark, session):
        deduplicated_df = publish_deduplicated_lines(sales_df, *folders)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        [*((*line, 1) for line in single), ("", None, 2), ("b", 1.0, 1), ("B ", 1.0, 1)]
    )
    expected_quarantined = [(*line, "missing") for line in null_key_lines] + [
        (*line, "conflicting") for line in conflicting_lines
    ]
    assert repr(collect_sorted_rows(spark.read.parquet(folders[1]))) == repr(
        collect_sorted_rows(expected_quarantined)
    )
    assert sales_df.count() == len(single) + 10


@pytest.mark.parametrize("lines", [[], [(None, 1.0)]], ids=["no rows", "no numbers"])
def test_sales_without_invoice_numbers_produce_empty_table(spark, folders, lines):
    assert (
        publish_deduplicated_lines(materialize_lines(spark, lines), *folders).count()
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(folders[1])) == [
        (*line, "missing") for line in lines
    ]


def test_statically_empty_input_writes_empty_output_and_quarantine(spark, folders):
    publish_deduplicated_lines(
        materialize_lines(spark, UNIQUE_LINES).limit(0), *folders
    )
    assert [spark.read.parquet(path).count() for path in folders] == [0, 0]
