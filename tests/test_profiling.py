"""Test that exact profiling supports arbitrary schemas and matches pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from casklake.profiling import exact, sketches
from casklake.sources.text_files import read_headered_csv
from tests.support import assert_same_rows, collect_sorted_rows, write_files

CSV = "No. of `cases`,Sale (Dollars),Store\n4,1.5,b\n1,,a\n3,2.25,\n2,99.0,b\n"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("csv"), {"sample.csv": CSV})


@pytest.fixture(scope="module")
def table(spark, folder):
    return read_headered_csv(spark, folder, infer_types=True)


def test_numeric_summary_matches_pandas(table, folder):
    expected = pd.read_csv(f"{folder}/sample.csv").describe().transpose()
    assert_same_rows(
        exact.numeric_summary({"sample": table}).drop("table_name"),
        expected.itertuples(),
    )


def test_numeric_summary_is_empty_without_numeric_columns(table):
    assert exact.numeric_summary({"sample": table.select("Store")}).count() == 0


def test_column_summary_follows_schema_order(table):
    assert collect_sorted_rows(exact.column_summary({"sample": table})) == [
        ("sample", "No. of `cases`", 1, "int", 4, 3, 4),
        ("sample", "Sale (Dollars)", 2, "double", 4, 3, 3),
        ("sample", "Store", 3, "string", 4, 3, 3),
    ]


def test_value_counts_are_sorted_by_value_with_nulls_last(table):
    counts_df = exact.value_counts({"sample": table}).where("column_name = 'Store'")
    assert collect_sorted_rows(counts_df.select("position", "value", "row_count")) == [
        (1, "a", 1),
        (2, "b", 2),
        (3, None, 1),
    ]


@pytest.mark.parametrize("n", [0, 2, 4, 9])
def test_preview_returns_first_n_sorted_rows(table, n):
    assert exact.preview(table, n).collect() == collect_sorted_rows(table)[:n]


def test_sketches_are_exact_on_small_input(table):
    assert [
        row.estimate for row in sketches.estimate_percentiles(table, [50]).collect()
    ] == [2.0, 2.25]
    assert [
        row.distinct_estimate
        for row in sketches.estimate_distinct_counts(table).collect()
    ] == [4, 3, 2]
