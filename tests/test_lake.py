"""End-to-end tests for the lake build, from source files to published tables."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from casklake import Lake, Staging, build_lake
from casklake.analytics import stores, totals
from casklake.plans import build, queries
from casklake.quality.checks import QualityError
from casklake.schemas import FACT, FACT_COLUMNS, LAKE_TABLES
from tests import example
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    day,
    collect_sorted_rows,
    stopped_before_recording,
)


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> tuple[str, str, str]:
    return example.write_sources(tmp_path_factory.mktemp("sources"))


@pytest.fixture(scope="module")
def lake(spark, sources, tmp_path_factory) -> Lake:
    return build_lake(spark, *sources, str(tmp_path_factory.mktemp("lake")))


@pytest.fixture
def fresh(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def count_rows_without_spark(lake: Lake) -> dict[str, int]:
    """Return each table's row count by reading its directory with PyArrow."""
    return {name: pq.read_table(lake.path(name)).num_rows for name in LAKE_TABLES}


def test_tables_are_readable_as_plain_parquet(lake):
    assert count_rows_without_spark(lake) == example.ROW_COUNTS
    assert tuple(pq.read_table(lake.path(FACT)).column_names) == FACT_COLUMNS


def test_dimensions_are_built_from_cleansed_sales(lake):
    assert collect_sorted_rows(lake.read("counties")) == [
        (7, "Black Moor"),
        (71, "O'varn"),
        (85, "Vale"),
        (None, None),
    ]
    assert collect_sorted_rows(
        lake.read("items").select("item_number", "category_name", "pack")
    ) == [
        (100, "American Vodka", 12),
        (200, "Cocktails / RTD", 6),
        (200, "Cocktails / RTD", 12),
        (300, None, 12),
    ]
    assert collect_sorted_rows(
        lake.read("stores").select("store_number", "zipcode", "latitude", "longitude")
    ) == [
        (10, 50010, "42.02", "-93.61"),
        (11, 51201, None, None),
        (12, None, "42.49", "-92.34"),
        (13, 50010, None, None),
    ]


def test_time_dimension_contains_sales_dates_with_holidays(lake):
    assert collect_sorted_rows(lake.read("time")) == [
        (day("2016-01-01"), 1, 53, 1, 2016, 6, True, "First Day"),
        (day("2016-07-04"), 4, 27, 7, 2016, 2, True, "Summer Day"),
        (day("2016-07-05"), 5, 27, 7, 2016, 3, False, None),
        (day("2016-12-25"), 25, 51, 12, 2016, 1, False, None),
        (day("2016-12-26"), 26, 52, 12, 2016, 2, True, "Winter Day"),
        (None, None, None, None, None, None, False, None),
    ]


def test_temperatures_are_joined_on_exact_county_name(lake):
    temperatures = dict(
        lake.read(FACT).select("invoice_number", "climate_temp").collect()
    )
    assert temperatures == {
        "INV-1": 74.5,
        "INV-2": 74.5,
        "INV-3": None,
        "INV-4": 23.5,
        None: None,
        "INV-6": None,
    }


def test_item_with_two_pack_sizes_is_double_counted_in_sql_and_report(lake):
    query = "SELECT description, sum(bottles_sold) FROM liquor_sales JOIN items USING (item_number) GROUP BY 1"
    assert dict(lake.sql(query).collect()) == {
        "Clear Vodka": 19,
        "Lime Mix": 10,
        "Dark Rum": 2,
    }
    report = totals.top_items(lake.read(FACT), lake.read("items"))
    assert collect_sorted_rows(report) == [
        (1, "Clear Vodka", 19),
        (2, "Lime Mix", 10),
        (3, "Dark Rum", 2),
    ]


def test_null_county_is_ranked_as_separate_group(lake):
    report = totals.top_counties(lake.read(FACT), lake.read("counties"), k=3)
    assert collect_sorted_rows(report) == [
        (1, "Vale", Decimal("142.50")),
        (2, "O'varn", 36),
        (3, None, 24),
    ]


def test_rolling_spend_runs_on_published_fact(lake):
    report = stores.compute_rolling_spend(lake.read(FACT), days=90).filter(
        "store_number = 10"
    )
    assert collect_sorted_rows(report) == [
        (10, day("2016-07-04"), 90, 90, 1, 90),
        (10, day("2016-07-05"), 45, 135, 2, 135),
    ]


def test_failed_quality_check_is_reported_without_blocking_writes(lake):
    assert collect_sorted_rows(lake.summary().filter("NOT passed")) == [
        (FACT, 6, 1, 3, Decimal("211.50"), False)
    ]


def test_strict_build_writes_nothing_when_quality_check_fails(spark, sources, fresh):
    with pytest.raises(QualityError, match="invoice_not_null"):
        build_lake(spark, *sources, fresh.root, strict=True)
    assert not Path(fresh.root).exists()


def test_malformed_lines_are_quarantined_once_across_restart(
    spark, sources, fresh, tmp_path
):
    options = {"strict": True, "quarantine_path": str(tmp_path / "faulty")}
    with stopped_before_recording(f"/{FACT}/"):
        build_lake(spark, *sources, fresh.root, **options)
    with pytest.raises(FileExistsError, match="new folder"):
        build_lake(spark, *sources, fresh.root, if_exists="replace", **options)
    build_lake(spark, *sources, fresh.root, if_exists="resume", **options)
    assert collect_sorted_rows(fresh.read(FACT).select("invoice_number")) == [
        ("INV-1",),
        ("INV-2",),
        ("INV-3",),
    ]
    assert (
        pq.read_table(tmp_path / "faulty")["file_name"].to_pylist() == ["sales.csv"] * 3
    )


def test_missing_source_fails_build(spark, sources, fresh):
    with pytest.raises(AnalysisException):
        build_lake(spark, sources[0], sources[1] + "-absent", sources[2], fresh.root)
    assert not Path(fresh.root).exists()


@pytest.mark.parametrize(
    "options",
    [{"root": ""}, {"root": "/"}, {"if_exists": "append"}, {"fact_layout": "daily"}],
)
def test_invalid_options_are_rejected(spark, sources, fresh, options):
    with pytest.raises(ValueError):
        build_lake(spark, *sources, **{"root": fresh.root, **options})


def test_existing_output_is_not_overwritten_by_default_or_on_resume(
    spark, sources, lake
):
    paths_before = set(Path(lake.root).rglob("*"))
    with pytest.raises(FileExistsError):
        build_lake(spark, *sources, lake.root)
    build_lake(spark, *sources, lake.root, if_exists="resume")
    assert set(Path(lake.root).rglob("*")) == paths_before


def test_output_file_count_is_configurable(lake, fresh):
    fresh.publish(lake.tables(), files={FACT: 3, "stores": 2})
    assert [
        len(list_data_files(fresh.path(name))) for name in (FACT, "stores", "time")
    ] == [3, 2, 1]


def test_replace_archives_previous_table(lake, fresh):
    fresh.publish(lake.tables())
    fresh.publish({FACT: fresh.read(FACT).limit(2)}, if_exists="replace")
    assert count_rows_without_spark(fresh) == {**example.ROW_COUNTS, FACT: 2}
    assert pq.read_table(fresh.path(f"_replaced/000002/{FACT}")).num_rows == 6


def test_failed_write_raises_and_preserves_existing_table(lake, fresh):
    fresh.publish({FACT: lake.read(FACT)})
    failing_df = lake.read(FACT).withColumn(
        "invoice_number", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        fresh.publish({FACT: failing_df}, if_exists="replace")
    assert_same_rows(fresh.read(FACT), lake.read(FACT))


def test_interrupted_build_resumes_without_rewriting_completed_tables(
    spark, sources, lake, fresh
):
    with stopped_before_recording("/stores/"):
        build_lake(spark, *sources, fresh.root)
    assert list_data_files(fresh.path("stores"))
    with pytest.raises(FileNotFoundError):
        fresh.read("stores")

    fact_files = list_data_files(fresh.path(FACT))
    build_lake(spark, *sources, fresh.root, if_exists="resume")
    assert list_data_files(fresh.path(FACT)) == fact_files
    assert count_rows_without_spark(fresh) == example.ROW_COUNTS
    assert_same_rows(fresh.read("stores"), lake.read("stores"))
    assert_same_rows(
        fresh.progress(),
        [(name, 1 + (name == "stores"), n) for name, n in example.ROW_COUNTS.items()],
    )


def test_interrupted_replace_resumes_even_if_previous_table_is_complete(lake, fresh):
    fresh.publish(lake.tables())
    replacement_tables = {name: df.limit(1) for name, df in lake.tables().items()}
    with stopped_before_recording("/time/"):
        fresh.publish(replacement_tables, if_exists="replace")
    assert fresh.publish(replacement_tables, if_exists="resume") == ["time"]
    assert set(count_rows_without_spark(fresh).values()) == {1}


@pytest.mark.parametrize("fact_layout", ["monthly", "updatable"])
def test_fact_rows_match_across_layouts(spark, sources, lake, fresh, fact_layout):
    fact_df = build_lake(spark, *sources, fresh.root, fact_layout=fact_layout).read(
        FACT
    )
    assert_same_rows(fact_df.drop("sales_year", "sales_month"), lake.read(FACT))
    assert fact_df.filter("sales_month = 7").count() == 2


def test_monthly_export_supports_partition_pruning(lake, tmp_path):
    exported_df = build.export_by_month(lake.read(FACT), str(tmp_path / "fact"))
    assert_same_rows(exported_df.select(*FACT_COLUMNS), lake.read(FACT))
    for file in list_data_files(tmp_path) - list_data_files(
        tmp_path / "fact/sales_year=2016/sales_month=7"
    ):
        file.write_bytes(b"not Parquet")
    assert (
        len(exported_df.filter("sales_year = 2016 AND sales_month = 7").collect()) == 2
    )


def test_fact_from_staged_sources_matches_direct_build(spark, sources, lake, tmp_path):
    Staging(spark, str(tmp_path)).load(*sources)
    assert_same_rows(queries.fact_sales(spark, str(tmp_path)), lake.read(FACT))
