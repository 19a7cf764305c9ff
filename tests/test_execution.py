"""Tests for query plan efficiency and fault tolerance, as far as they can be verified in local mode."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from casklake import Staging
from casklake.analytics import stores
from casklake.catalog import QUERIES
from casklake.maintenance import fact
from casklake.operators import itemsets
from casklake.plans import star
from casklake.quality import checks
from casklake.quality.quarantine import validate_lines
from casklake.schemas import FACT, FACT_COLUMNS
from casklake.sources.versioned_table import VersionedTable
from tests.support import assert_matches_sql, get_query_plan, settings

# The JVM does not JIT-compile methods above this bytecode size, so they stay interpreted.
MAX_JIT_METHOD_BYTES = 8000


def get_scanned_columns(df: DataFrame) -> set[str]:
    schemas = re.findall(r"ReadSchema: (.*)", get_query_plan(df, "formatted"))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("dim_vendors", {"vendor_number", "vendor_name"}),
        ("holiday_effect", {"sales_date", "sales_usd", "date_text", "holiday"}),
        (
            "top_counties",
            {"sales_date", "county", "county_number", "sales_usd", "year", "month"},
        ),
    ],
)
def test_query_prunes_unused_columns(spark, sample_dir, name, columns):
    assert get_scanned_columns(QUERIES[name](spark, sample_dir)) == columns


def test_salted_join_preserves_column_pruning(spark, sample_dir, as_on_a_cluster):
    assert "address" not in get_scanned_columns(
        QUERIES["fact_sales"](spark, sample_dir)
    )


def test_null_filter_is_pushed_down_through_weather_join(spark, sample_dir):
    assert "PushedFilters: [IsNull(invoice_number)]" in get_query_plan(
        QUERIES["filter_null"](spark, sample_dir), "formatted"
    )


@pytest.mark.parametrize(
    "name", ["cleanse_sales", "fact_sales", "check_amount_formulas", "sales_outliers"]
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            r"\bExchange|Python", get_query_plan(QUERIES[name](spark, sample_dir))
        )


@pytest.mark.parametrize("name", ["top_items", "top_counties", "preview_sales"])
def test_top_k_queries_avoid_global_sort(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_store_locations_are_split_after_deduplication(spark, sample_dir):
    plan = get_query_plan(QUERIES["dim_stores"](spark, sample_dir))
    assert plan.rindex("split(") < plan.rindex("Exchange")


def test_parsing_codegen_stays_under_jit_limit(spark, sample_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lines = Staging(spark, sample_dir).table("sales_csv")
        for df in (QUERIES["cleanse_sales"](spark, sample_dir), validate_lines(lines)):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.repartition(2).mapInArrow(yield_then_fail, df.schema)


def test_ranking_is_correct_after_task_retries(spark, awkward_dir):
    sales = fail_first_attempt(Staging(spark, awkward_dir).sales())
    assert_matches_sql(
        stores.compute_spend_concentration(sales),
        "store_spend_concentration",
        awkward_dir,
    )


def test_merge_is_correct_after_task_retries(
    spark, awkward_dir, tmp_path, as_on_a_cluster
):
    staging = Staging(spark, awkward_dir)
    table = VersionedTable(spark, str(tmp_path / "fact"))
    fact.initialize_fact(table, fail_first_attempt(staging.sales()), staging.weather())
    fact.merge_deliveries(
        table,
        fail_first_attempt(staging.table("weekly_sales")),
        staging.weather(),
        str(tmp_path / "bad"),
    )
    assert_matches_sql(
        table.read().select(*FACT_COLUMNS), "weekly_fact_merge", awkward_dir
    )


def test_foreign_key_checks_scan_fact_once(spark, awkward_dir):
    staging = Staging(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)
    tables = star.build_star_schema(
        staging.sales(), staging.holidays(), staging.weather()
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    checks.check_foreign_keys(
        tables | {FACT: tables[FACT].mapInArrow(count_rows, tables[FACT].schema)}
    ).collect()
    assert rows_read.value == tables[FACT].count()


def test_store_history_lookup_uses_single_sort_merge_join(
    spark, awkward_dir, as_on_a_cluster
):
    assert (
        get_query_plan(QUERIES["join_store_history"](spark, awkward_dir)).count(
            "SortMergeJoin"
        )
        == 1
    )


def test_baskets_are_repartitioned_before_explode(spark, awkward_dir):
    with mock.patch.object(
        itemsets, "materialize", wraps=itemsets.materialize
    ) as materialize_spy:
        QUERIES["items_bought_together"](spark, awkward_dir)
    plan = get_query_plan(materialize_spy.call_args.args[0])
    assert plan.rindex("Generate posexplode") < plan.index("RoundRobinPartitioning(8)")
