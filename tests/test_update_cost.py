"""Test the shuffle and rewrite cost of updating a large fact table. The sales data is synthetic."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake import schemas
from casklake.maintenance import compaction, fact
from casklake.operators import joins
from casklake.operators.frames import create_small_df, union_all_by_name
from casklake.operators.skew import KeyDistribution, repartition_skew_aware
from casklake.sources import parquet, versioned_table
from casklake.sources.versioned_table import VersionedTable
from tests.support import (
    get_query_plan,
    collect_sorted_rows,
    count_input_rows,
    create_sales_df,
    settings,
    create_weather_df,
)
from tests.test_maintenance import create_delivery_df, make_sale, create_fact_table


def make_sequential_sales(spark, row_count: int) -> DataFrame:
    """Return `row_count` one-dollar sales on the same date, with sequential invoice numbers from N0000000."""
    df = spark.range(row_count, numPartitions=1).selectExpr(
        "format_string('N%07d', id) AS invoice_number",
        "date '2016-01-05' AS sales_date",
        "CAST(1 AS decimal(10,2)) AS sales_usd",
    )
    return union_all_by_name([df, create_sales_df(spark, [])])


@contextmanager
def watched_writes() -> Iterator[mock.Mock]:
    with mock.patch.object(
        versioned_table, "write_parquet", wraps=versioned_table.write_parquet
    ) as write_spy:
        yield write_spy


def test_correction_does_not_rewrite_entire_large_partition(spark, tmp_path):
    weather_df = create_weather_df(spark, [])
    table = create_fact_table(
        spark, tmp_path, make_sequential_sales(spark, 500_010), weather_df
    )
    correction_df = create_delivery_df(
        spark, "2020-01-06", make_sale("N0500005", "2016-01-05", 7)
    )
    fact.merge_deliveries(
        table, correction_df, weather_df, str(tmp_path / "quarantine")
    )
    assert table.read_files(table.retired_files()).count() == 10
    assert collect_sorted_rows(table.read().agg(F.count("*"), F.sum("sales_usd"))) == [
        (500_010, 500_016)
    ]


def test_unchanged_rows_in_large_file_are_not_shuffled_with_incoming_rows(
    spark, tmp_path
):
    weather_df = create_weather_df(spark, [])
    table = create_fact_table(
        spark, tmp_path, make_sequential_sales(spark, 60_000), weather_df
    )
    late_sales = [
        make_sale(f"late {year}", f"{year}-01-05") for year in range(2000, 2016)
    ]
    delivery_df = create_delivery_df(
        spark, "2020-01-06", make_sale("N0000005", "2016-01-05", 7), *late_sales
    )
    fact.merge_deliveries(table, delivery_df, weather_df, str(tmp_path / "quarantine"))
    grouped_by_file = table.read_files(table.files()).groupBy("_file")
    counts_df = grouped_by_file.agg(
        F.count_if(F.isnull("record_id")).alias("kept"), F.count("record_id")
    ).drop("_file")
    assert collect_sorted_rows(counts_df.filter("kept > 0")) == [(59_999, 0)]
    assert collect_sorted_rows(table.read().agg(F.count("*"), F.sum("sales_usd"))) == [
        (60_016, 60_022)
    ]


def test_merge_scans_large_file_only_for_key_lookup_and_rewrite(spark, tmp_path):
    weather_df = create_weather_df(spark, [])
    quarantine_path = str(tmp_path / "quarantine")
    edge_cases = [
        make_sale(None, None),
        make_sale("", None),
        make_sale("A", "2016-02-05"),
        make_sale("A", "2016-03-05"),
        make_sale(None, "2016-03-05"),
    ]
    table = create_fact_table(
        spark,
        tmp_path,
        union_all_by_name(
            [make_sequential_sales(spark, 60_000), create_sales_df(spark, edge_cases)]
        ),
        weather_df,
    )
    compaction.compact(table)
    corrections = [
        make_sale("N0000005", "2016-01-05", 7),
        make_sale("", None, 3),
        make_sale("A", None, 5),
        make_sale(None, None, 9),
    ]
    delivery_df = create_delivery_df(spark, "2020-01-06", *corrections)
    assert (
        60_000
        < count_input_rows(
            spark,
            lambda: fact.merge_deliveries(
                table, delivery_df, weather_df, quarantine_path
            ),
        )
        < 121_000
    )
    other_months_df = (
        table.read()
        .filter("sales_month IS DISTINCT FROM 1")
        .select("invoice_number", "sales_month", "sales_usd")
    )
    assert collect_sorted_rows(other_months_df) == [
        ("", None, 3),
        ("A", None, 5),
        (None, 3, 1),
        (None, None, 1),
    ]
    assert collect_sorted_rows(table.read().agg(F.count("*"), F.sum("sales_usd"))) == [
        (60_004, 60_016)
    ]


@pytest.mark.parametrize(
    ("sizes", "large"),
    [
        ([], False),
        ([(1, 10_000)] * 8, False),
        ([(None, 60_000), *[(1, 10)] * 8], True),
        ([(None, 60_000), *((month, 10) for month in range(8))], False),
    ],
    ids=[
        "no files",
        "only small files",
        "small files of one key",
        "small files of many keys",
    ],
)
def test_key_distribution_from_file_stats_does_not_evaluate_dataframe(
    spark, sizes, large
):
    df = spark.range(1).select(
        F.raise_error("the rows were computed").cast("int").alias("month")
    )
    assert (
        KeyDistribution(
            df, ["month"], create_small_df(spark, sizes, "month int, count long")
        ).in_large_pieces
        is large
    )


def test_repartition_shuffles_scattered_but_not_mostly_clustered_rows(spark):
    month_count = max(8, spark.sparkContext.defaultParallelism)
    df = spark.range(month_count * 250_000, numPartitions=month_count)
    row_id = F.col("id")
    month = F.when(row_id % 250_000 < 100, row_id % month_count).otherwise(
        F.floor(row_id / 250_000)
    )
    mostly_clustered_df = df.withColumn("month", month)
    scattered_df = df.withColumn("month", row_id % month_count)
    assert repartition_skew_aware(mostly_clustered_df, ["month"]) is mostly_clustered_df
    assert repartition_skew_aware(scattered_df, ["month"]) is not scattered_df


@pytest.mark.parametrize(("stored", "totals"), [(100, (301, 319)), (0, (204, 222))])
def test_merge_with_many_new_keys_does_not_shuffle_existing_keys(
    spark, tmp_path, stored, totals
):
    weather_df = create_weather_df(spark, [])
    table = create_fact_table(
        spark, tmp_path, make_sequential_sales(spark, stored), weather_df
    )
    corrections = [make_sale(f"N{i:07d}", "2016-01-05", 7) for i in (0, 50, 99)]
    new_sales = [
        make_sale(invoice_number, "2020-01-02")
        for invoice_number in ("A", *(f"N{i:07d}" for i in range(100, 300)))
    ]
    delivery_df = create_delivery_df(spark, "2020-01-06", *corrections, *new_sales)
    materialized_patch = mock.patch.object(
        fact, "materialized", wraps=fact.materialized
    )
    with settings(
        spark, {joins.BROADCAST_LIMIT: "2000"}
    ), materialized_patch as materialized_spy:
        fact.merge_deliveries(
            table, delivery_df, weather_df, str(tmp_path / "quarantine")
        )
    assert "SortMergeJoin" not in get_query_plan(materialized_spy.call_args.args[0])
    assert collect_sorted_rows(table.read().agg(F.count("*"), F.sum("sales_usd"))) == [
        totals
    ]


def test_large_delivery_does_not_scan_fact_table_for_key_bounds(spark, tmp_path):
    weather_df = create_weather_df(spark, [])
    table = create_fact_table(
        spark, tmp_path, make_sequential_sales(spark, 100), weather_df
    )
    delivery_df = create_delivery_df(
        spark,
        "2020-01-06",
        *(make_sale(f"N{i:07d}", "2016-01-05", 7) for i in range(99, 200)),
    )
    bounds_patch = mock.patch.object(fact, "within_bounds", wraps=fact.within_bounds)
    with settings(spark, {joins.BROADCAST_LIMIT: "2000"}), bounds_patch as bounds_spy:
        fact.merge_deliveries(
            table, delivery_df, weather_df, str(tmp_path / "quarantine")
        )
    assert bounds_spy.call_args.args[1].inputFiles() == []
    assert collect_sorted_rows(table.read().agg(F.count("*"), F.sum("sales_usd"))) == [
        (200, 806)
    ]


@pytest.mark.parametrize(
    "numbers",
    [
        [],
        [None] * 3,
        [None, None, "", "B", "B"],
        ["z", "é", "\uffff", "\U0001f377"],
        ["B", "C", "A" * 9000, "Z" * 9000],
    ],
    ids=[
        "no rows",
        "only nulls",
        "empty and repeated",
        "beyond ASCII",
        "too long for a footer",
    ],
)
def test_parquet_footer_row_counts_and_bounds_match_full_scan(spark, tmp_path, numbers):
    df = create_small_df(spark, enumerate(numbers), "id int, number string").coalesce(1)
    table = VersionedTable(spark, str(tmp_path / "100% a+b"))
    table.write(df, rows_per_file=2)
    scanned_counts = dict(
        table.read_files(table.files()).groupBy("_file").count().collect()
    )
    assert table.row_counts() == {
        file: scanned_counts.get(file, 0) for file in table.files()
    }
    min_max_exprs = F.min("number"), F.max("number")
    assert (
        table.bounding_values("number").agg(*min_max_exprs).first()
        == df.agg(*min_max_exprs).first()
    )


def test_merge_uses_anti_join_only_when_delivery_has_stale_records(spark, tmp_path):
    weather_df = create_weather_df(spark, [])
    quarantine_path = str(tmp_path / "quarantine")
    sales_df = create_sales_df(
        spark,
        [
            make_sale(invoice_number, "2016-01-05")
            for invoice_number in ("A", "A", "", None)
        ],
    )
    table = create_fact_table(spark, tmp_path, sales_df, weather_df)
    newer_df = create_delivery_df(spark, "2020-01-13", make_sale("A", "2016-01-05", 7))
    older_df = create_delivery_df(
        spark,
        "2020-01-06",
        make_sale("A", "2016-01-05", 5),
        make_sale("", "2016-01-05", 3),
        make_sale(None, None),
    )
    with mock.patch.object(fact, "_by_month", wraps=fact._by_month) as by_month_spy:
        for delivery_df in (newer_df, older_df):
            fact.merge_deliveries(table, delivery_df, weather_df, quarantine_path)
    assert [
        "LeftAnti" in get_query_plan(call.args[1])
        for call in by_month_spy.call_args_list
    ] == [False, True]
    assert collect_sorted_rows(table.read().select("invoice_number", "sales_usd")) == [
        ("", 3),
        ("A", 7),
        (None, 1),
    ]


def test_merge_checks_broadcast_size_of_incoming_keys_once(spark, tmp_path):
    weather_df = create_weather_df(spark, [])
    table = create_fact_table(
        spark, tmp_path, make_sequential_sales(spark, 10), weather_df
    )
    delivery_df = create_delivery_df(
        spark, "2020-01-06", make_sale("N0000005", "2016-01-05", 7)
    )
    size_check_spy = mock.Mock(wraps=joins.fits_broadcast)
    with mock.patch.object(joins, "fits_broadcast", size_check_spy), mock.patch.object(
        fact, "fits_broadcast", size_check_spy
    ):
        fact.merge_deliveries(
            table, delivery_df, weather_df, str(tmp_path / "quarantine")
        )
    assert (
        sum(
            "offered_record_id" in call.args[0].columns
            for call in size_check_spy.call_args_list
        )
        == 1
    )


def test_filter_pushdown_reduces_large_key_set_before_prefix_search(spark):
    sales_df = make_sequential_sales(spark, 100_000)
    keys_df = sales_df.filter(
        "invoice_number < 'N0020000' OR invoice_number = 'N0099999'"
    )
    with mock.patch.object(
        joins, "_longest_prefix", wraps=joins._longest_prefix
    ) as prefix_spy:
        filtered_df = joins.push_down_key_filter(sales_df, keys_df, "invoice_number")
    assert filtered_df.count() == 20_001
    assert sum(call.args[0].count() for call in prefix_spy.call_args_list) < 3_000


def test_compaction_uses_one_task_per_output_file(spark, tmp_path):
    df = spark.range(50, numPartitions=1).selectExpr(
        "id", "2016 AS sales_year", "int(id % 2 + 1) AS sales_month"
    )
    table = VersionedTable(spark, str(tmp_path))
    table.write(df, schemas.MONTH_COLUMNS, gather=False, rows_per_file=3)
    with watched_writes() as write_spy, mock.patch.object(table, "free_retired"):
        compaction.compact(table, rows_per_file=10)
    task_sizes_df = write_spy.call_args.args[0].groupBy(F.spark_partition_id()).count()
    assert sorted(size for _, size in task_sizes_df.collect()) == [5, 5, 10, 10, 10, 10]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_compaction_scans_only_rewritten_files(spark, tmp_path):
    df = spark.range(9, numPartitions=1).selectExpr(
        "id", "2016 AS sales_year", "int(id / 7 + 1) AS sales_month"
    )
    table = VersionedTable(spark, str(tmp_path))
    table.write(df, schemas.MONTH_COLUMNS, gather=False, rows_per_file=3)
    january_files = table.files({("2016", "1")})
    with mock.patch.object(table, "read_files", wraps=table.read_files) as read_spy:
        compaction.compact(table, rows_per_file=10)
        compaction.compact(table, rows_per_file=10)
    assert [list(call.args[0]) for call in read_spy.call_args_list] == [january_files]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    ("given", "inside"),
    [("1g", "33554432"), ("134217728b", "33554432"), ("16MB", "16MB")],
)
def test_short_scans_caps_max_partition_bytes_and_restores_on_exit(
    spark, given, inside
):
    config_key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {config_key: given}):
        with parquet.short_scans(spark):
            assert spark.conf.get(config_key) == inside
        assert spark.conf.get(config_key) == given
