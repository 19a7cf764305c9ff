"""Tests that sketches and samples stay within their error bounds."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casklake import Staging
from casklake.analytics import queries as analytics
from casklake.analytics import vendors
from casklake.plain_sql import load_plain_sql
from casklake.profiling import queries, sketches
from casklake.profiling.exact import get_numeric_columns
from casklake.schemas import SALES
from casklake.sources import text_files
from tests.support import connect_duckdb


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    rows = queries.approx_profile_quartiles(spark, data_dir).collect()
    columns = get_numeric_columns(Staging(spark, data_dir).table("staging_sales"))
    assert sorted(row[:2] for row in rows) == sorted(
        (column, percentile) for column in columns for percentile in (25, 50, 75)
    )
    connection = connect_duckdb(data_dir)
    for column, percentile, count, estimate in rows:
        values = (
            connection.sql(
                f"SELECT {column}::DOUBLE AS v FROM staging_sales WHERE isfinite(v)"
            )
            .df()
            .v.to_numpy()
        )
        assert count == len(values)
        if not count:
            assert estimate is None
            continue
        assert estimate in values
        assert np.sum(values < estimate) <= (percentile / 100 + 0.001) * count + 1
        assert np.sum(values <= estimate) >= (percentile / 100 - 0.001) * count - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = queries.approx_profile_distinct(spark, data_dir).collect()
    assert [row.column_name for row in rows] == SALES.names
    sales_pdf = connect_duckdb(data_dir).sql("FROM staging_sales").df()
    for column, count, estimate in rows:
        assert count == sales_pdf[column].count()
        assert estimate == pytest.approx(
            sales_pdf[column].nunique(), rel=0.05, abs=2 if count else 0
        )


def test_sketches_stay_within_error_bounds_when_merged_across_partitions(spark):
    num_rows = 3_000_000
    numbers_df = spark.range(num_rows, numPartitions=40)
    for row in sketches.estimate_percentiles(numbers_df).collect():
        assert abs(row.estimate - num_rows * row.percent / 100) <= 0.001 * num_rows
    assert sketches.estimate_distinct_counts(
        numbers_df
    ).first().distinct_estimate == pytest.approx(num_rows, rel=0.05)


def test_vendor_reach_is_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:3]: row[3:]
        for row in connect_duckdb(data_dir)
        .sql(load_plain_sql("exact_vendor_reach"))
        .fetchall()
    }
    rows = analytics.approx_vendor_reach(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(exact_counts.keys())
    for row in rows:
        line_count, store_count = exact_counts[row[:3]]
        assert row.line_count == line_count
        assert 1 <= row.store_estimate == pytest.approx(store_count, rel=0.05, abs=2)


def test_monthly_sketch_size_is_bounded_at_high_store_cardinality(spark):
    id_col = F.col("id")
    sales_df = spark.range(900_000).select(
        F.lit(1.0).alias("vendor_number"),
        (id_col % 400_000).cast("double").alias("store_number"),
        F.make_date(F.lit(2016), id_col % 3 + 1, F.lit(1)).alias("sales_date"),
    )
    sketches_df = vendors.build_monthly_reach_sketches(sales_df)
    assert all(len(row.stores) < 17_000 for row in sketches_df.collect())
    assert vendors.estimate_reach(sketches_df).filter(
        "year IS NULL"
    ).first().store_estimate == pytest.approx(400_000, rel=0.05)


def test_stratified_sample_selects_one_percent_per_county(spark, data_dir):
    sample_df = queries.sample_sales(spark, data_dir)
    assert sample_df.schema == SALES
    connection = connect_duckdb(data_dir)
    connection.register("sample", sample_df.toArrow())
    assert not connection.sql("FROM sample EXCEPT ALL FROM staging_sales").fetchall()

    expected_by_county = connection.sql(
        "SELECT county_number, ceil(count(*) / 100) FROM staging_sales GROUP BY 1"
    ).fetchall()
    assert dict(sample_df.groupBy("county_number").count().collect()) == dict(
        expected_by_county
    )

    counts_by_year = Counter(
        dict(sample_df.groupBy(F.year("sales_date")).count().collect())
    )
    expected_by_year = connection.sql(
        """SELECT year(sales_date), sum(ceil(n / 100) / n)
           FROM (SELECT sales_date, count(*) OVER (PARTITION BY county_number) AS n FROM staging_sales) GROUP BY 1"""
    )
    assert all(
        abs(counts_by_year[year] - mean) <= 5 + 5 * math.sqrt(mean)
        for year, mean in expected_by_year.fetchall()
    )


def test_sample_round_trips_through_csv(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "scratch_path", lambda _, label: str(tmp_path / label))
    sample_df = queries.sample_sales(spark, sample_dir)
    saved_df = spark.read.options(header=True, **text_files.CSV_DIALECT).csv(
        str(tmp_path / "sample"), SALES
    )
    assert Counter(saved_df.collect()) == Counter(sample_df.collect())
