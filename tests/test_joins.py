from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from casklake.operators.as_of import join_as_of
from casklake.operators.frames import create_small_df
from casklake.operators.joins import (
    BROADCAST_LIMIT,
    fits_broadcast,
    join_lookup,
    filter_by_keys,
    push_down_key_filter,
)
from casklake.sources.scratch import materialize
from tests.support import assert_same_rows, day, get_query_plan, settings

ROWS = [
    (number, key)
    for number, key in enumerate([7] * 300 + [None] * 200 + list(range(100)))
]
LOOKUP = [
    (7, "first"),
    (7, "second"),
    (None, "unknown"),
    *((key, "even") for key in range(0, 200, 2)),
]


@pytest.mark.parametrize("limit", ["1000000", "-1"], ids=["broadcast", "shuffle"])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_join(spark, how, nulls_match, limit):
    expected = []
    for row in ROWS:
        matches = [
            (*row, name)
            for key, name in LOOKUP
            if key == row[1] and (nulls_match or key is not None)
        ]
        rows_by_join_type = {
            "inner": matches,
            "left": matches or [(*row, None)],
            "left_semi": [row] if matches else [],
            "left_anti": [] if matches else [row],
        }
        expected += rows_by_join_type[how]

    df = create_small_df(spark, ROWS, "number int, key long")
    lookup_df = create_small_df(spark, LOOKUP, "key int, name string")
    with settings(spark, {BROADCAST_LIMIT: limit}):
        assert_same_rows(
            join_lookup(df, lookup_df, ["key"], how, nulls_match=nulls_match), expected
        )


def test_small_lookup_is_broadcast_without_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(join_lookup(spark.range(1000), spark.range(10), ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    def create_lookup_df(text_length):
        return spark.range(10).withColumn(
            "text", F.struct(F.repeat(F.lit("x"), text_length))
        )

    with settings(spark, {BROADCAST_LIMIT: "10000"}):
        assert fits_broadcast(create_lookup_df(10))
        assert not fits_broadcast(create_lookup_df(10_000))


@pytest.mark.parametrize(
    ("wanted", "reaches_the_scan"), [(0, False), (30, True), (900, False)]
)
def test_small_key_set_is_pushed_down_as_in_filter(spark, wanted, reaches_the_scan):
    filtered_df = filter_by_keys(
        materialize(spark.range(1000)), spark.range(wanted), "id"
    )
    assert filtered_df.count() == wanted
    assert (
        "PushedFilters: [In(id" in get_query_plan(filtered_df, "formatted")
    ) == reaches_the_scan


def test_outlier_keys_do_not_widen_pushed_down_ranges(spark):
    df = spark.range(100_000).withColumn("number", F.format_string("INV-%08d", "id"))
    keys_df = df.filter("id >= 99000 OR id IN (17, 52345)")
    filtered_df = push_down_key_filter(materialize(df), keys_df, "number")
    assert filtered_df.count() == 1002
    assert "PushedFilters: [Or(" in get_query_plan(filtered_df, "formatted")


@pytest.mark.parametrize(
    "key",
    [
        "id - 500",
        "md5(string(id))",
        "repeat('x', 40) || id",
        "date_add(date '1581-01-01', int(id))",
    ],
    ids=["numbers", "scattered", "long prefix", "old dates"],
)
def test_range_filters_retain_all_requested_keys(spark, key):
    df = spark.range(1000).withColumn("key", F.expr(key))
    filtered_df = filter_by_keys(df, df.filter("id % 3 = 0"), "key")
    assert sorted(row.id for row in filtered_df.select("id").collect()) == list(
        range(0, 1000, 3)
    )


@pytest.mark.parametrize(
    ("hot_key", "in_one_partition"), [(7, False), (None, False), (7, True)]
)
def test_skewed_join_key_is_distributed_across_partitions(
    spark, as_on_a_cluster, hot_key, in_one_partition
):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    df = spark.range(90_000, numPartitions=32).select(
        key.alias("id"), F.col("id").alias("line")
    )
    df = df.repartition(32, "id") if in_one_partition else df.drop("line")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_lookup(df, spark.range(90_000), ["id"], "left")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 9_000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_as_of_join_returns_latest_version_on_or_before_date(spark):
    rng = random.Random(1)
    dates = [
        None,
        *(day("2016-01-01") + datetime.timedelta(days) for days in range(20)),
    ]
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice(dates)) for _ in range(300)]
    versions = [
        (key, since, f"{key} from {since}")
        for key in (1, 2, 4, None)
        for since in rng.sample(dates, 5)
    ]

    def get_version_as_of(key, date):
        candidates = [
            version[1:]
            for version in versions
            if key and date and version[0] == key and version[1]
        ]
        return max(
            (version for version in candidates if version[0] <= date),
            default=(None, None),
        )

    joined_df = join_as_of(
        create_small_df(spark, rows, "key int, date date"),
        create_small_df(spark, versions, "key int, since date, name string"),
        ["key"],
        "date",
        since="since",
    )
    assert_same_rows(joined_df, [(*row, *get_version_as_of(*row)) for row in rows])
