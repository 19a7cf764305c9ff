"""Test generic operators against brute-force results on random data with ties, nulls and skewed groups."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate, combinations, islice, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from casklake.operators import frames, ranking
from casklake.operators.components import group_by_shared_keys
from casklake.operators.edit_distance import find_pairs_within_one_edit
from casklake.operators.frames import create_small_df
from casklake.operators.itemsets import find_frequent_itemsets, build_baskets
from casklake.operators.neighbours import find_nearest_neighbours
from casklake.operators.quantiles import exact_percentiles
from casklake.operators.sampling import stratified_sample
from casklake.operators.skew import repartition_skew_aware
from tests.support import assert_same_rows, collect_sorted_rows

GROUPS = ["hot"] * 6 + ["a", "b", None]


def test_union_aligns_columns_by_name(spark):
    wide_df = create_small_df(spark, [(1, "x")], "a int, b string")
    narrow_df = create_small_df(spark, [("y",)], "b string")
    assert collect_sorted_rows(frames.union_all_by_name([wide_df, narrow_df])) == [
        (1, "x"),
        (None, "y"),
    ]


def test_explode_range_is_complete_across_chunks(spark):
    limits_df = create_small_df(spark, [(250_001,), (1,), (0,), (None,)], "n int")
    counts_df = (
        frames.explode_range(limits_df, F.col("n"), "i")
        .groupBy("n")
        .agg(F.count_distinct("i"), F.count("i"), F.max("i"))
    )
    assert collect_sorted_rows(counts_df) == [(1,) * 4, (250_001,) * 4]


def test_repartition_skips_shuffle_for_clustered_rows(spark):
    clustered_df = spark.range(60_000, numPartitions=50).withColumn(
        "month", F.floor(F.col("id") / 1_500)
    )
    assert repartition_skew_aware(clustered_df, ["month"]) is clustered_df


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        frames.run_concurrently(
            spark,
            [lambda: 1 / 0, lambda: completed.append(2), lambda: completed.append(3)],
        )
    assert sorted(completed) == [2, 3]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_sums_accumulate_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(GROUPS), position, rng.randint(-5, 9)) for position in range(900)
    ]
    expected = []
    for group in set(GROUPS):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = list(accumulate(value for _, _, value in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]

    df = create_small_df(spark, rows, "group string, place int, value int")
    result_df = ranking.with_running_sums(
        df, {"sum": F.col("value")}, [F.desc("place")], ["group"]
    )
    assert_same_rows(result_df, expected)
    assert (
        result_df.filter("group = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(GROUPS), rng.choice([None, 1.0, 1.0, rng.gauss(0, 9)]))
        for _ in range(900)
    ] + [("one", 4.0)]
    percentiles = {f"p{percent}": percent for percent in (0, 1, 25, 50, 99, 100)}
    expected = []
    for group in {row[0] for row in rows}:
        values = [
            value
            for row_group, value in rows
            if row_group == group and value is not None
        ]
        expected.append(
            (
                group,
                len(values),
                *np.percentile(values, list(percentiles.values())).tolist(),
            )
        )

    df = create_small_df(spark, rows, "group string, value double")
    assert_same_rows(exact_percentiles(df, "value", ["group"], percentiles), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_top_k_unseen_finds_low_ranked_entries(spark):
    seen_positions = {
        "top": range(1, 48),
        "all": range(1, 51),
        "odd": range(1, 51, 2),
        "last": [50],
        "most": range(2, 51),
    }
    rankings_df = create_small_df(
        spark,
        [("c", -position, position) for position in range(1, 51)],
        "chart string, entry int, place long",
    )
    seen_rows = [
        (user, "c", -position)
        for user, positions in seen_positions.items()
        for position in positions
    ]
    expected = [
        (user, rank, -position)
        for user, positions in seen_positions.items()
        for rank, position in enumerate(
            sorted(set(range(1, 51)) - set(positions))[:3], start=1
        )
    ]

    seen_df = create_small_df(
        spark, seen_rows, "holder string, chart string, entry int"
    )
    unseen_df = ranking.top_k_unseen(
        rankings_df, seen_df, "chart", "entry", "holder", k=3
    )
    assert_same_rows(unseen_df.select("holder", "rank", "entry"), expected)


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    chain = random.Random(3).sample(range(1000, 1200), 200)
    rows = [
        (node, f"link {position + offset}")
        for position, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "crowded") for node in range(500)] + [
        (5000, "alone"),
        (5000, "alone"),
    ]
    expected = [(node, 1000) for node in range(1001, 1200)] + [
        (node, 0) for node in range(1, 500)
    ]
    assert_same_rows(
        group_by_shared_keys(
            create_small_df(spark, rows, "node int, key string"), "node", ["key"]
        ),
        expected,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_match_brute_force_on_random_graph(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(300), rng.randrange(300)) for _ in range(350)]
    components = {node: {node} for node, _ in rows}
    for (a, key_a), (b, key_b) in combinations(rows, 2):
        if key_a == key_b:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        group_by_shared_keys(
            create_small_df(spark, rows, "node int, key int"), "node", ["key"]
        ),
        expected,
    )


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        current = [i]
        for j, char_b in enumerate(b, start=1):
            current.append(
                min(
                    previous[j] + 1,
                    current[-1] + 1,
                    previous[j - 1] + (char_a != char_b),
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("block_length", [1, 2, 3, 256])
def test_pairs_within_one_edit_match_brute_force(spark, block_length):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab𝄞", k=rng.randrange(8))) for _ in range(250)]
    rows = [(row_id, rng.choice("xxxy"), text) for row_id, text in enumerate(texts)]
    distances = (
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    )

    df = create_small_df(spark, rows, "number int, group string, text string")
    pairs_df = find_pairs_within_one_edit(df, "text", "group", block_length)
    assert_same_rows(
        pairs_df.select("a.number", "b.number", "distance"),
        [pair for pair in distances if pair[2] <= 1],
    )


def test_long_strings_are_compared_without_truncation(spark):
    text = "".join(random.Random(6).choices("abcé", k=100_000))
    rows = [
        (1, text),
        (2, text[:-1] + "z"),
        (3, text[:70_000] + text[70_001:]),
        (4, text + "zz"),
        (5, "a" * 100_000),
    ]
    df = create_small_df(spark, rows, "number int, text string").withColumn(
        "group", F.lit(0)
    )
    assert collect_sorted_rows(
        find_pairs_within_one_edit(df, "text", "group").select("a.number", "b.number")
    ) == [(1, 2), (1, 3)]


@pytest.mark.parametrize(
    "bulk_size", [256, 9, 4], ids=["no bulk", "two bulk baskets", "many bulk baskets"]
)
def test_frequent_itemsets_match_brute_force(spark, bulk_size):
    rng = random.Random(7)
    basket_items = (
        [rng.choices(range(10), k=rng.randint(1, 7)) for _ in range(60)]
        + [[*range(14)]] * 2
        + [[1, 2] * 20]
    )
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]

    baskets = build_baskets(
        create_small_df(spark, rows, "basket int, item int"), bulk_size
    )
    assert baskets.total == len(basket_items)
    assert baskets.bulk_total == sum(
        len(set(items)) > bulk_size for items in basket_items
    )
    for size, itemsets_df in enumerate(
        islice(find_frequent_itemsets(baskets, 3), 4), start=1
    ):
        counts = Counter(
            subset
            for items in basket_items
            for subset in combinations(sorted(set(items)), size)
        )
        assert_same_rows(
            itemsets_df,
            [(*subset, count) for subset, count in counts.items() if count >= 3],
        )


def test_bulk_basket_is_not_exploded_into_pairs(spark):
    bulk_df = spark.range(300_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    regular_df = create_small_df(
        spark, [(1, 5), (1, 9), (2, 5), (2, 9), (3, 5), (3, 7)], "basket int, item long"
    )
    _, pairs_df = islice(
        find_frequent_itemsets(build_baskets(bulk_df.union(regular_df), 256), 3), 2
    )
    assert collect_sorted_rows(pairs_df) == [(5, 9, 3)]


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    hav_lat, hav_lon = (
        math.sin(math.radians(b[axis] - a[axis]) / 2) ** 2 for axis in (0, 1)
    )
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                hav_lat
                + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * hav_lon
            )
        )
    )


def test_nearest_neighbours_are_exact_in_dense_clusters_at_pole_and_across_antimeridian(
    spark,
):
    rng = random.Random(8)
    positions = [(45.0, -101.0)] * 40 + [(-30.0, 20.0)]
    for spread, _ in product([1e-6, 1e-3, 0.05, 0.5], range(50)):
        positions.append(
            (45 + rng.uniform(-spread, spread), -101 + rng.uniform(-spread, spread))
        )
    positions += [(rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(40)]
    positions += [
        (rng.uniform(-0.1, 0.1), rng.choice([1, -1]) * rng.uniform(179.8, 180))
        for _ in range(40)
    ]
    points = list(enumerate(positions))
    expected = []
    for key, position in points:
        neighbours = sorted(
            (great_circle_km(position, other_position), other_key)
            for other_key, other_position in points
            if other_key != key
        )
        expected += [
            (key, rank, other_key, km)
            for rank, (km, other_key) in enumerate(neighbours[:3], start=1)
            if km <= 10
        ]

    df = create_small_df(
        spark, points, "key int, position struct<latitude: double, longitude: double>"
    )
    assert_same_rows(find_nearest_neighbours(df, "key", k=3, max_km=10), expected)


@pytest.fixture
def population(spark):
    """Return 30,000 rows: one third identical, one third in duplicate pairs and one third unique."""
    kind, row_id = F.col("id") % 3, F.col("id")
    value = F.when(kind == 0, -1).when(kind == 1, F.floor(row_id / 6)).otherwise(row_id)
    stratum = F.when(row_id == 2, "tiny").when((kind != 2) | (row_id > 3_000), "main")
    return spark.range(30_000).select(
        stratum.alias("stratum"), kind.alias("kind"), value.alias("value")
    )


def test_stratified_sample_has_exact_sizes_and_is_unbiased_for_duplicates(population):
    sample = collect_sorted_rows(stratified_sample(population, "stratum", 0.07, seed=1))
    assert Counter(row[0] for row in sample) == {"main": 2030, None: 70, "tiny": 1}
    assert not Counter(sample) - Counter(collect_sorted_rows(population))
    assert all(
        abs(count - 700) < 90 for count in Counter(row[1] for row in sample).values()
    )
    fully_sampled_pairs = sum(count == 2 for count in Counter(sample).values())
    assert 8 < fully_sampled_pairs < 50


def test_stratified_sample_depends_only_on_rows_and_seed(population):
    sample = collect_sorted_rows(stratified_sample(population, "stratum", 0.01, seed=1))
    reordered_df = population.repartition(5, "value").sortWithinPartitions(
        F.desc("value")
    )
    assert (
        collect_sorted_rows(
            stratified_sample(reordered_df, "stratum", 0.01, seed=1, near_key=["kind"])
        )
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(population, "stratum", 0.01, seed=2))
        != sample
    )
