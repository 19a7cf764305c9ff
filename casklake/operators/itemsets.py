"""Frequent itemset mining with exact support counts.

Uses the Apriori algorithm: itemsets grow one item at a time, and only frequent ones are extended (Agrawal
and Srikant, "Fast Algorithms for Mining Association Rules", 1994). Unlike FP-growth, it stops at a chosen
size, so a few identical hundred-item baskets cannot cause a combinatorial explosion.

A regular basket is packed into one short array, whose itemsets are counted map-side before any shuffle.
A bulk basket has too many items for that and is never exploded into all its pairs. It stays as one row
per item and is only checked against candidates that can still reach the minimum support.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.operators.frames import repartition_for_fanout, union_all_by_name
from casklake.operators.joins import broadcast_if_small, join_lookup
from casklake.sources.scratch import materialize, materialized

_NUM_SALTS = 32


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size: regular ones as sorted ``items`` arrays, bulk ones as ``basket``, ``item`` rows."""

    packed: DataFrame
    bulk: DataFrame
    total: int
    bulk_total: int


def build_baskets(line_items: DataFrame, bulk_size: int) -> Baskets:
    """Group non-null ``basket`` and ``item`` rows into baskets of distinct items.

    ``bulk_size`` is the maximum number of items in a packed basket. It affects performance only, not the counts.
    """
    regular, bulk, bulk_total = _split_by_basket_size(line_items, bulk_size)
    if bulk_total:
        # A basket may exceed the limit only because of duplicate rows, so deduplicate and split again.
        reclassified, bulk, bulk_total = _split_by_basket_size(
            materialize(bulk.distinct()), bulk_size
        )
        regular = union_all_by_name([regular, reclassified])
    # collect_set does not deduplicate NaN, so array_distinct is also needed.
    items = F.sort_array(F.array_distinct(F.collect_set("item"))).alias("items")
    packed = materialize(regular.groupBy("basket").agg(items).select("items"))
    return Baskets(packed, bulk, packed.count() + bulk_total, bulk_total)


def find_frequent_itemsets(baskets: Baskets, min_count: int) -> Iterator[DataFrame]:
    """Yield the itemsets that occur in at least ``min_count`` baskets, one DataFrame per size starting at 1.

    Each DataFrame has the items in ascending order in ``item_1``, ``item_2``, ..., plus a ``count`` column.
    Each size is computed on demand.
    """
    items = union_all_by_name(
        [
            baskets.packed.select(F.explode("items").alias("item")),
            baskets.bulk.select("item"),
        ]
    )
    frequent = _filter_by_min_count(
        items.groupBy(F.col("item").alias("item_1")).count(), min_count
    )
    bulk_itemsets = _find_bulk_frequent_itemsets(baskets.bulk, min_count)
    for size in count(2):
        yield frequent
        counts = (
            _generate_candidates(baskets.packed, frequent, size)
            .groupBy(*_item_columns(size))
            .count()
        )
        if baskets.bulk_total:
            counts = counts.filter(F.col("count") + baskets.bulk_total >= min_count)
            if baskets.bulk_total >= min_count:
                counts = counts.join(
                    next(bulk_itemsets).drop("count"), _item_columns(size), "full"
                ).fillna({"count": 0})
            with materialized(counts) as candidates:
                frequent = _filter_by_min_count(
                    _add_bulk_counts(candidates, baskets.bulk, size), min_count
                )
        else:
            frequent = _filter_by_min_count(counts, min_count)


def _split_by_basket_size(
    df: DataFrame, max_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows of baskets with at most ``max_size`` rows, the remaining rows, and the larger basket count."""
    bulk_ids = materialize(
        df.groupBy("basket").count().filter(F.col("count") > max_size)
    )
    total = bulk_ids.count()
    if not total:
        return df, df.limit(0), 0
    return (
        join_lookup(df, bulk_ids, ["basket"], "left_anti"),
        join_lookup(df, bulk_ids, ["basket"], "left_semi"),
        total,
    )


def _item_columns(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


def _filter_by_min_count(counts: DataFrame, min_count: int) -> DataFrame:
    return materialize(counts.filter(F.col("count") >= min_count))


def _generate_candidates(
    packed: DataFrame, frequent_subsets: DataFrame, size: int
) -> DataFrame:
    """Generate each basket's itemsets of ``size`` items whose subsets of ``size - 1`` items are all frequent.

    Candidates are built item by item and pruned as soon as their prefix matches no frequent itemset. Baskets are
    repartitioned first, because their packed size is a poor estimate of the fan-out.
    """
    frequent_subsets = broadcast_if_small(frequent_subsets.drop("count"))
    candidates = repartition_for_fanout(packed.filter(F.size("items") >= size))
    for length in range(1, size):
        candidates = _extend_itemsets(candidates, length).join(
            frequent_subsets, _item_columns(length), "left_semi"
        )
    candidates = _extend_itemsets(candidates, size)

    *prefix_cols, last_col = _item_columns(size)
    for subset_cols in combinations(prefix_cols, size - 2):
        candidates = candidates.join(
            frequent_subsets.toDF(*subset_cols, last_col),
            [*subset_cols, last_col],
            "left_semi",
        )
    return candidates


def _extend_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    """Extend each itemset by one item, producing a row for each of the remaining ``items`` in its basket."""
    extended = itemsets.select(
        "*", F.posexplode("items").alias("place", f"item_{size}")
    )
    return extended.select(
        *_item_columns(size),
        F.slice("items", F.col("place") + 2, F.size("items")).alias("items"),
    )


def _add_bulk_counts(counts: DataFrame, bulk: DataFrame, size: int) -> DataFrame:
    """Increase each itemset's count by the number of bulk baskets that contain it."""
    first_col, *other_cols = _item_columns(size)
    matches = join_lookup(
        repartition_for_fanout(counts, *_item_columns(size)),
        bulk.withColumnRenamed("item", first_col),
        [first_col],
    )
    bulk_items = broadcast_if_small(bulk)
    for item_col in other_cols:
        matches = matches.join(
            bulk_items.withColumnRenamed("item", item_col),
            ["basket", item_col],
            "left_semi",
        )
    combined = union_all_by_name(
        [counts, matches.select(*_item_columns(size), F.lit(1).alias("count"))]
    )
    return combined.groupBy(*_item_columns(size)).agg(F.sum("count").alias("count"))


def _find_bulk_frequent_itemsets(
    bulk: DataFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield the itemsets that reach ``min_count`` in bulk baskets alone, starting at size 2.

    Only items in at least ``min_count`` bulk baskets are considered. The self-join is salted to spread each
    basket across tasks.
    """
    frequent_items = join_lookup(
        bulk,
        _filter_by_min_count(bulk.groupBy("item").count(), min_count),
        ["item"],
        "left_semi",
    )
    salted = frequent_items.withColumn("salt", F.pmod(F.hash("item"), _NUM_SALTS)).hint(
        "merge"
    )
    occurrences = frequent_items.withColumnRenamed("item", "item_1")
    for size in count(2):
        *_, previous_col, last_col = _item_columns(size)
        replicated = occurrences.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        extended = (
            repartition_for_fanout(replicated, "basket", "salt")
            .join(salted.withColumnRenamed("item", last_col), ["basket", "salt"])
            .filter(F.col(last_col) > F.col(previous_col))
            .drop("salt")
        )
        frequent = _filter_by_min_count(
            extended.groupBy(*_item_columns(size)).count(), min_count
        )
        yield frequent
        occurrences = extended.join(
            broadcast_if_small(frequent), _item_columns(size), "left_semi"
        )
