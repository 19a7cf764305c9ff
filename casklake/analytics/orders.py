"""Market basket analysis of store orders."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import safe_ratio
from casklake.operators.frames import filter_not_null, union_all_by_name
from casklake.operators.itemsets import Baskets, find_frequent_itemsets, build_baskets
from casklake.operators.joins import broadcast_if_small

# An invoice number is an order code followed by a line number of this many characters.
LINE_NUMBER_LENGTH = 3


def build_order_baskets(sales: DataFrame) -> Baskets:
    """Build one basket of items per order, excluding returns."""
    code_length = F.length("invoice_number") - LINE_NUMBER_LENGTH
    order_lines = filter_not_null(sales, "item_number").filter(
        (F.col("bottles_sold") > 0) & (code_length > 0)
    )
    basket_items = order_lines.select(
        F.left("invoice_number", code_length), "item_number"
    ).toDF("basket", "item")
    # An order with more items than there are line numbers can only come from reused invoice numbers.
    return build_baskets(basket_items, bulk_size=10**LINE_NUMBER_LENGTH)


def find_frequent_item_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_orders`` orders, and compute their lift."""
    baskets = build_order_baskets(sales)
    item_counts, pair_counts = islice(find_frequent_itemsets(baskets, min_orders), 2)
    item_counts = broadcast_if_small(item_counts)
    count_product = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = safe_ratio(
        F.col("pair_orders").cast("double") * baskets.total, count_product
    )
    return (
        pair_counts.toDF("item_a", "item_b", "pair_orders")
        .join(item_counts.toDF("item_a", "orders_a"), "item_a")
        .join(item_counts.toDF("item_b", "orders_b"), "item_b")
        .select(
            "item_a",
            "item_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )


def find_frequent_bundles(
    sales: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 500),
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` items that meet both the ``min_orders`` count and ``min_support`` ratio."""
    baskets = build_order_baskets(sales)
    threshold = max(min_orders, math.ceil(baskets.total * min_support))
    bundles = union_all_by_name(
        itemsets.select(
            F.array(*itemsets.columns[:-1]).alias("item_numbers"),
            F.col("count").alias("order_count"),
        )
        for itemsets in islice(find_frequent_itemsets(baskets, threshold), 1, max_size)
    )
    support = safe_ratio("order_count", F.lit(baskets.total)).alias("support")
    return bundles.select(
        "item_numbers", F.size("item_numbers").alias("set_size"), "order_count", support
    )
