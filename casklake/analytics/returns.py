"""Reconciliation of returns against their original purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.operators.as_of import join_as_of
from casklake.operators.joins import join_lookup
from casklake.operators.ranking import with_running_sums
from casklake.sources.scratch import materialize

STORE_ITEM_KEYS = ["store_number", "item_number"]


def match_returns(sales: DataFrame) -> DataFrame:
    """Match each return line to the store's latest purchase of the item on or before the return date.

    ``bottles_left`` is the purchased quantity minus cumulative returns, ordered by date, invoice number and quantity.
    ``status`` is ``untraceable`` if the date, store or item is null, ``no_purchase`` if no purchase matches,
    ``exceeds_purchase`` once cumulative returns exceed the quantity bought on the purchase date, and ``matched``
    otherwise. Any status other than ``matched`` should be reviewed before the store is credited.
    """
    bottles = F.col("bottles_sold").cast("long")
    returns = materialize(
        sales.filter(bottles < 0).select(
            "invoice_number",
            "sales_date",
            *STORE_ITEM_KEYS,
            (-bottles).alias("bottles_returned"),
        )
    )
    purchases = (
        join_lookup(
            sales.filter(bottles > 0),
            returns.select(*STORE_ITEM_KEYS).distinct(),
            STORE_ITEM_KEYS,
            "left_semi",
        )
        .groupBy(*STORE_ITEM_KEYS, F.col("sales_date").alias("purchase_date"))
        .agg(F.sum(bottles).alias("bottles_purchased"))
    )
    joined = join_as_of(
        returns, purchases, STORE_ITEM_KEYS, "sales_date", since="purchase_date"
    )
    # The line ID is only a tie-breaker, so that any number of identical rows can be distributed across tasks.
    with_line_ids = materialize(
        joined.withColumn("line", F.monotonically_increasing_id())
    )
    order_by = ["sales_date", "invoice_number", "bottles_returned", "line"]
    cumulative_returns = with_running_sums(
        with_line_ids,
        {"returned": F.col("bottles_returned")},
        order_by,
        [*STORE_ITEM_KEYS, "purchase_date"],
    )
    bottles_left = F.col("bottles_purchased") - F.col("returned")
    status = (
        F.when(
            F.isnull("sales_date") | F.isnull("store_number") | F.isnull("item_number"),
            "untraceable",
        )
        .when(F.isnull("purchase_date"), "no_purchase")
        .when(bottles_left < 0, "exceeds_purchase")
        .otherwise("matched")
    )
    return cumulative_returns.select(
        *joined.columns, bottles_left.alias("bottles_left"), status.alias("status")
    )
