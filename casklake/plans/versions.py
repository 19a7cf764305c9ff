"""Slowly changing dimensions (SCD) for items and stores that join to sales without fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casklake.operators.as_of import join_as_of
from casklake.operators.frames import filter_not_null
from casklake.operators.joins import join_lookup
from casklake.operators.ranking import first_per_group
from casklake.schemas import DIMENSION_COLUMNS
from casklake.sources.scratch import materialize

ITEM_ATTRIBUTES = DIMENSION_COLUMNS["items"][1:]
STORE_ATTRIBUTES = DIMENSION_COLUMNS["stores"][1:]


def get_current_items(sales: DataFrame) -> DataFrame:
    """Return one row per item with its latest attributes, first and last sales dates, and version count.

    Attributes come from the latest sales line by date, with ties broken by invoice number and then
    the attribute values, all descending.
    """
    item_sales = filter_not_null(sales, "item_number")
    item_stats = materialize(
        item_sales.groupBy("item_number", *ITEM_ATTRIBUTES)
        .agg(
            F.min("sales_date").alias("first_sold"),
            F.max("sales_date").alias("last_sold"),
        )
        .groupBy("item_number")
        .agg(
            F.min("first_sold").alias("first_sold"),
            F.max("last_sold").alias("last_sold"),
            F.count("*").alias("version_count"),
        )
    )
    # Ranking requires a sort, so restrict it to the rows from each item's last sales date.
    keyed_sales = item_sales.withColumnRenamed("sales_date", "last_sold")
    last_day_sales = join_lookup(
        keyed_sales, item_stats, ["item_number", "last_sold"], nulls_match=True
    )
    sort_order = [
        F.desc_nulls_last(name) for name in ("invoice_number", *ITEM_ATTRIBUTES)
    ]
    latest = first_per_group(last_day_sales, ["item_number"], sort_order)
    return latest.select(
        "item_number", *ITEM_ATTRIBUTES, "first_sold", "last_sold", "version_count"
    )


def with_current_item(df: DataFrame, items: DataFrame) -> DataFrame:
    """Left join the item attributes from :func:`get_current_items`. No rows are dropped or duplicated."""
    return join_lookup(
        df,
        materialize(items.select("item_number", *ITEM_ATTRIBUTES)),
        ["item_number"],
        "left",
    )


def build_store_history(sales: DataFrame) -> DataFrame:
    """Build the SCD Type 2 store dimension, with a new version when the name, address or coordinates change.

    Each date uses its most frequent version, with ties broken by ascending attribute values. ``valid_to``
    is exclusive and null for the current version, so a store's validity periods have no overlaps or gaps.
    The version windows process one row per store and date, regardless of sales volume.
    """
    daily_keys = ["store_number", "valid_from"]
    version_counts = (
        filter_not_null(
            sales.withColumnRenamed("sales_date", "valid_from"), *daily_keys
        )
        .groupBy(*daily_keys, *STORE_ATTRIBUTES)
        .count()
    )
    daily_versions = first_per_group(
        version_counts,
        daily_keys,
        [F.desc("count"), *(F.asc_nulls_last(name) for name in STORE_ATTRIBUTES)],
    )

    store_window = Window.partitionBy("store_number").orderBy("valid_from")
    version = F.struct(*STORE_ATTRIBUTES)
    changes = daily_versions.withColumn(
        "changed", ~version.eqNullSafe(F.lag(version).over(store_window))
    ).filter("changed")
    valid_to = F.lead("valid_from").over(store_window)
    return changes.select(
        "store_number",
        *STORE_ATTRIBUTES,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.row_number().over(store_window).alias("version_number"),
    )


def with_store_version(df: DataFrame, history: DataFrame) -> DataFrame:
    """Join each row to its store version from :func:`build_store_history` as of ``sales_date``."""
    versions = history.select(
        "store_number", "valid_from", "version_number", *STORE_ATTRIBUTES
    )
    return join_as_of(
        df, versions, ["store_number"], "sales_date", since="valid_from"
    ).drop("valid_from")
