"""Item margin, pricing and launch analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casklake.functions.numbers import safe_ratio, sum_units
from casklake.operators.frames import filter_not_null
from casklake.operators.joins import join_lookup
from casklake.operators.quantiles import exact_percentiles
from casklake.sources.scratch import materialize


def compute_margins(sales: DataFrame) -> DataFrame:
    """Compute margin and markup per item and year, using the retail and cost prices on each sales line."""
    price_columns = ["item_retail_price", "item_cost_price"]
    retail, cost = (
        F.sum(F.col("bottles") * F.col(column)).cast("decimal(31,2)")
        for column in price_columns
    )
    return (
        filter_not_null(
            sales, "item_number", "sales_date", "bottles_sold", *price_columns
        )
        .groupBy("item_number", F.year("sales_date").alias("year"), *price_columns)
        .agg(F.sum("bottles_sold").alias("bottles"))
        .groupBy("item_number", "year")
        .agg(
            F.sum("bottles").alias("total_bottles"),
            retail.alias("retail_value"),
            cost.alias("cost_value"),
        )
        .withColumn("margin", F.col("retail_value") - F.col("cost_value"))
        .withColumn("markup", safe_ratio("margin", "cost_value"))
    )


def compare_prices_to_category_median(sales: DataFrame) -> DataFrame:
    """Compare each item's price per litre to the exact median of its category."""
    prices = materialize(
        filter_not_null(sales, "item_number", "category_name")
        .filter((F.col("sales_usd") > 0) & (F.col("volume_sold_litres") > 0))
        .groupBy("category_name", "item_number")
        .agg(
            safe_ratio(F.sum("sales_usd"), F.sum("volume_sold_litres")).alias(
                "price_per_litre"
            )
        )
    )
    medians = exact_percentiles(
        prices, "price_per_litre", ["category_name"], {"category_median": 50}
    )
    return join_lookup(prices, materialize(medians), ["category_name"]).select(
        *prices.columns,
        F.col("value_count").alias("category_items"),
        "category_median",
        safe_ratio("price_per_litre", "category_median").alias("price_index"),
    )


def compute_price_change_response(sales: DataFrame, days: int = 28) -> DataFrame:
    """Return each item's price changes, with bottles sold in the ``days`` before and starting on the change date.

    The daily price is the mode across that date's lines, with ties going to the highest price. Sales are
    aggregated to one row per item and date before windowing.
    """
    daily_sales = (
        filter_not_null(sales, "item_number", "sales_date", "item_retail_price")
        .groupBy("item_number", "sales_date", F.col("item_retail_price").alias("price"))
        .agg(F.count("*").alias("lines"), F.sum("bottles_sold").alias("bottles"))
        .groupBy("item_number", "sales_date")
        .agg(
            F.max(F.struct("lines", "price"))["price"].alias("new_price"),
            sum_units("bottles").alias("bottles"),
        )
        .withColumn("day", F.unix_date("sales_date"))
    )
    item_window = Window.partitionBy("item_number").orderBy("day")
    return daily_sales.select(
        "item_number",
        F.col("sales_date").alias("change_date"),
        F.lag("new_price").over(item_window).alias("old_price"),
        "new_price",
        F.coalesce(
            F.sum("bottles").over(item_window.rangeBetween(-days, -1)), F.lit(0)
        ).alias("bottles_before"),
        F.sum("bottles")
        .over(item_window.rangeBetween(0, days - 1))
        .alias("bottles_after"),
    ).filter(F.col("old_price") != F.col("new_price"))


def compute_launch_uptake(
    sales: DataFrame, weeks: int = 13, min_history_days: int = 90
) -> DataFrame:
    """Compute weekly store adoption of new items over their first ``weeks``.

    An item is new if its first sale comes at least ``min_history_days`` after the first sale of any item.
    """
    purchases = filter_not_null(
        sales, "item_number", "store_number", "sales_date"
    ).filter(F.col("bottles_sold") > 0)
    item_date_ranges = materialize(
        purchases.groupBy("item_number").agg(
            F.min("sales_date").alias("launch_date"), F.max("sales_date").alias("last")
        )
    )
    date_bounds = item_date_ranges.agg(
        F.min("launch_date").cast("string"), F.max("last").cast("string")
    ).first()
    first_date, last_date = (F.lit(date).cast("date") for date in date_bounds)
    launches = item_date_ranges.filter(
        F.datediff("launch_date", first_date) >= min_history_days
    ).drop("last")

    item_week_keys = ["item_number", "week_number"]
    first_week = F.min("week_number").over(
        Window.partitionBy("item_number", "store_number")
    )
    uptake = (
        join_lookup(purchases, launches, ["item_number"])
        .withColumn(
            "week_number", (F.datediff("sales_date", "launch_date") / 7).cast("int")
        )
        .filter(F.col("week_number") < weeks)
        .groupBy(*item_week_keys, "store_number")
        .agg(F.sum("bottles_sold").alias("bottles"))
        .withColumn("is_first", F.col("week_number") == first_week)
        .groupBy(*item_week_keys)
        .agg(
            F.sum("bottles").alias("bottles"),
            F.count_if("is_first").alias("new_stores"),
        )
    )
    stores_reached = F.sum("new_stores").over(
        Window.partitionBy("item_number").orderBy("week_number")
    )
    return (
        launches.withColumn(
            "week_number", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
        )
        .filter(F.date_add("launch_date", F.col("week_number") * 7) <= last_date)
        .join(uptake, item_week_keys, "left")
        .fillna({"bottles": 0, "new_stores": 0})
        .select(
            *item_week_keys,
            "launch_date",
            "bottles",
            "new_stores",
            stores_reached.alias("stores_reached"),
        )
    )
