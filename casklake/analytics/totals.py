"""Sales rankings, totals and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casklake.functions.dates import to_month_index
from casklake.functions.numbers import safe_ratio, sum_amounts, sum_units
from casklake.operators.frames import filter_not_null, union_all_by_name
from casklake.operators.ranking import top_k, top_k_per_group
from casklake.schemas import TOTAL
from casklake.sources.scratch import materialize


def get_top_k_by_sum(
    fact: DataFrame,
    dimension: DataFrame,
    join_key: str,
    label: str,
    measure: str,
    k: int,
) -> DataFrame:
    """Return the top ``k`` dimension labels by the sum of a fact ``measure``, as ``rank, label, total``.

    Uses left join semantics: a key matching several dimension rows is counted once per match. The fact
    table is pre-aggregated by ``join_key``, so only one row per key is joined.
    """
    key_totals = fact.groupBy(join_key).agg(F.sum(measure).alias("total"))
    label_totals = (
        key_totals.join(dimension, join_key, "left")
        .groupBy(label)
        .agg(F.sum("total").alias("total"))
    )
    return top_k(label_totals, [F.desc_nulls_last("total"), F.asc_nulls_last(label)], k)


def top_items(fact: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by bottles sold. Items with the same description are aggregated together."""
    ranked = get_top_k_by_sum(
        fact, items, "item_number", "description", "bottles_sold", k
    )
    return ranked.withColumnRenamed("total", "total_bottles_sold")


def top_counties(fact: DataFrame, counties: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` counties by store spend."""
    ranked = get_top_k_by_sum(fact, counties, "county_number", "county", "sales_usd", k)
    return ranked.select(
        "rank", "county", F.col("total").cast(TOTAL).alias("total_spend")
    )


def get_top_items_per_county(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by bottles sold per county and year, with their share of that group's total."""
    market_keys = ["county_number", "year"]
    product_totals = (
        filter_not_null(sales, "county_number", "sales_date", "description")
        .groupBy("county_number", F.year("sales_date").alias("year"), "description")
        .agg(sum_units("bottles_sold").alias("total_bottles_sold"))
    )
    market_totals = product_totals.groupBy(*market_keys).agg(
        F.sum("total_bottles_sold").alias("all_bottles")
    )
    top_products = top_k_per_group(
        product_totals, market_keys, [F.desc("total_bottles_sold"), "description"], k
    )
    share = safe_ratio("total_bottles_sold", "all_bottles").alias("bottle_share")
    return top_products.join(market_totals, market_keys).select(
        *market_keys, "rank", "description", "total_bottles_sold", share
    )


def find_popular_items(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products that account for at least ``min_share`` of all bottles sold, excluding returns.

    Counts are exact. Partial aggregation already reduces each task's rows to one counter per product, so
    a frequency sketch would not shuffle less data, and the counters are merged in parallel.
    """
    purchases = filter_not_null(sales, "description").filter(F.col("bottles_sold") > 0)
    product_totals = materialize(
        purchases.groupBy("description").agg(
            F.sum("bottles_sold").alias("bottles_estimate")
        )
    )
    with_grand_total = product_totals.withColumn(
        "all_bottles", product_totals.agg(F.sum("bottles_estimate")).scalar()
    )
    return with_grand_total.filter(
        safe_ratio("bottles_estimate", "all_bottles") >= min_share
    )


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of sales totals and subtotals by year, county and category.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions: year (4), county (2) and category (1).
    Sales are pre-aggregated to one row per cube cell and store to avoid expanding the raw lines eightfold.
    """
    dimensions = ["year", "county", "category_name"]
    measures = {
        "total_bottles": "bottles_sold",
        "total_litres": "volume_sold_litres",
        "total_spend": "sales_usd",
    }
    store_totals = (
        sales.withColumn("year", F.year("sales_date"))
        .groupBy(*dimensions, "store_number")
        .agg(
            F.count("*").alias("line_count"),
            *(F.sum(column).alias(name) for name, column in measures.items()),
        )
    )
    cube = store_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("line_count").alias("line_count"),
        F.count_distinct("store_number").alias("store_count"),
        sum_units("total_bottles").alias("total_bottles"),
        sum_amounts("total_litres").alias("total_litres"),
        sum_amounts("total_spend").alias("total_spend"),
    )
    return cube.select("level", *dimensions, "line_count", "store_count", *measures)


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Compare each category's monthly spend month over month and year over year."""
    monthly_spend = (
        filter_not_null(sales, "sales_date")
        .groupBy("category_name", F.trunc("sales_date", "month").alias("month_start"))
        .agg(sum_amounts("sales_usd").alias("total_spend"))
        .withColumn("month", to_month_index("month_start"))
    )
    category_window = Window.partitionBy("category_name").orderBy("month")
    ytd_window = Window.partitionBy("category_name", F.year("month_start")).orderBy(
        "month"
    )
    previous_year_spend = F.max("total_spend").over(
        category_window.rangeBetween(-12, -12)
    )
    return monthly_spend.select(
        "category_name",
        "month_start",
        "total_spend",
        F.max("total_spend")
        .over(category_window.rangeBetween(-1, -1))
        .alias("previous_month_spend"),
        previous_year_spend.alias("previous_year_spend"),
        safe_ratio(
            F.col("total_spend") - previous_year_spend, previous_year_spend
        ).alias("yearly_growth"),
        F.sum("total_spend").over(ytd_window).cast(TOTAL).alias("year_to_date_spend"),
    )


def decompose_spend_change(sales: DataFrame) -> DataFrame:
    """Decompose the year-over-year spend change per category, including the null category. Undated lines are excluded.

    ``previous_spend + volume_effect + price_effect + new_item_spend - dropped_item_spend + other_change`` equals
    ``total_spend``. For items sold in both years, ``volume_effect`` is the change in bottles at the previous year's
    price and ``price_effect`` is the remainder. ``other_change`` covers returns and lines without an item or bottles.
    ``is_partial`` is true when the dataset as a whole covers fewer than twelve months of either year.
    """
    year = F.col("year")
    bottles = F.col("bottles")
    spend = F.col("spend")
    item = F.when(
        (F.col("bottles_sold") > 0) & F.isnotnull("sales_usd"), F.col("item_number")
    )
    item_totals = materialize(
        filter_not_null(sales, "sales_date")
        .groupBy(
            "category_name", item.alias("item"), F.year("sales_date").alias("year")
        )
        .agg(
            F.sum("bottles_sold").alias("bottles"),
            F.sum("sales_usd").alias("spend"),
            F.bit_or(F.pow(2, F.month("sales_date")).cast("int")).alias("months"),
        )
    )
    previous_totals = item_totals.withColumn("year", year + 1).toDF(
        *item_totals.columns[:3], "old_bottles", "old_spend", "old_months"
    )
    combined = union_all_by_name([item_totals, previous_totals])
    agg_exprs = [
        F.max(name).alias(name)
        for name in ("bottles", "spend", "old_bottles", "old_spend")
    ]
    is_full_year = [
        F.bit_count(F.bit_or(name)).eqNullSafe(12) for name in ("months", "old_months")
    ]
    year_coverage = combined.groupBy("year").agg(
        (~(is_full_year[0] & is_full_year[1])).alias("is_partial")
    )

    is_item = F.isnotnull("item")
    old_price = safe_ratio("old_spend", "old_bottles")
    other_change = sum_amounts(F.when(~is_item, spend)) - sum_amounts(
        F.when(~is_item, F.col("old_spend"))
    )
    drivers = (
        combined.filter(
            (year > item_totals.agg(F.min(year)).scalar())
            & (year <= item_totals.agg(F.max(year)).scalar())
        )
        .groupBy("category_name", "item", "year")
        .agg(*agg_exprs)
        .groupBy("category_name", "year")
        .agg(
            sum_amounts("old_spend").alias("previous_spend"),
            sum_units(
                F.when(is_item, (bottles - F.col("old_bottles")) * old_price)
            ).alias("volume_effect"),
            sum_units(F.when(is_item, spend - bottles * old_price)).alias(
                "price_effect"
            ),
            sum_amounts(F.when(is_item & F.isnull("old_spend"), spend)).alias(
                "new_item_spend"
            ),
            sum_amounts(F.when(is_item & F.isnull(spend), F.col("old_spend"))).alias(
                "dropped_item_spend"
            ),
            other_change.cast(TOTAL).alias("other_change"),
            sum_amounts(spend).alias("total_spend"),
        )
    )
    # Safe to broadcast: there is only one row per calendar year.
    return drivers.join(F.broadcast(year_coverage), "year").select(
        *drivers.columns, "is_partial"
    )
