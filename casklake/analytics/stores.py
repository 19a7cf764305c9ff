"""Store purchasing analytics. Windows run on daily aggregates, and global rankings are distributed across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casklake.functions.numbers import safe_ratio, sum_amounts, integer_divide
from casklake.operators.components import group_by_shared_keys
from casklake.operators.frames import filter_not_null
from casklake.operators.joins import join_lookup
from casklake.operators.quantiles import value_distribution
from casklake.operators.ranking import with_running_sums
from casklake.schemas import TOTAL
from casklake.sources.scratch import materialize


def compute_rolling_spend(sales: DataFrame, days: int = 28) -> DataFrame:
    """Compute each store's daily spend, rolling spend over the trailing ``days`` calendar days, and running total."""
    daily_spend = (
        filter_not_null(sales, "store_number", "sales_date")
        .groupBy("store_number", "sales_date")
        .agg(sum_amounts("sales_usd").alias("day_spend"))
    )
    cumulative_window = Window.partitionBy("store_number").orderBy("day")
    trailing_window = cumulative_window.rangeBetween(1 - days, 0)
    return daily_spend.withColumn("day", F.unix_date("sales_date")).select(
        *daily_spend.columns,
        F.sum("day_spend")
        .over(trailing_window)
        .cast(TOTAL)
        .alias(f"spend_{days}_days"),
        F.count("*").over(trailing_window).cast("int").alias(f"active_days_{days}"),
        F.sum("day_spend").over(cumulative_window).cast(TOTAL).alias("spend_to_date"),
    )


def compute_spend_concentration(sales: DataFrame) -> DataFrame:
    """Rank all stores by spend, with their individual and cumulative market share."""
    store_spend = (
        filter_not_null(sales, "store_number")
        .groupBy("store_number")
        .agg(sum_amounts("sales_usd").alias("total_spend"))
    )
    sum_exprs = {"rank": F.lit(1), "spend": F.col("total_spend")}
    return with_running_sums(
        store_spend, sum_exprs, [F.desc("total_spend"), "store_number"]
    ).select(
        "store_number",
        "rank",
        "total_spend",
        F.col("spend").cast(TOTAL).alias("cumulative_spend"),
        safe_ratio("total_spend", "final_spend").alias("spend_share"),
        safe_ratio("spend", "final_spend").alias("cumulative_share"),
    )


def compute_rfm_scores(sales: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each store from 1 to ``num_buckets`` on recency, frequency and spend.

    Scores are based on the fraction of stores that rank strictly lower, so tied stores get the same score.
    """
    store_metrics = materialize(
        filter_not_null(sales, "store_number", "sales_date")
        .groupBy("store_number")
        .agg(
            F.max(F.unix_date("sales_date")).alias("recency"),
            F.count_distinct("sales_date").alias("frequency"),
            sum_amounts("sales_usd").alias("spend"),
        )
    )
    measures = ["recency", "frequency", "spend"]
    unpivoted = store_metrics.unpivot("store_number", measures, "measure", "value")
    count_below = F.col("at_or_below") - F.col("occurrences")
    score = (
        (integer_divide(count_below * num_buckets, F.col("final_at_or_below")) + 1)
        .cast("int")
        .alias("score")
    )
    score_lookup = value_distribution(unpivoted, "value", ["measure"]).select(
        "measure", "value", score
    )

    def pivot_measure(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    scored = (
        join_lookup(unpivoted, materialize(score_lookup), ["measure", "value"])
        .groupBy("store_number")
        .agg(
            pivot_measure("recency", "value").cast("int").alias("recency_days"),
            pivot_measure("frequency", "value").cast("long").alias("order_days"),
            pivot_measure("spend", "value").cast(TOTAL).alias("total_spend"),
            *(
                pivot_measure(measure, "score").alias(f"{measure}_score")
                for measure in measures
            ),
        )
    )
    return scored.withColumn(
        "recency_days",
        store_metrics.agg(F.max("recency")).scalar() - F.col("recency_days"),
    )


def compute_reorder_intervals(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute the days between orders per store and item, and flag overdue reorders.

    Only distinct dates are collected, so each store-item array stays small regardless of the line count.
    """
    purchases = filter_not_null(
        sales, "store_number", "item_number", "sales_date"
    ).filter(F.col("bottles_sold") > 0)
    dates = F.col("dates")
    gaps = F.col("gaps")
    gap_count = F.size("dates") - 1
    date_diffs = F.zip_with(
        F.slice(dates, 2, gap_count), F.slice(dates, 1, gap_count), F.datediff
    )
    median = (
        F.get(gaps, F.shiftright(gap_count - 1, 1))
        + F.get(gaps, F.shiftright(gap_count, 1))
    ) / 2
    return (
        purchases.groupBy("store_number", "item_number")
        .agg(F.sort_array(F.collect_set("sales_date")).alias("dates"))
        .filter(F.size(dates) >= max(min_orders, 2))
        .withColumn("gaps", F.sort_array(date_diffs))
        .select(
            "store_number",
            "item_number",
            F.size(dates).cast("long").alias("order_days"),
            F.array_max(dates).alias("last_order"),
            median.alias("median_gap"),
            F.array_max(gaps).alias("longest_gap"),
        )
        .withColumn(
            "days_since_last",
            F.datediff(sales.agg(F.max("sales_date")).scalar(), "last_order"),
        )
        .withColumn("overdue", F.col("days_since_last") > F.col("longest_gap"))
    )


def resolve_store_identities(sales: DataFrame) -> DataFrame:
    """Group store numbers into businesses by matching on address or name within a city.

    Matching is transitive (connected components) and ignores case and leading or trailing spaces.
    """
    normalized_columns = [
        F.lower(F.trim(name)).alias(name) for name in ("city", "address", "store_name")
    ]
    store_attributes = (
        filter_not_null(sales, "store_number")
        .select("store_number", "city", "address", "store_name")
        .distinct()
    )
    normalized = materialize(
        store_attributes.select("store_number", *normalized_columns)
    )
    match_keys = normalized.unpivot(
        ["store_number", "city"], ["address", "store_name"], "kind", "text"
    )
    valid_match_keys = match_keys.filter((F.col("city") != "") & (F.col("text") != ""))
    roots = group_by_shared_keys(
        valid_match_keys, "store_number", ["city", "kind", "text"]
    )
    stores = (
        normalized.select("store_number").distinct().join(roots, "store_number", "left")
    )
    store_groups = stores.select(
        "store_number", F.coalesce("root", "store_number").alias("group_number")
    )
    group_sizes = roots.groupBy(F.col("root").alias("group_number")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return join_lookup(store_groups, group_sizes, ["group_number"], "left").fillna(
        {"group_size": 1}
    )
