"""Vendor market share, reach, retention and prospect analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casklake.functions.dates import to_month_index
from casklake.functions.numbers import build_hll_sketch, safe_ratio, sum_amounts
from casklake.operators.frames import filter_not_null
from casklake.operators.ranking import (
    top_k_unseen,
    with_row_number,
    with_running_sums,
    assign_tied_ranks,
)
from casklake.sources.scratch import materialize


def compute_market_shares(sales: DataFrame) -> DataFrame:
    """Compute vendor spend, rank and share, plus market concentration, per year and category.

    Tied vendors share a rank. Concentration is the Herfindahl-Hirschman index (the sum of squared shares).
    """
    market_keys = ["year", "category_name"]
    vendor_spend = (
        filter_not_null(sales, "vendor_number", "sales_date")
        .groupBy(F.year("sales_date").alias("year"), "category_name", "vendor_number")
        .agg(sum_amounts("sales_usd").alias("total_spend"))
    )
    sum_exprs = {
        "rank": F.lit(1),
        "spend": F.col("total_spend"),
        "squares": F.pow("total_spend", 2),
    }
    ranked = with_running_sums(
        vendor_spend, sum_exprs, [F.desc("total_spend"), "vendor_number"], market_keys
    )
    return assign_tied_ranks(ranked, "rank", [*market_keys, "total_spend"]).select(
        *vendor_spend.columns,
        F.col("rank").cast("int"),
        safe_ratio("total_spend", "final_spend").alias("market_share"),
        safe_ratio(safe_ratio("final_squares", "final_spend"), "final_spend").alias(
            "concentration"
        ),
    )


def compute_store_retention(sales: DataFrame) -> DataFrame:
    """Compute quarterly store retention per vendor, with cohorts defined by quarter of first purchase."""
    active_quarters = (
        filter_not_null(sales, "vendor_number", "store_number", "sales_date")
        .filter(F.col("bottles_sold") > 0)
        .select(
            "vendor_number",
            "store_number",
            F.trunc("sales_date", "quarter").alias("quarter"),
        )
        .distinct()
        .withColumn(
            "cohort_start",
            F.min("quarter").over(Window.partitionBy("vendor_number", "store_number")),
        )
    )
    cohort_keys = ["vendor_number", "cohort_start"]
    quarters_since = (
        (to_month_index("quarter") - to_month_index("cohort_start")) / 3
    ).cast("int")
    active_counts = active_quarters.groupBy(
        *cohort_keys, quarters_since.alias("quarters_since")
    ).agg(F.count("*").alias("active_stores"))
    # Every store in a cohort is active in its first quarter, so the maximum active count is the cohort size.
    with_cohort_size = active_counts.withColumn(
        "cohort_stores", F.max("active_stores").over(Window.partitionBy(*cohort_keys))
    )
    retention = safe_ratio("active_stores", "cohort_stores").alias("retention")
    return with_cohort_size.select(
        *cohort_keys, "quarters_since", "cohort_stores", "active_stores", retention
    )


def find_prospects(sales: DataFrame, k: int = 5) -> DataFrame:
    """For each vendor and category, find the category's top ``k`` buyers that do not buy it from that vendor."""
    purchases = materialize(
        filter_not_null(sales, "store_number", "vendor_number", "category_name")
        .filter(F.col("sales_usd") > 0)
        .groupBy("category_name", "store_number", "vendor_number")
        .agg(F.sum("sales_usd").alias("spend"))
    )
    buyers = purchases.groupBy("category_name", "store_number").agg(
        sum_amounts("spend").alias("category_spend")
    )
    ranked_buyers = with_row_number(
        buyers, "place", [F.desc("category_spend"), "store_number"], ["category_name"]
    )
    prospects = top_k_unseen(
        ranked_buyers,
        purchases,
        chart="category_name",
        entry="store_number",
        holder="vendor_number",
        k=k,
    )
    return prospects.select(
        "vendor_number", "category_name", "rank", "store_number", "category_spend"
    )


def build_monthly_reach_sketches(sales: DataFrame) -> DataFrame:
    """Compute the line count and an HLL sketch of stores (at most 16 kB) per vendor and month."""
    return (
        filter_not_null(sales, "vendor_number", "store_number", "sales_date")
        .groupBy(
            "vendor_number",
            F.year("sales_date").alias("year"),
            F.month("sales_date").alias("month"),
        )
        .agg(
            F.count("*").alias("line_count"),
            build_hll_sketch("store_number").alias("stores"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each vendor's distinct store count per month, per year and overall by merging monthly HLL sketches."""
    grouping_sets = [
        ["vendor_number", "year", "month"],
        ["vendor_number", "year"],
        ["vendor_number"],
    ]
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("store_estimate"),
    )
