"""Analytics query entry points. Each runs against a staging directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casklake.analytics import (
    geography,
    holidays,
    items,
    orders,
    returns,
    stores,
    totals,
    vendors,
    weather,
)
from casklake.plans import star
from casklake.plans.staging import Staging
from casklake.sources.scratch import scratch_path
from casklake.sources.versioned_table import VersionedTable


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by bottles sold, using the fact table and the items dimension."""
    staging = Staging(spark, data_dir)
    sales = staging.sales()
    return totals.top_items(
        star.sales_fact(sales, staging.weather()), star.build_dimension(sales, "items")
    )


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five counties by store spend, using the fact table and the counties dimension."""
    staging = Staging(spark, data_dir)
    sales = staging.sales()
    return totals.top_counties(
        star.sales_fact(sales, staging.weather()),
        star.build_dimension(sales, "counties"),
    )


def top_items_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by bottles sold per county and year, counting each sales line once."""
    return totals.get_top_items_per_county(Staging(spark, data_dir).sales())


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.5% of all bottles sold."""
    return totals.find_popular_items(Staging(spark, data_dir).sales())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales totals and subtotals by year, county and category."""
    return totals.build_sales_cube(Staging(spark, data_dir).sales())


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly spend month over month and year over year."""
    return totals.compute_monthly_trend(Staging(spark, data_dir).sales())


def spend_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year spend change into volume, price, new items and dropped items."""
    return totals.decompose_spend_change(Staging(spark, data_dir).sales())


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend per trading day between holidays and non-holidays."""
    staging = Staging(spark, data_dir)
    return holidays.holiday_effect(staging.sales(), staging.holidays())


def holiday_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holiday rows of the time dimension, with each date's sales."""
    staging = Staging(spark, data_dir)
    return holidays.get_holiday_sales(staging.sales(), staging.holidays())


def holiday_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend and lift for the week before and after each holiday."""
    staging = Staging(spark, data_dir)
    return holidays.compute_holiday_window_spend(staging.sales(), staging.holidays())


def temperature_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean county-month spend per ten-degree temperature band."""
    staging = Staging(spark, data_dir)
    return weather.compute_temperature_effect(staging.sales(), staging.weather())


def temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress monthly spend on temperature for each county and category."""
    staging = Staging(spark, data_dir)
    return weather.compute_temperature_sensitivity(staging.sales(), staging.weather())


def store_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily, trailing 28-day and cumulative spend."""
    return stores.compute_rolling_spend(Staging(spark, data_dir).sales())


def store_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stores by spend, with cumulative market share to show concentration."""
    return stores.compute_spend_concentration(Staging(spark, data_dir).sales())


def store_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store from 1 to 5 on recency, frequency and spend (RFM) for campaign targeting."""
    return stores.compute_rfm_scores(Staging(spark, data_dir).sales())


def store_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder intervals per store and item, and flag overdue reorders."""
    return stores.compute_reorder_intervals(Staging(spark, data_dir).sales())


def store_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group store numbers that belong to the same business across changes of owner, name or address."""
    return stores.resolve_store_identities(Staging(spark, data_dir).sales())


def sales_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store count and spend per quarter-degree grid cell."""
    return geography.aggregate_sales_by_grid_cell(Staging(spark, data_dir).sales())


def nearby_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's three nearest neighbours within ten kilometres, for local campaigns."""
    return geography.find_nearby_stores(Staging(spark, data_dir).sales())


def vendor_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vendor spend, share and rank, plus market concentration, per category and year."""
    return vendors.compute_market_shares(Staging(spark, data_dir).sales())


def vendor_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly store retention per vendor, with cohorts defined by quarter of first purchase."""
    return vendors.compute_store_retention(Staging(spark, data_dir).sales())


def vendor_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vendor and category, find the category's top five buyers that do not yet buy it from that vendor."""
    return vendors.find_prospects(Staging(spark, data_dir).sales())


def approx_vendor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an HLL sketch per vendor and month, then estimate distinct store counts from the sketches alone."""
    sketch_table = VersionedTable(spark, scratch_path(spark, "vendor-months"))
    sketch_table.write(
        vendors.build_monthly_reach_sketches(Staging(spark, data_dir).sales())
    )
    return vendors.estimate_reach(sketch_table.read())


def item_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wholesaler's margin and markup per item and year."""
    return items.compute_margins(Staging(spark, data_dir).sales())


def price_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's price per litre to the median of its category."""
    return items.compare_prices_to_category_median(Staging(spark, data_dir).sales())


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's price changes, with bottles sold in the four weeks before and after."""
    return items.compute_price_change_response(Staging(spark, data_dir).sales())


def item_launch_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly store adoption of new items over their first thirteen weeks."""
    return items.compute_launch_uptake(Staging(spark, data_dir).sales())


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that stores frequently order together, for cross-promotions."""
    return orders.find_frequent_item_pairs(Staging(spark, data_dir).sales())


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four items that frequently appear in the same order."""
    return orders.find_frequent_bundles(Staging(spark, data_dir).sales())


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its purchase, flagging returns that are unmatched or exceed the purchased quantity."""
    return returns.match_returns(Staging(spark, data_dir).sales())
