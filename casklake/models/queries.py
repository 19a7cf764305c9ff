"""Entry points that train and evaluate each model on a staging directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casklake.models import categories, demand, forecast, offers, segments
from casklake.plans.staging import Staging


def demand_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of temperature, holidays, weekends and trend on daily county spend."""
    staging = Staging(spark, data_dir)
    return demand.estimate_demand_effects(
        staging.sales(), staging.holidays(), staging.weather()
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into five segments by the mix of categories they buy."""
    return segments.cluster_stores(Staging(spark, data_dir).sales())


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new items per store and backtest them on the last 180 days."""
    return offers.backtest_recommendations(Staging(spark, data_dir).sales())


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on item descriptions to predict missing categories."""
    return categories.predict_categories(Staging(spark, data_dir).sales())


def forecast_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast bottles sold per county and category three months ahead, with actuals for comparison."""
    return forecast.forecast_demand(Staging(spark, data_dir).sales())
