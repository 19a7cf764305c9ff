"""Relationship between temperature and sales. Sales are aggregated by month before the weather join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import is_finite, safe_ratio, sum_amounts
from casklake.operators.frames import filter_not_null
from casklake.plans.star import get_temperature_readings, with_month
from casklake.schemas import COUNTY_MONTH_COLUMNS


def aggregate_monthly_temperatures(weather: DataFrame) -> DataFrame:
    """Average the finite readings into one ``temperature`` per county and month."""
    # If all readings are equal, use that value directly: a floating-point average may not reproduce it exactly.
    mean = F.when(_has_variation("climate_temp"), F.avg("climate_temp")).otherwise(
        F.min("climate_temp")
    )
    readings = get_temperature_readings(weather).filter(is_finite("climate_temp"))
    return readings.groupBy(*COUNTY_MONTH_COLUMNS).agg(mean.alias("temperature"))


def compute_temperature_effect(
    sales: DataFrame, weather: DataFrame, band_width: int = 10
) -> DataFrame:
    """Compute mean county-month spend per temperature band, excluding months without a reading."""
    band_start = (F.floor(F.col("temperature") / band_width) * band_width).alias(
        "band_start"
    )
    return (
        _aggregate_monthly_spend_with_temperature(sales, weather)
        .groupBy(band_start)
        .agg(
            F.count("*").alias("county_months"),
            sum_amounts("spend").alias("total_spend"),
        )
        .withColumn("mean_spend", safe_ratio("total_spend", "county_months"))
    )


def compute_temperature_sensitivity(
    sales: DataFrame, weather: DataFrame, min_months: int = 3
) -> DataFrame:
    """Regress spend on temperature per county and category, returning slope (dollars per degree) and correlation."""
    covariance = F.covar_pop("spend", "temperature")
    slope = F.when(
        _has_variation("temperature"), safe_ratio(covariance, F.var_pop("temperature"))
    )
    stddev_product = F.stddev_pop("spend") * F.stddev_pop("temperature")
    correlation = F.when(
        _has_variation("temperature") & _has_variation("spend"),
        safe_ratio(covariance, stddev_product),
    )
    return (
        _aggregate_monthly_spend_with_temperature(sales, weather, "category_name")
        .groupBy("county", "category_name")
        .agg(
            F.count("*").alias("month_count"),
            slope.alias("slope"),
            correlation.alias("correlation"),
        )
        .filter(F.col("month_count") >= min_months)
    )


def _aggregate_monthly_spend_with_temperature(
    sales: DataFrame, weather: DataFrame, *extra_keys: str
) -> DataFrame:
    by_month = with_month(filter_not_null(sales, "sales_date", *extra_keys)).groupBy(
        *COUNTY_MONTH_COLUMNS, *extra_keys
    )
    return by_month.agg(sum_amounts("sales_usd").alias("spend")).join(
        aggregate_monthly_temperatures(weather), COUNTY_MONTH_COLUMNS
    )


def _has_variation(column: str) -> Column:
    return F.min(column) < F.max(column)
