"""Fixed-effects regression of spend on temperature, holidays, weekends and trend."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.analytics.holidays import get_holiday_dates
from casklake.analytics.weather import aggregate_monthly_temperatures
from casklake.functions.numbers import sum_units
from casklake.operators.frames import filter_not_null, create_small_df
from casklake.plans.star import with_month
from casklake.schemas import COUNTY_MONTH_COLUMNS

FEATURE_COLUMNS = ("temperature", "holiday", "before_holiday", "weekend", "trend")
TREND_ORIGIN = datetime.date(2016, 1, 1)
LEAD_DAYS = 7


def build_county_day_features(
    sales: DataFrame, holidays: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build :data:`FEATURE_COLUMNS` and ``log_spend`` per county and date with positive spend and a temperature."""
    days_ahead = F.col("days_ahead")
    holiday_flags = (
        get_holiday_dates(holidays)
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(0), F.lit(LEAD_DAYS))))
        .groupBy(F.date_sub("sales_date", days_ahead).alias("sales_date"))
        .agg(
            (F.min(days_ahead) == 0).alias("holiday"),
            (F.max(days_ahead) > 0).alias("before_holiday"),
        )
    )
    daily = (
        filter_not_null(sales, "sales_date")
        .groupBy("county", "sales_date")
        .agg(F.sum("sales_usd").alias("spend"))
    )
    return (
        with_month(daily.filter(F.col("spend") > 0))
        .join(aggregate_monthly_temperatures(weather), COUNTY_MONTH_COLUMNS)
        .join(holiday_flags, "sales_date", "left")
        .fillna(False)
        .select(
            "county",
            F.log("spend").alias("log_spend"),
            "temperature",
            F.col("holiday").cast("double"),
            F.col("before_holiday").cast("double"),
            F.dayofweek("sales_date").isin(1, 7).cast("double").alias("weekend"),
            (F.datediff("sales_date", F.lit(TREND_ORIGIN)) / 365).alias("trend"),
        )
    )


def estimate_demand_effects(
    sales: DataFrame, holidays: DataFrame, weather: DataFrame
) -> DataFrame:
    """Estimate each feature's effect on log daily county spend, with one intercept per county.

    The temperature coefficient is per degree and the trend coefficient per 365 days; the other features are binary.
    """
    coefficients, count = fit_fixed_effects(
        build_county_day_features(sales, holidays, weather),
        "log_spend",
        FEATURE_COLUMNS,
        "county",
    )
    rows = [
        (feature, coefficient, count)
        for feature, coefficient in zip(FEATURE_COLUMNS, coefficients)
    ]
    return create_small_df(
        sales.sparkSession,
        rows,
        "term string, coefficient double, observation_count bigint",
    )


def fit_fixed_effects(
    df: DataFrame, target_col: str, feature_cols: Sequence[str], group_col: str
) -> tuple[list[float], int]:
    """Fit least squares with one intercept per group, and return the feature coefficients and the row count.

    Using within-group covariances eliminates the intercepts. Spark pools the covariances in one pass,
    leaving one equation per feature regardless of the number of groups. If the system is rank-deficient,
    the minimum-norm solution is returned.
    """
    columns = [*feature_cols, target_col]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    group_moments = df.groupBy(group_col).agg(
        F.count("*").alias("n"),
        *(
            (F.covar_pop(columns[i], columns[j]) * F.count("*")).alias(f"m_{i}_{j}")
            for i, j in index_pairs
        ),
    )
    count, *pooled_moments = group_moments.agg(
        *(sum_units(name) for name in group_moments.columns[1:])
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), moment in zip(index_pairs, pooled_moments):
        moments[i, j] = moments[j, i] = moment
    coefficients = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=None)[0]
    return coefficients.tolist(), count
