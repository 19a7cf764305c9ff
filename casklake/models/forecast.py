"""Monthly demand forecasts per county and category, backtested on the latest months.

Most series are too sparse to estimate their own seasonality or trend, so both are pooled across series::

    forecast = series level x category seasonal factor x market growth

The level is a recency-weighted mean of deseasonalized, detrended monthly demand. All three components are
simple aggregates, so no per-series model is fitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casklake.functions.dates import to_month_index, month_start
from casklake.functions.numbers import safe_ratio, sum_units
from casklake.operators.frames import filter_not_null
from casklake.operators.joins import broadcast_if_small
from casklake.sources.scratch import materialize

SERIES_KEYS = ["county_number", "category_name"]


def forecast_demand(
    sales: DataFrame,
    horizon: int = 3,
    half_life_months: float = 12.0,
    outlier_ratio: float = 10.0,
) -> DataFrame:
    """Hold out the last ``horizon`` months and forecast their bottles sold from all earlier months.

    Each row includes ``actual_bottles`` and a ``naive_bottles`` baseline taken from the last training month.
    A month with no sales in any series is treated as missing data. A month whose demand exceeds
    ``outlier_ratio`` times its typical value is treated as a data error.
    """
    monthly = materialize(
        filter_not_null(sales, *SERIES_KEYS, "sales_date")
        .filter(F.col("bottles_sold") > 0)
        .groupBy(*SERIES_KEYS, to_month_index("sales_date").alias("month"))
        .agg(F.sum("bottles_sold").alias("bottles"))
    )
    totals = dict(monthly.groupBy("month").agg(F.sum("bottles")).collect())
    cutoff_month = max(totals, default=0) - horizon
    train_totals = {
        month: total for month, total in totals.items() if month <= cutoff_month
    }
    decay = 0.5 ** (1 / half_life_months)
    growth = _estimate_monthly_growth(train_totals, decay)
    history = monthly.filter(F.col("month") <= cutoff_month).withColumn(
        "age", cutoff_month - F.col("month")
    )
    history = materialize(_replace_outliers(history, growth, outlier_ratio))
    return (
        _forecast_series(
            history,
            train_totals,
            range(cutoff_month + 1, cutoff_month + 1 + horizon),
            growth,
            decay,
        )
        .join(monthly, [*SERIES_KEYS, "month"], "left")
        .select(
            *SERIES_KEYS,
            month_start(F.col("month")).alias("month_start"),
            F.coalesce("bottles", F.lit(0)).alias("actual_bottles"),
            "naive_bottles",
            "forecast_bottles",
        )
    )


def _estimate_monthly_growth(totals: Mapping[int, int], decay: float) -> float:
    """Estimate the market's monthly growth factor as the recency-weighted median of observed growth.

    Each month is compared with the same calendar month of an earlier year. Falls back to month-over-month
    growth if no calendar month occurs twice.
    """
    by_season = sorted(totals, key=lambda month: (month % 12, month))
    pairs = [
        (old, new) for old, new in pairwise(by_season) if old % 12 == new % 12
    ] or list(pairwise(sorted(totals)))
    latest = max((new for _, new in pairs), default=0)
    rates = sorted(
        ((totals[new] / totals[old]) ** (1 / (new - old)), decay ** (latest - new))
        for old, new in pairs
    )
    cum_weights = list(accumulate(weight for _, weight in rates))
    return next(
        (
            rate
            for (rate, _), cum_weight in zip(rates, cum_weights)
            if cum_weight >= cum_weights[-1] / 2
        ),
        1.0,
    )


def _replace_outliers(
    history: DataFrame, growth: float, outlier_ratio: float
) -> DataFrame:
    """Add ``demand``: bottles sold, replaced by the typical value when above ``outlier_ratio`` times that value.

    The typical value is the series' detrended median, or the calendar month's median if that is higher and based
    on multiple observations. This avoids flagging annual peaks or the latest months of a growing series.
    """
    log_level = F.log("bottles") + F.col("age") * math.log(growth)
    median = F.percentile_approx(log_level, 0.5)
    season_window = Window.partitionBy(*SERIES_KEYS, F.pmod("month", 12))
    seasonal_median = F.when(
        F.count("*").over(season_window) > 1, median.over(season_window)
    )
    log_excess = log_level - F.greatest(
        median.over(Window.partitionBy(*SERIES_KEYS)), seasonal_median
    )
    shrinkage = F.when(
        log_excess > math.log(outlier_ratio), F.exp(-log_excess)
    ).otherwise(1.0)
    return history.withColumn("demand", F.col("bottles") * shrinkage)


def _forecast_series(
    history: DataFrame,
    train_months: Iterable[int],
    forecast_months: range,
    growth: float,
    decay: float,
) -> DataFrame:
    cutoff_month = forecast_months.start - 1

    def apply_decay(monthly_decay: float) -> tuple[Column, Column]:
        """Return a row's weighted demand and the exposure: the weighted ``season`` total of a series with level 1."""
        exposure_by_season = [0.0] * 12
        for month in train_months:
            exposure_by_season[month % 12] += (monthly_decay / growth) ** (
                cutoff_month - month
            )
        return F.col("demand") * F.pow(monthly_decay, "age"), F.get(
            F.lit(exposure_by_season), "season"
        )

    # In a shrinking market, discount older months by the growth factor so their larger volumes do not dominate.
    trend_discount = min(growth, 1.0)
    weighted_demand, exposure = apply_decay(trend_discount * decay)
    unit_demand = F.sum(F.col("factor") * exposure).over(
        Window.partitionBy("category_name")
    )
    seasonality = materialize(
        _compute_seasonal_factors(history, *apply_decay(trend_discount)).withColumn(
            "unit_demand", unit_demand
        )
    )

    level = F.coalesce(safe_ratio("weighted_demand", "unit_demand"), F.lit(0.0))
    return (
        history.groupBy(*SERIES_KEYS)
        .agg(
            F.sum(weighted_demand).alias("weighted_demand"),
            sum_units(F.when(F.col("age") == 0, F.col("bottles"))).alias(
                "naive_bottles"
            ),
        )
        .withColumn("month", F.explode(F.lit(list(forecast_months))))
        .withColumn("season", F.pmod("month", 12))
        .join(broadcast_if_small(seasonality), ["category_name", "season"])
        .withColumn(
            "forecast_bottles",
            level * F.col("factor") * F.pow(growth, F.col("month") - cutoff_month),
        )
    )


def _compute_seasonal_factors(
    history: DataFrame, weighted_demand: Column, exposure: Column
) -> DataFrame:
    """Return a factor per category and ``season`` (0 is January), averaging the category and market factors.

    Calendar months with no observations default to 1.
    """
    season_totals = [
        sum_units(F.when(F.pmod("month", 12) == season, weighted_demand))
        for season in range(12)
    ]
    by_category = (
        history.groupBy("category_name")
        .agg(F.array(*season_totals).alias("demand"))
        .select("category_name", F.posexplode("demand").alias("season", "demand"))
    )

    def compute_factors(
        demand: DataFrame, output_col: str, *group_by: str
    ) -> DataFrame:
        mean_demand = safe_ratio("demand", exposure)
        group_window = Window.partitionBy(*group_by)
        factor = F.coalesce(
            safe_ratio(mean_demand, F.avg(mean_demand).over(group_window)), F.lit(1.0)
        )
        return demand.select(*group_by, "season", factor.alias(output_col))

    market_factors = compute_factors(
        by_category.groupBy("season").agg(F.sum("demand").alias("demand")), "market"
    )
    joined = compute_factors(by_category, "own", "category_name").join(
        market_factors, "season"
    )
    return joined.select(
        "category_name",
        "season",
        ((F.col("own") + F.col("market")) / 2).alias("factor"),
    )
