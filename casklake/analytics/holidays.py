"""Effect of holidays on sales. Sales are aggregated by date before any calendar join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casklake.functions.numbers import safe_ratio, sum_amounts
from casklake.functions.text import normalize_apostrophes
from casklake.operators.frames import filter_not_null
from casklake.plans.star import with_holidays
from casklake.sources.scratch import materialize


def aggregate_daily_spend(sales: DataFrame) -> DataFrame:
    """Aggregate line count and spend for each date with sales."""
    by_date = filter_not_null(sales, "sales_date").groupBy("sales_date")
    return by_date.agg(
        F.count("*").alias("line_count"), sum_amounts("sales_usd").alias("total_spend")
    )


def get_holiday_dates(holidays: DataFrame) -> DataFrame:
    """Return the distinct non-null dates of named holidays as ``sales_date``."""
    return (
        filter_not_null(holidays, "date", "holiday_name")
        .select(F.col("date").alias("sales_date"))
        .distinct()
    )


def holiday_effect(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare spend per trading day between holidays and non-holidays."""
    holiday_flags = get_holiday_dates(holidays).withColumn("flag", F.lit(True))
    return (
        aggregate_daily_spend(sales)
        .join(holiday_flags, "sales_date", "left")
        .groupBy(F.isnotnull("flag").alias("is_holiday"))
        .agg(
            F.count("*").alias("sales_days"),
            sum_amounts("total_spend").alias("total_spend"),
        )
        .withColumn("spend_per_day", safe_ratio("total_spend", "sales_days"))
    )


def get_holiday_sales(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each holiday that had sales, with the full line count and spend for its date."""
    holiday_sales = with_holidays(aggregate_daily_spend(sales), holidays).filter(
        "is_holiday"
    )
    weekday = F.dayofweek("sales_date").alias("weekday")
    return holiday_sales.select(
        "sales_date", "holiday_name", weekday, "line_count", "total_spend"
    )


def compute_holiday_window_spend(
    sales: DataFrame, holidays: DataFrame, days: int = 7
) -> DataFrame:
    """Compute spend and lift over the weekday baseline for each day within ``days`` before or after a holiday.

    The baseline is the mean spend for that weekday from the first to the last sale, including days with no sales.
    """
    daily_spend = materialize(aggregate_daily_spend(sales))
    date_range = daily_spend.agg(
        F.sequence(F.min("sales_date"), F.max("sales_date")).alias("dates")
    )
    weekday_window = Window.partitionBy(F.dayofweek("sales_date"))
    calendar = (
        date_range.select(F.explode("dates").alias("sales_date"))
        .join(daily_spend, "sales_date", "left")
        .withColumn(
            "usual",
            safe_ratio(
                F.sum("total_spend").over(weekday_window),
                F.count("*").over(weekday_window),
            ),
        )
    )
    holiday_offsets = (
        filter_not_null(holidays, "date", "holiday_name")
        .select("date", normalize_apostrophes("holiday_name").alias("holiday_name"))
        .distinct()
        .withColumn("day_offset", F.explode(F.sequence(F.lit(-days), F.lit(days))))
        .withColumn("sales_date", F.date_add("date", "day_offset"))
    )
    return (
        holiday_offsets.join(calendar, "sales_date")
        .groupBy("holiday_name", "day_offset")
        .agg(
            F.count("*").alias("day_count"),
            sum_amounts("total_spend").alias("total_spend"),
            safe_ratio(sum_amounts("total_spend"), F.sum("usual")).alias("lift"),
        )
    )
