"""Impute missing counties and temperatures for sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casklake.analytics.weather import aggregate_monthly_temperatures
from casklake.operators.frames import filter_not_null
from casklake.operators.joins import join_lookup
from casklake.quality.audits import find_weather_gaps
from casklake.quality.spellings import apply_rules, cleanse_rule_spellings
from casklake.schemas import COUNTY_MONTH_COLUMNS
from casklake.sources.scratch import materialize


def impute_counties(sales: DataFrame) -> DataFrame:
    """Return each line with a null county, along with a county forward- or back-filled from the same store.

    ``source_date`` is the latest date with a county on or before the line's date, or else the earliest after it.
    Ties on a date resolve to the smallest county. The windows run over one row per store and date.
    """
    keys = ["store_number", "sales_date"]
    store_days = (
        filter_not_null(sales, *keys)
        .select(*keys, "county")
        .distinct()
        .groupBy(*keys)
        .agg(
            F.min("county").alias("county"),
            F.bool_or(F.isnull("county")).alias("has_gap"),
        )
    )
    candidate = F.when(F.isnotnull("county"), F.struct("sales_date", "county"))
    store_window = Window.partitionBy("store_number").orderBy("sales_date")
    last_known = F.max(candidate).over(store_window)
    first_known = F.min(candidate).over(
        store_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    fill_values = (
        store_days.withColumn("donor", F.coalesce(last_known, first_known))
        .filter("has_gap")
        .select(
            *keys,
            F.col("donor.county").alias("filled_county"),
            F.col("donor.sales_date").alias("source_date"),
        )
    )
    missing_county = sales.filter(F.isnull("county")).select("invoice_number", *keys)
    return join_lookup(missing_county, materialize(fill_values), keys, "left")


def estimate_temperatures(
    sales: DataFrame, weather: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Estimate a temperature for each county-month with sales but no reading, ignoring null counties and dates.

    ``rules`` from :func:`~casklake.quality.spellings.propose_rules` first map a misspelt county to its
    ``weather_county``. The ``basis`` is the first available of:

    * ``reading``: that county's own reading for the month.
    * ``county_offset``: the month's mean across all counties, plus the county's average offset from that mean.
    * ``month_mean``: the month's mean alone, for a county with no readings.
    * ``other_years``: the county's mean for that calendar month, when the whole month's readings are missing.
    * ``season_mean``: that calendar month's mean across all years and counties, plus any county offset.
    * ``none``: that calendar month has no readings in any year, so the estimate is null.
    """
    keys = ["county", "year", "month"]
    gaps = filter_not_null(find_weather_gaps(sales, weather), *keys).withColumn(
        "as_sold", F.col("county")
    )
    if rules is not None:
        gaps = apply_rules(gaps, cleanse_rule_spellings(rules), ["county"])

    readings = filter_not_null(
        aggregate_monthly_temperatures(weather), *COUNTY_MONTH_COLUMNS
    ).toDF(*keys, "reading")
    monthly_means = readings.groupBy("year", "month").agg(
        F.avg("reading").alias("month_mean")
    )
    offset = F.avg(F.col("reading") - F.col("month_mean")).alias("offset")
    gaps_with_stats = (
        gaps.join(readings, keys, "left")
        .join(monthly_means, ["year", "month"], "left")
        .join(
            readings.join(monthly_means, ["year", "month"])
            .groupBy("county")
            .agg(offset),
            "county",
            "left",
        )
        .join(
            readings.groupBy("county", "month").agg(F.avg("reading").alias("usual")),
            ["county", "month"],
            "left",
        )
        .join(
            monthly_means.groupBy("month").agg(
                F.avg("month_mean").alias("season_mean")
            ),
            "month",
            "left",
        )
    )
    estimates = {
        "reading": F.col("reading"),
        "county_offset": F.col("month_mean") + F.col("offset"),
        "month_mean": F.col("month_mean"),
        "other_years": F.col("usual"),
        "season_mean": F.col("season_mean") + F.coalesce("offset", F.lit(0.0)),
    }
    basis = F.coalesce(
        *(F.when(value.isNotNull(), name) for name, value in estimates.items()),
        F.lit("none"),
    )
    return gaps_with_stats.select(
        F.col("as_sold").alias("county"),
        "year",
        "month",
        "line_count",
        F.col("county").alias("weather_county"),
        F.coalesce(*estimates.values()).alias("estimated_temp"),
        basis.alias("basis"),
    )
