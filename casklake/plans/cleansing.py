"""Data cleansing rules. Each is a projection: no row is dropped or merged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.functions.geo import split_point
from casklake.functions.parsing import FIRST_TWO_DIGIT_YEAR, parse_day_first
from casklake.functions.text import standardize

# Maps known variant spellings of category names to their canonical spelling.
CATEGORY_CORRECTIONS = {
    "American Cordials & Liqueur": "American Cordials & Liqueurs",
    "American Vodkas": "American Vodka",
    "Cocktails /RTD": "Cocktails / RTD",
    "Imported Cordials & Liqueur": "Imported Cordials & Liqueurs",
    "Imported Distilled Spirits Specialty": "Imported Distilled Spirit Specialty",
    "Imported Vodkas": "Imported Vodka",
    "Temporary &  Specialty Packages": "Temporary & Specialty Packages",
}


def cleanse_sales(
    sales: DataFrame, category_corrections: Mapping[str, str] = CATEGORY_CORRECTIONS
) -> DataFrame:
    """Title-case county names, correct category names, and add ``latitude`` and ``longitude``.

    Other columns pass through, and the operation is idempotent. Spark prunes the expressions for
    columns a query does not use, so it costs nothing to start every query from cleansed sales.
    """
    labels = cleansed_labels(
        F.col("county"), F.col("category_name"), category_corrections
    )
    return sales.withColumns(labels | split_point("store_location"))


def cleansed_labels(
    county: Column,
    category_name: Column,
    category_corrections: Mapping[str, str] = CATEGORY_CORRECTIONS,
) -> dict[str, Column]:
    """Return the county and category expressions used by :func:`cleanse_sales`, keyed by column name."""
    return {
        "county": F.initcap(county),
        "category_name": standardize(category_name, category_corrections),
    }


def cleanse_holidays(
    holidays: DataFrame, first_year: int = FIRST_TWO_DIGIT_YEAR
) -> DataFrame:
    """Return the ``date`` and ``holiday_name`` of each calendar record. Unparseable dates become null."""
    date = parse_day_first(F.col("date_text"), first_year)
    return holidays.select(date.alias("date"), F.col("holiday").alias("holiday_name"))


def cleanse_weather(weather: DataFrame) -> DataFrame:
    """Rename the temperature column to match the fact table. County names are left unchanged."""
    return weather.withColumnRenamed("average_temperature", "climate_temp")
