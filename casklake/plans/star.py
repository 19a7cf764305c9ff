"""The star schema: five dimensions and one fact table, built from cleansed sales, holidays and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casklake.functions.dates import extract_calendar_parts
from casklake.functions.geo import split_point
from casklake.operators.joins import join_lookup
from casklake.schemas import (
    COUNTY_MONTH_COLUMNS,
    DELIVERIES,
    DIMENSION_COLUMNS,
    FACT,
    FACT_COLUMNS,
    LINEAGE_COLUMNS,
    MONTH_COLUMNS,
    STORE_FIELDS,
    VERSION_COLUMNS,
)


def build_dimension(sales: DataFrame, name: str) -> DataFrame:
    """Build ``items``, ``vendors``, ``counties`` or ``stores`` from the distinct combinations of its columns.

    The key is not unique: an item sold in two pack sizes has two rows, so joining on it double-counts
    its sales. See :mod:`casklake.plans.versions` for dimensions that avoid this fan-out.
    """
    if name == "stores":
        # Deduplicating before parsing the location cuts the runtime by a third. The filter on the count
        # stops the optimizer from collapsing this aggregation into the distinct() below.
        distinct_stores = (
            sales.groupBy("store_number", *STORE_FIELDS)
            .count()
            .filter(F.col("count") > 0)
        )
        sales = distinct_stores.withColumns(split_point("store_location"))
    return sales.select(*DIMENSION_COLUMNS[name]).distinct()


def with_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and ``holiday_name`` by ``sales_date``. A row repeats for each holiday name on its date."""
    holiday_lookup = holidays.select(
        F.col("date").alias("sales_date"), "holiday_name"
    ).distinct()
    is_holiday = F.col("holiday_name").isNotNull().alias("is_holiday")
    return join_lookup(df, holiday_lookup, ["sales_date"], "left").select(
        *df.columns, is_holiday, "holiday_name"
    )


def build_time_dimension(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return distinct sales dates with calendar and holiday attributes. Undated sales produce a null-date row."""
    dates = sales.select("sales_date").distinct()
    return with_holidays(
        dates.withColumns(extract_calendar_parts("sales_date")), holidays
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add the calendar ``sales_year`` and ``sales_month``, derived from ``sales_date``."""
    return df.withColumns(
        {"sales_year": F.year("sales_date"), "sales_month": F.month("sales_date")}
    )


def get_temperature_readings(weather: DataFrame) -> DataFrame:
    """Select ``climate_temp`` and the join keys, renamed to ``COUNTY_MONTH_COLUMNS`` to match sales."""
    return weather.select("county", "year", "month", "climate_temp").toDF(
        *COUNTY_MONTH_COLUMNS, "climate_temp"
    )


def get_numbered_readings(weather: DataFrame) -> DataFrame:
    """Return :func:`get_temperature_readings` with a 1-based ``reading_number`` within each county-month."""
    reading_number = F.row_number().over(
        Window.partitionBy(*COUNTY_MONTH_COLUMNS).orderBy("climate_temp")
    )
    return get_temperature_readings(weather).withColumn(
        "reading_number", reading_number
    )


def sales_fact(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the fact table by left joining sales to temperatures on exact county name, year and month.

    A line without a reading has a null temperature; one with several readings is repeated for each.
    """
    return join_lookup(
        with_month(sales),
        get_temperature_readings(weather),
        COUNTY_MONTH_COLUMNS,
        "left",
    ).select(*FACT_COLUMNS)


def monthly_fact(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Return :func:`sales_fact` with year and month partition columns."""
    return with_month(sales_fact(sales, weather))


def updatable_fact(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Return :func:`monthly_fact` with the ``LINEAGE_COLUMNS`` required by :mod:`casklake.maintenance.fact`."""
    missing_columns = {
        name: F.lit(None).cast(DELIVERIES[name].dataType)
        for name in VERSION_COLUMNS
        if name not in sales.columns
    }
    sales_with_month = with_month(sales.withColumns(missing_columns))
    fact = join_lookup(
        sales_with_month, get_numbered_readings(weather), COUNTY_MONTH_COLUMNS, "left"
    )
    return fact.select(*FACT_COLUMNS, *LINEAGE_COLUMNS, *MONTH_COLUMNS)


def dimensions(sales: DataFrame, holidays: DataFrame) -> dict[str, DataFrame]:
    """Build all five dimensions, keyed by table name."""
    return {
        **{name: build_dimension(sales, name) for name in DIMENSION_COLUMNS},
        "time": build_time_dimension(sales, holidays),
    }


def build_star_schema(
    sales: DataFrame, holidays: DataFrame, weather: DataFrame
) -> dict[str, DataFrame]:
    """Build all six tables, keyed by table name."""
    return {**dimensions(sales, holidays), FACT: sales_fact(sales, weather)}
