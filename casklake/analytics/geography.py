"""Geospatial sales analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.functions.geo import parse_position
from casklake.functions.numbers import sum_amounts
from casklake.operators.frames import filter_not_null
from casklake.operators.neighbours import find_nearest_neighbours
from casklake.operators.ranking import first_per_group


def aggregate_sales_by_grid_cell(
    sales: DataFrame, cell_degrees: float = 0.25
) -> DataFrame:
    """Aggregate line count, store count and spend per grid cell. Lines without valid coordinates share a null cell."""
    cell_columns = [
        (F.floor(F.col("position")[name] / cell_degrees) * cell_degrees).alias(
            f"cell_{name}"
        )
        for name in ("latitude", "longitude")
    ]
    return (
        _aggregate_store_locations(sales)
        .groupBy(*cell_columns)
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("store_number").alias("store_count"),
            sum_amounts("spend").alias("total_spend"),
        )
    )


def find_nearby_stores(sales: DataFrame, k: int = 3, max_km: float = 10.0) -> DataFrame:
    """Find each store's ``k`` nearest neighbours within ``max_km``, using every store's latest valid position."""
    latest_valid_first = [
        F.isnull("position"),
        F.desc_nulls_last("last_sale"),
        "position",
    ]
    locations = first_per_group(
        _aggregate_store_locations(filter_not_null(sales, "store_number")),
        ["store_number"],
        latest_valid_first,
    )
    neighbours = find_nearest_neighbours(
        filter_not_null(locations, "position"), "store_number", k, max_km
    )
    return neighbours.withColumnRenamed("neighbour", "neighbour_number")


def _aggregate_store_locations(sales: DataFrame) -> DataFrame:
    """Aggregate by store and raw coordinates, so coordinates are parsed once per location instead of per line."""
    return (
        sales.groupBy("store_number", "latitude", "longitude")
        .agg(
            F.count("*").alias("lines"),
            F.sum("sales_usd").alias("spend"),
            F.max("sales_date").alias("last_sale"),
        )
        .withColumn("position", parse_position(F.col("latitude"), F.col("longitude")))
    )
