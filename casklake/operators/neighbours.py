"""Exact geospatial k-nearest-neighbour search whose cost does not depend on point density.

A single grid with cells as wide as the search radius would compare every pair of points in a dense city.
Instead, points are counted in a hierarchical grid whose cell width halves at each level. Any cell containing
a point and ``k`` others gives an upper bound on the distance to its neighbours. Each point searches only
that radius, at the matching grid level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.functions.geo import cartesian_km, distance_km
from casklake.operators.frames import repartition_for_fanout
from casklake.operators.joins import join_lookup
from casklake.operators.ranking import top_k_per_group
from casklake.sources.scratch import materialize

_AXES = ("x", "y", "z")
_CELL_COLUMNS = ["level", *(f"cell_{axis}" for axis in _AXES)]
_MAX_GRID_LEVEL = 20
# Added to each search radius, so that floating-point error cannot exclude a point on the boundary.
_MARGIN_KM = 1e-7


def find_nearest_neighbours(
    points: DataFrame, key: str, k: int, max_km: float
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within ``max_km``.

    ``points`` has one row per ``key``, with a ``position`` struct of latitude and longitude. Returns
    ``key``, ``rank``, ``neighbour`` and ``distance_km``; distance ties are broken by key.
    """
    if k < 1 or max_km <= 0:
        raise ValueError("k and max_km must be positive")
    points = materialize(points.select(key, "position"))
    # Among points at the same position, only the k + 1 smallest keys can be selected as neighbours.
    eligible = top_k_per_group(points, ["position"], [key], k + 1)
    indexed_points = (
        repartition_for_fanout(
            eligible.withColumns(cartesian_km(F.col("position"))), key
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_MAX_GRID_LEVEL))))
        .withColumns(
            {f"cell_{axis}": _cell_index(F.col(axis), max_km) for axis in _AXES}
        )
    )

    candidates = indexed_points.select(
        *_CELL_COLUMNS, F.col(key).alias("neighbour"), F.col("position").alias("there")
    )
    pairs_in_range = (
        _get_search_cells(_compute_search_radii(indexed_points, k, max_km), max_km)
        .join(candidates.hint("merge"), _CELL_COLUMNS)
        .select(
            "position",
            "neighbour",
            distance_km(F.col("position"), F.col("there")).alias("distance_km"),
        )
        .filter(F.col("distance_km") <= max_km)
    )
    order_by = ["distance_km", "neighbour"]
    nearest = materialize(
        top_k_per_group(pairs_in_range, ["position"], order_by, k + 1).drop("rank")
    )
    neighbours = join_lookup(points, nearest, ["position"]).filter(
        F.col(key) != F.col("neighbour")
    )
    return top_k_per_group(neighbours, [key], order_by, k).select(
        key, "rank", *reversed(order_by)
    )


def _cell_index(coordinate: Column, max_km: float) -> Column:
    """Return the coordinate's cell index at the row's ``level``. Cells are ``max_km`` wide at level 0."""
    return F.floor(coordinate / max_km * F.pow(2.0, "level"))


def _compute_search_radii(
    indexed_points: DataFrame, k: int, max_km: float
) -> DataFrame:
    """Compute a Euclidean ``radius`` for each position that is guaranteed to contain its nearest neighbours."""
    bounding_boxes = (
        indexed_points.groupBy(*_CELL_COLUMNS)
        .agg(
            F.count("*").alias("points"),
            *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        )
        .filter(F.col("points") > k)
    )
    dx, dy, dz = (
        F.greatest(F.col(a) - F.col(f"min_{a}"), F.col(f"max_{a}") - F.col(a))
        for a in _AXES
    )
    max_corner_distance = F.hypot(F.hypot(dx, dy), dz)
    return (
        indexed_points.filter(F.col("rank") == 1)
        .join(bounding_boxes.hint("merge"), _CELL_COLUMNS, "left")
        .groupBy("position", *_AXES)
        .agg(
            (
                F.least(F.min(max_corner_distance), F.lit(float(max_km))) + _MARGIN_KM
            ).alias("radius")
        )
    )


def _get_search_cells(positions: DataFrame, max_km: float) -> DataFrame:
    """Return the cells covering each position's search radius, at the finest level with cells at least that wide."""
    radius = F.col("radius")
    level = F.floor(F.log2(max_km / radius)).cast("int")
    cells = positions.withColumn(
        "level", F.greatest(F.least(level, F.lit(_MAX_GRID_LEVEL)), F.lit(0))
    )
    for axis in _AXES:
        cell_range = F.sequence(
            _cell_index(F.col(axis) - radius, max_km),
            _cell_index(F.col(axis) + radius, max_km),
        )
        cells = cells.withColumn(f"cell_{axis}", F.explode(cell_range))
    return cells.select("position", *_CELL_COLUMNS)
