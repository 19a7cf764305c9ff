"""Geospatial expressions for store coordinates and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casklake.functions.parsing import parse_double

EARTH_RADIUS_KM = 6371.0


def split_point(location: Column | str) -> dict[str, Column]:
    """Extract ``latitude`` and ``longitude`` from ``POINT (longitude latitude)`` as unvalidated strings.

    The location is split on every individual space. A missing token yields null.
    """
    tokens = F.split(location, " ")
    return {
        "latitude": F.replace(F.get(tokens, 2), F.lit(")")),
        "longitude": F.replace(F.get(tokens, 1), F.lit("(")),
    }


def parse_position(latitude: Column, longitude: Column) -> Column:
    """Parse ``latitude`` and ``longitude`` into a struct of doubles, or null if either is invalid or out of range."""
    lat = parse_double(latitude)
    lon = parse_double(longitude)
    in_range = (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return F.when(in_range, F.struct(lat.alias("latitude"), lon.alias("longitude")))


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two positions, which is exactly 0 if they are equal."""

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(b[field] - a[field]) / 2), 2)

    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)


def cartesian_km(position: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z``, avoiding wraparound at the antimeridian."""
    lat_rad = F.radians(position["latitude"])
    lon_rad = F.radians(position["longitude"])
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad) * EARTH_RADIUS_KM,
        "y": F.cos(lat_rad) * F.sin(lon_rad) * EARTH_RADIUS_KM,
        "z": F.sin(lat_rad) * EARTH_RADIUS_KM,
    }
