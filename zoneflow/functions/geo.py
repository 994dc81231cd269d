"""Coordinate and distance expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> Column:
    """Check that coordinates are non-null, in range and not the (0, 0) placeholder. Never returns null."""
    lat, lon = col(lat_col), col(lon_col)
    in_range = lat.between(-90, 90) & lon.between(-180, 180)
    return lat.isNotNull() & lon.isNotNull() & in_range & ((lat != 0) | (lon != 0))


def to_cartesian(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y``, ``z`` in metres, so grids are continuous at the poles and date line."""
    lat_rad = radians(lat_col)
    lon_rad = radians(lon_col)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_M,
    }


def great_circle_metres(squared_chord: Column) -> Column:
    """Convert a squared chord length to a great-circle distance, rounded to the nearest metre."""
    half_angle = asin(least(sqrt(squared_chord) / (2 * EARTH_RADIUS_M), lit(1.0)))
    return (half_angle * (2 * EARTH_RADIUS_M) + 0.5).cast("int")
