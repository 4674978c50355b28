"""Coordinates, grid cells and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Return whether a record's coordinates are in range and not the (0, 0) missing-value sentinel. Never NULL."""
    return F.expr(
        "coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0), false)"
    )


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the grid row and column for a record with valid coordinates."""
    return {
        "cell_y": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
        "cell_x": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
    }


def ecef_coordinates() -> dict[str, Column]:
    """Return Earth-centred (ECEF) coordinates in metres, which avoid edge cases at the poles and the antimeridian."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS_M,
        "y": F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS_M,
        "z": F.sin(latitude) * EARTH_RADIUS_M,
    }


def great_circle_m(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return F.floor(
        F.asin(F.least(chord_m / diameter, F.lit(1.0))) * diameter + 0.5
    ).cast("int")
