"""Grid cells, coordinates and distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
SPACE_AXES = ("x", "y", "z")


def grid_cell_columns(cells_per_degree: int) -> list[Column]:
    """Bucket latitude and longitude into the grid indices cell_y and cell_x."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_x"),
    ]


def cartesian_coordinates() -> list[Column]:
    """Convert latitude and longitude to Cartesian x, y and z columns, in metres.

    A 3D grid needs no special handling at the poles or the antimeridian. The origin is offset
    outside the globe so that coordinates have the same precision, a few nanometres, everywhere.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return [
        ((component + 2) * EARTH_RADIUS_M).alias(axis)
        for component, axis in zip(unit_vector, SPACE_AXES)
    ]


def chord_to_arc(chord_m: Column) -> Column:
    """The great-circle distance between two points that a straight line of this length joins."""
    return F.asin(chord_m / (2 * EARTH_RADIUS_M)) * (2 * EARTH_RADIUS_M)


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance."""
    return math.sin(arc_m / (2 * EARTH_RADIUS_M)) * (2 * EARTH_RADIUS_M)
