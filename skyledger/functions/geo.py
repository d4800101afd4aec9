"""Geospatial helpers using Earth-centred Cartesian coordinates in kilometres.

A 3D grid over these coordinates has no discontinuity at the antimeridian and no singularity at the
poles, and chord distance increases monotonically with great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are in range. NaN is invalid."""
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def position() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to the Cartesian :data:`AXES` columns."""
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    xy_radius = cos(lat_rad) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_KM,
    }


def grid_cell(size_km: Column | float) -> dict[str, Column]:
    """Return the :data:`CELL_COLUMNS` of a row's position in a cubic grid with edge length ``size_km``."""
    return {
        cell_col: floor(col(axis) / size_km)
        for cell_col, axis in zip(CELL_COLUMNS, AXES)
    }


def grid_cell_ranges(
    radius_km: Column | float, size_km: Column | float
) -> dict[str, Column]:
    """Return the cell indexes within ``radius_km`` of a row's position, for each of the :data:`CELL_COLUMNS`."""
    return {
        cell_col: sequence(
            *(
                floor((col(axis) + offset) / size_km)
                for offset in (-radius_km, radius_km)
            )
        )
        for cell_col, axis in zip(CELL_COLUMNS, AXES)
    }


def length(components: list[str]) -> Column:
    """Return the Euclidean norm of a vector, given as one SQL expression per axis."""
    return sqrt(
        expr(" + ".join(f"({component}) * ({component})" for component in components))
    )


def chord_distance() -> Column:
    """Return the Euclidean distance from a row's position to (``other_x``, ``other_y``, ``other_z``)."""
    return length([f"{axis} - other_{axis}" for axis in AXES])


def chord_to_arc(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0))) * (
        2 * EARTH_RADIUS_KM
    )


def arc_to_chord(arc_km: float) -> float:
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
