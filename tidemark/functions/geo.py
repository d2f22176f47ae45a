"""3D Cartesian points and the cubic grid cells used as their spatial index. Both are structs of x, y and z.

The chord (straight-line) distance between two points on a sphere increases with their great-circle distance.
Searching in three dimensions is therefore exact, and needs no special case at the poles or the date line.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Distances within a micrometre are treated as equal; smaller differences are floating-point noise.
RESOLUTION_KM = 1e-9

AXES = ("x", "y", "z")


def build_xyz_struct(coordinate_fn: Callable[[str], Column]) -> Column:
    return F.struct(*(coordinate_fn(axis).alias(axis) for axis in AXES))


def to_cartesian(latitude: str, longitude: str) -> Column:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in kilometres."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    xy_radius = F.cos(lat) * EARTH_RADIUS_KM
    return build_xyz_struct(
        {
            "x": xy_radius * F.cos(lon),
            "y": xy_radius * F.sin(lon),
            "z": F.sin(lat) * EARTH_RADIUS_KM,
        }.get
    )


def arc_to_chord_km(radius_km: float) -> float:
    """Return the maximum chord length between points within the given great-circle distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
        + RESOLUTION_KM
    )


def chord_to_arc_km(chord_km: Column) -> Column:
    return F.asin(chord_km / (2 * EARTH_RADIUS_KM)) * (2 * EARTH_RADIUS_KM)


def chord(point: Column, other: Column) -> Column:
    return _euclidean_norm(lambda axis: point[axis] - other[axis])


def to_grid_cell(point: Column, cell_size: float, offset: float = 0.0) -> Column:
    """Return the grid cell that contains a point, after adding ``offset`` to each coordinate."""
    return build_xyz_struct(lambda axis: F.floor((point[axis] + offset) / cell_size))


def point_to_cell_distance(point: Column, cell: Column, cell_size: float) -> Column:
    """Return the minimum distance from a point to a grid cell."""

    def axis_distance(axis: str) -> Column:
        return F.greatest(
            cell[axis] * cell_size - point[axis],
            point[axis] - (cell[axis] + 1) * cell_size,
            F.lit(0.0),
        )

    return _euclidean_norm(axis_distance)


def cell_to_cell_distance(cell: Column, other: Column, cell_size: float) -> Column:
    """Return the minimum distance between two grid cells."""
    return _euclidean_norm(
        lambda axis: F.greatest(F.abs(cell[axis] - other[axis]) - 1, F.lit(0))
        * cell_size
    )


def _euclidean_norm(component_fn: Callable[[str], Column]) -> Column:
    x, y, z = map(component_fn, AXES)
    return F.sqrt(x**2 + y**2 + z**2)
