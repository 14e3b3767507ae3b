"""Distances between points given in degrees of longitude and latitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgap.functions import ColumnOrName, as_column

# Approximate kilometres per degree of longitude and latitude at 37.5 degrees north.
KM_PER_LON = 88.0
KM_PER_LAT = 111.0
KM_PER_DEGREE = (KM_PER_LON, KM_PER_LAT)

EARTH_RADIUS_KM = 6371.0088

Point = tuple[ColumnOrName, ColumnOrName]


def planar_distance_km(
    a: Point, b: Point, scale: tuple[float, float] = KM_PER_DEGREE
) -> Column:
    """Return the planar distance between two ``(lon, lat)`` points, using a fixed km-per-degree scale."""
    dx, dy = ((as_column(p) - as_column(q)) * km for p, q, km in zip(a, b, scale))
    return F.sqrt(dy * dy + dx * dx)


def grid_cell(point: Point, cell_size_km: float) -> list[Column]:
    """Return the column and row indices of a point's grid cell, as doubles to avoid overflow."""
    return [
        F.rint(as_column(coord) * (km / cell_size_km))
        for coord, km in zip(point, KM_PER_DEGREE)
    ]


def to_unit_sphere(point: Point) -> list[Column]:
    """Convert a ``(lon, lat)`` point to Cartesian coordinates on the unit sphere.

    Euclidean distance between these points preserves the ordering of great-circle distances.
    """
    lon, lat = map(F.radians, point)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def chord_to_arc_km(chord: ColumnOrName) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometres."""
    half_chord = as_column(chord) / 2
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
