"""Compute each group's diameter: the maximum pairwise distance between its points.

Most groups have only a few points and are handled with built-in functions. For larger groups, the
farthest pair are vertices of the convex hull: salted slices are reduced to their hull vertices in
parallel, and the diameter of those vertices is found with rotating calipers.
"""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.functions.geo import KM_PER_LAT, KM_PER_LON, planar_distance_km
from railgap.operators.skew import Salting, lookup_join
from railgap.workspace import materialize

SMALL_GROUP_POINTS = 16
SLICE_POINTS = 50_000

Vertex = tuple[float, float]


def _turn(a: Vertex, b: Vertex, c: Vertex, d: Vertex) -> float:
    """Return the cross product of ``b - a`` and ``d - c``, which is positive for a left turn."""
    return (b[0] - a[0]) * (d[1] - c[1]) - (b[1] - a[1]) * (d[0] - c[0])


def _half_hull(sorted_points: list[Vertex]) -> list[Vertex]:
    chain: list[Vertex] = []
    for point in sorted_points:
        while len(chain) > 1 and _turn(chain[-2], chain[-1], chain[-1], point) <= 0:
            chain.pop()
        chain.append(point)
    return chain


def _hull_halves(points) -> tuple[list[Vertex], list[Vertex]]:
    """Return the lower hull (west to east) and the upper hull (east to west)."""
    sorted_points = sorted((float(lon), float(lat)) for lon, lat in points)
    return _half_hull(sorted_points), _half_hull(sorted_points[::-1])


def _corners(points) -> list[Vertex]:
    lower, upper = _hull_halves(points)
    return list({*lower, *upper})


def _diameter_km(points) -> float:
    lower, upper = _hull_halves(points)
    i = j = 0
    max_distance = 0.0
    while True:
        a, b = lower[i], upper[j]
        max_distance = max(
            max_distance,
            math.hypot((a[0] - b[0]) * KM_PER_LON, (a[1] - b[1]) * KM_PER_LAT),
        )
        lower_done = i + 1 == len(lower)
        upper_done = j + 1 == len(upper)
        if lower_done and upper_done:
            return max_distance
        if upper_done or (
            not lower_done and _turn(a, lower[i + 1], upper[j + 1], b) > 0
        ):
            i += 1
        else:
            j += 1


def _aggregate_slice(func, return_type: str) -> Column:
    """Build an aggregate that applies ``func`` to a slice's points. The caller must bound the slice size."""

    def apply_to_slices(slices: pd.Series) -> pd.Series:
        return slices.map(func)

    return F.pandas_udf(apply_to_slices, return_type)(F.collect_list("_point"))


def compute_diameters(
    df: DataFrame,
    key: str,
    point_cols: tuple[str, str],
    output_col: str,
    slice_points: int = SLICE_POINTS,
) -> DataFrame:
    """Return, per ``key``, the maximum planar distance in km between its finite ``(lon, lat)`` points."""
    points = materialize(
        df.select(key, F.array(*point_cols).alias("_point")).distinct()
    )
    large_keys_df = materialize(
        points.groupBy(key)
        .count()
        .where(F.col("count") > SMALL_GROUP_POINTS)
        .select(key)
    )
    small_groups_df = lookup_join(
        points, large_keys_df, [key], "left_anti", nulls_match=True
    )
    point_lists_df = small_groups_df.groupBy(key).agg(
        F.collect_list("_point").alias("_all")
    )

    def max_distance_from(a: Column) -> Column:
        return F.array_max(
            F.transform(
                "_all", lambda b: planar_distance_km((a[0], a[1]), (b[0], b[1]))
            )
        )

    diameters_df = point_lists_df.select(
        key, F.array_max(F.transform("_all", max_distance_from)).alias(output_col)
    )
    if large_keys_df.isEmpty():
        return diameters_df
    large_groups_df = lookup_join(
        points, large_keys_df, [key], "left_semi", nulls_match=True
    )
    return diameters_df.union(
        _compute_hull_diameters(large_groups_df, key, output_col, slice_points)
    )


def _compute_hull_diameters(
    points: DataFrame, key: str, output_col: str, slice_points: int
) -> DataFrame:
    vertices_df = materialize(
        Salting.by_size(points, [key], slice_points)
        .to_one_slice(points, ["_point"])
        .groupBy(key, "_slice")
        .agg(_aggregate_slice(_corners, "array<array<double>>").alias("_corners"))
        .select(key, F.explode_outer("_corners").alias("_point"))
    )

    # Hull vertices only exceed one slice when points lie along a curve. In that case, compare all slice pairs.
    salting = Salting.by_size(vertices_df, [key], slice_points)
    return (
        salting.to_every_slice(
            salting.to_one_slice(vertices_df, ["_point"], "_own"), "_other"
        )
        .groupBy(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
        .agg(_aggregate_slice(_diameter_km, "double").alias(output_col))
        .groupBy(key)
        .agg(F.max(output_col).alias(output_col))
    )
