"""Compute each group's weighted geometric median to a guaranteed tolerance.

Spark aggregates each group's points into a polar grid around the current estimate, giving a bounded
number of centroids regardless of group size. A task then minimises the cost over these centroids.
Replacing points with their centroid never increases the mean distance, so that minimum is a lower
bound on the true one. A group has converged once its estimate's true cost is within tolerance of it.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgap.functions.geo import KM_PER_LAT, KM_PER_LON, planar_distance_km
from railgap.operators.cleaning import union_batches
from railgap.operators.skew import lookup_join
from railgap.workspace import materialize

RELATIVE_TOLERANCE = 8e-4
TOLERANCE_KM = 5e-4
SECTORS = 128
INNER_RING_KM = 1e-4
ELLIPSOID_ITERATIONS = 150


def compute_geometric_medians(
    df: DataFrame, key: str, point_cols: tuple[str, str], weight_col: str
) -> DataFrame:
    """Return, per ``key``, the point ``hub_lon``, ``hub_lat`` minimising the weighted mean distance ``mean_km``.

    Weights must be positive. ``df`` is scanned once per iteration; two or three iterations are typical.
    """
    points = df.select(key, *point_cols, F.col(weight_col).cast("double")).toDF(
        key, "lon", "lat", "weight"
    )
    hubs = points.groupBy(key).agg(
        F.expr("sum(weight * lon) / sum(weight) AS hub_lon"),
        F.expr("sum(weight * lat) / sum(weight) AS hub_lat"),
    )
    has_converged = (
        F.col("mean_km") <= F.col("floor_km") * (1 + RELATIVE_TOLERANCE) + TOLERANCE_KM
    )
    converged_dfs = []
    for iteration in itertools.count():
        # The few groups that need a third iteration get a finer grid, which forces the lower bound to tighten.
        evaluated_df = materialize(
            _refine_hubs(points, hubs, key, SECTORS << max(iteration - 1, 0))
        )
        converged_dfs.append(
            evaluated_df.filter(has_converged).select(
                key, "hub_lon", "hub_lat", "mean_km"
            )
        )
        hubs = evaluated_df.filter(~has_converged).select(
            key,
            (F.col("hub_lon") + F.col("east") / KM_PER_LON).alias("hub_lon"),
            (F.col("hub_lat") + F.col("north") / KM_PER_LAT).alias("hub_lat"),
        )
        if hubs.isEmpty():
            return union_batches(converged_dfs)


def _refine_hubs(
    points: DataFrame, hubs: DataFrame, key: str, n_sectors: int
) -> DataFrame:
    """Return each hub's true cost, a lower bound on its group's optimal cost, and the offset to a better hub."""
    hub_cols = [key, "hub_lon", "hub_lat"]
    sectors_per_radian = n_sectors / math.tau
    offsets_df = lookup_join(points, hubs, [key]).withColumns(
        {
            "east": (F.col("lon") - F.col("hub_lon")) * KM_PER_LON,
            "north": (F.col("lat") - F.col("hub_lat")) * KM_PER_LAT,
            "km": planar_distance_km(("lon", "lat"), ("hub_lon", "hub_lat")),
        }
    )
    ring = F.floor(F.log(F.greatest("km", F.lit(INNER_RING_KM))) * sectors_per_radian)
    sector = F.floor(F.atan2("north", "east") * sectors_per_radian)
    cells_df = offsets_df.groupBy(*hub_cols, ring, sector).agg(
        F.expr("sum(weight * east) / sum(weight) AS east"),
        F.expr("sum(weight * north) / sum(weight) AS north"),
        F.expr("sum(weight * km) AS cost"),
        F.expr("sum(weight) AS weight"),
    )
    minimise_udf = F.arrow_udf(
        _minimise_by_ellipsoid, "east double, north double, floor_km double"
    )
    solutions_df = cells_df.groupBy(*hub_cols).agg(
        F.expr("sum(cost) / sum(weight) AS mean_km"),
        minimise_udf(F.collect_list(F.struct("east", "north", "weight"))).alias("best"),
    )
    return solutions_df.select(*hub_cols, "mean_km", "best.*")


def _minimise_by_ellipsoid(summaries: pa.Array) -> pa.Array:
    """Minimise the weighted mean distance for a batch of groups with the ellipsoid method.

    Each step cuts an ellipse containing the minimum perpendicular to the gradient and encloses the
    remaining half in a new ellipse. Unlike Weiszfeld's algorithm, convergence does not slow down when
    the minimum coincides with an input point.
    """
    n_groups = len(summaries)
    group_idx = summaries.value_parent_indices().to_numpy()
    east, north, weight = (field.to_numpy() for field in summaries.flatten().flatten())
    relative_weight = weight / np.bincount(group_idx, weight, n_groups)[group_idx]

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(group_idx, relative_weight * values, n_groups)

    centre = np.zeros((n_groups, 2))
    best_centre = np.zeros((n_groups, 2))
    best_cost = weighted_mean(np.hypot(east, north))
    lower_bound = np.zeros(n_groups)
    axes = 2 * best_cost[:, None, None] * np.eye(2)
    for _ in range(ELLIPSOID_ITERATIONS):
        dx = centre[group_idx, 0] - east
        dy = centre[group_idx, 1] - north
        km = np.maximum(np.hypot(dx, dy), np.finfo(float).tiny)
        cost = weighted_mean(km)
        gradient = np.stack([weighted_mean(dx / km), weighted_mean(dy / km)], axis=1)
        best_centre = np.where((cost < best_cost)[:, None], centre, best_centre)
        best_cost = np.minimum(cost, best_cost)
        scaled_gradient = np.einsum("gij,gi->gj", axes, gradient)
        max_decrease = np.linalg.norm(scaled_gradient, axis=1)
        lower_bound = np.maximum(lower_bound, cost - max_decrease)
        scaled_gradient /= np.maximum(max_decrease, np.finfo(float).tiny)[:, None]
        boundary_offset = np.einsum("gij,gj->gi", axes, scaled_gradient)
        centre = centre - boundary_offset / 3
        axes = 2 / 3**0.5 * axes + (2 / 3 - 2 / 3**0.5) * np.einsum(
            "gi,gj->gij", boundary_offset, scaled_gradient
        )
    return pa.StructArray.from_arrays(
        [*best_centre.T.copy(), lower_bound], ["east", "north", "floor_km"]
    )
