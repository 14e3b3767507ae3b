"""Weighted k-means that is reproducible, produces no empty clusters and runs to convergence.

MLlib's implementation guarantees none of these. Initial centres are sampled from all points with
k-means|| (Bahmani et al., 2012), and several initialisations are compared by their cost on the full
dataset. Each Lloyd iteration then collects only ``k`` sums to the driver.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.functions import ColumnOrName, literal_rows
from railgap.workspace import materialize

SEED_ROUNDS = 3
DRAWS_PER_CENTRE = 16
SEED_TRIES = 8
SEED_STEPS = 25

# Convergence thresholds: the maximum fractions of weight reassigned and cost reduced by a centre update.
WEIGHT_TOLERANCE = 0.005
COST_TOLERANCE = 0.002


class Clustering(NamedTuple):
    """Points are assigned to the nearest of ``centres``; ``means`` holds each cluster's weighted mean."""

    centres: np.ndarray
    means: np.ndarray


class _IterationResult(NamedTuple):
    weights: np.ndarray
    means: np.ndarray
    cost: float
    moved: float


def fit_kmeans(df: DataFrame, vector: Column, weight: Column, k: int) -> Clustering:
    """Fit ``k`` clusters to an array column, or one per distinct vector if there are fewer than ``k``."""
    points = materialize(
        df.groupBy(vector.alias("vector")).agg(
            F.sum(weight).cast("double").alias("weight")
        )
    )
    candidates = _weighted_sample(points, F.col("weight"), DRAWS_PER_CENTRE * k, seed=0)
    if len(candidates) <= k:
        return Clustering(candidates, candidates)
    centres = _seed_centres(points, candidates, k)
    result = _run_lloyd_iteration(points, centres, centres)
    while True:
        if not result.weights.all():
            centres = result.means.copy()
            centres[result.weights.argmin()] = _find_farthest_point(points, centres)
            result = _run_lloyd_iteration(points, centres, centres)
            continue
        next_result = _run_lloyd_iteration(points, result.means, centres)
        if next_result.moved == 0:
            return Clustering(result.means, result.means)
        cost_reduction = result.weights @ np.square(result.means - centres).sum(axis=1)
        if (
            next_result.moved <= WEIGHT_TOLERANCE * result.weights.sum()
            and cost_reduction <= COST_TOLERANCE * result.cost
        ):
            return Clustering(centres, result.means)
        centres, result = result.means, next_result


def nearest_centre(vector: ColumnOrName, centres: np.ndarray) -> Column:
    """Return the index of the nearest centre for each vector in an array column."""

    @F.arrow_udf("int")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _pairwise_squared_distances(_to_matrix(vectors), centres).argmin(axis=0),
            pa.int32(),
        )

    return assign_clusters(vector)


def lookup_centre(index: ColumnOrName, centres: np.ndarray) -> Column:
    """Return the coordinates of the centre at ``index`` as an array column."""
    centres_literal = literal_rows(
        ([centre] for centre in centres.tolist()), {"at": "array<double>"}
    )
    return F.get(centres_literal, index)["at"]


def squared_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    squared_diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _pairwise_squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances with one row per centre and one column per vector."""
    return np.array(
        [np.einsum("ij,ij->i", diff, diff) for diff in (vectors - c for c in centres)]
    )


def _point_cost(centres: np.ndarray) -> Column:
    """Return each point's weight times its squared distance to the nearest of ``centres``."""

    @F.arrow_udf("double")
    def min_squared_distance(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _pairwise_squared_distances(_to_matrix(vectors), centres).min(axis=0)
        )

    return F.col("weight") * min_squared_distance("vector")


def _weighted_sample(
    points: DataFrame, sampling_weight: Column, count: int, seed: int
) -> np.ndarray:
    """Sample up to ``count`` points without replacement, with probability proportional to ``sampling_weight``."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("vector", F.lit(seed)), 12) + 0.5
    ) / 2**52
    sort_key = F.try_divide(-F.log(uniform), sampling_weight).alias("arrival")
    sample = (
        points.select("vector", sort_key)
        .orderBy(F.asc_nulls_last("arrival"))
        .limit(count)
        .toArrow()
    )
    return _to_matrix(sample.drop_null()["vector"].combine_chunks())


def _seed_centres(points: DataFrame, candidates: np.ndarray, k: int) -> np.ndarray:
    """Oversample high-cost points, weight candidates by their assigned points, and return the best initialisation."""
    for seed in range(1, SEED_ROUNDS + 1):
        candidates = np.array(
            [
                *candidates,
                *_weighted_sample(
                    points, _point_cost(candidates), DRAWS_PER_CENTRE * k, seed
                ),
            ]
        )
    candidate_weights = (
        points.groupBy(nearest_centre("vector", candidates).alias("drawn"))
        .sum("weight")
        .toArrow()
        .sort_by("drawn")
    )
    initialisations = _generate_initial_centres(
        candidates[candidate_weights[0].to_numpy()], candidate_weights[1].to_numpy(), k
    )
    costs = (
        points.select(
            *(
                _point_cost(centres).alias(f"cost_{n}")
                for n, centres in enumerate(initialisations)
            )
        )
        .groupBy()
        .sum()
        .first()
    )
    # Treat costs that differ only by floating-point summation order as ties, and pick the lowest index.
    return next(
        centres
        for centres, cost in zip(initialisations, costs)
        if cost <= min(costs) * (1 + 1e-9)
    )


def _generate_initial_centres(
    vectors: np.ndarray, weights: np.ndarray, k: int
) -> list[np.ndarray]:
    """Run k-means++ on the sampled points ``SEED_TRIES`` times and return each set of centres."""
    rng = np.random.default_rng(0)
    initialisations = []
    for _ in range(SEED_TRIES):
        centres = np.empty((k, vectors.shape[1]))
        sampling_weights = weights
        for centre_idx in range(k):
            centres[centre_idx] = vectors[
                rng.choice(len(vectors), p=sampling_weights / sampling_weights.sum())
            ]
            cost = (
                weights * _pairwise_squared_distances(vectors, centres[[centre_idx]])[0]
            )
            sampling_weights = (
                np.minimum(sampling_weights, cost) if centre_idx else cost
            )
        for _ in range(SEED_STEPS):
            member_weights = weights * (
                _pairwise_squared_distances(vectors, centres).argmin(axis=0)
                == np.arange(k)[:, None]
            )
            non_empty = member_weights.any(axis=1)
            centres[non_empty] = (
                member_weights[non_empty]
                @ vectors
                / member_weights[non_empty].sum(axis=1, keepdims=True)
            )
        initialisations.append(centres)
    return initialisations


def _with_squared_errors(points: DataFrame, centres: np.ndarray) -> DataFrame:
    assigned_df = points.withColumn("cluster", nearest_centre("vector", centres))
    return assigned_df.withColumn(
        "error", squared_distance("vector", lookup_centre("cluster", centres))
    )


def _run_lloyd_iteration(
    points: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> _IterationResult:
    """Assign points to ``centres``. Return cluster statistics and the weight reassigned since ``previous_centres``."""
    sums_sql = ", ".join(
        f"sum(weight * vector[{axis}])" for axis in range(centres.shape[1])
    )
    cluster_stats = (
        _with_squared_errors(
            points.withColumn("before", nearest_centre("vector", previous_centres)),
            centres,
        )
        .groupBy("cluster")
        .agg(
            F.expr(f"array({sums_sql}) AS sums"),
            F.expr("sum(weight) AS weight"),
            F.expr("sum(weight * error) AS cost"),
            F.expr("sum(if(cluster = before, 0, weight)) AS moved"),
        )
        .collect()
    )
    weights = np.zeros(len(centres))
    means = centres.copy()
    for row in cluster_stats:
        weights[row.cluster], means[row.cluster] = row.weight, np.divide(
            row.sums, row.weight
        )
    cost, reassigned_weight = (
        sum(row[name] for row in cluster_stats) for name in ("cost", "moved")
    )
    return _IterationResult(weights, means, cost, reassigned_weight)


def _find_farthest_point(points: DataFrame, centres: np.ndarray) -> list[float]:
    return (
        _with_squared_errors(points, centres)
        .orderBy(F.desc("error"), "vector")
        .first()
        .vector
    )
