"""Analyse the report's sensitivity to the distance threshold and score weights."""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgap.functions import literal_rows
from railgap.operators.ranking import rank_columns, top_per_group
from railgap.operators.skyline import compute_skyline
from railgap.plans.access.distances import WALKING_KM
from railgap.plans.access.inputs import load_access, load_underserved
from railgap.plans.access.scoring import (
    PERCENTILES,
    REPORT_SIZE,
    build_ranking_order,
    score_stops,
)
from railgap.workspace import materialize

THRESHOLDS_M = (500, 750, 1000, 1500, 2000)
WEIGHT_STEPS = 10

RANK_COLUMNS = dict(zip(PERCENTILES, ("p_rank", "b_rank", "d_rank")))

WeightVector = tuple[int, int, int]


def add_measure_ranks(candidates: DataFrame) -> DataFrame:
    """Add a rank for each of the three measures: the number of candidates with a smaller value."""
    return materialize(rank_columns(candidates, RANK_COLUMNS, F.col("below")))


def compare_thresholds(
    access: DataFrame, thresholds_m: Sequence[int] = THRESHOLDS_M
) -> DataFrame:
    """Build a report per threshold in one pass by exploding each stop across the thresholds it meets."""
    threshold = F.col("threshold_m")
    candidates = access.select(
        "stops_no",
        *PERCENTILES,
        F.explode(F.lit(list(thresholds_m))).alias("threshold_m")
    ).filter(F.col("distance_km") >= threshold / 1000)
    counts = candidates.groupBy(threshold).agg(F.count("*").alias("candidate_count"))
    scored = score_stops(candidates, by=["threshold_m"])
    top_stops = top_per_group(
        scored, ["threshold_m"], build_ranking_order(), REPORT_SIZE
    ).join(counts, "threshold_m")
    in_report = F.bool_or(threshold == WALKING_KM * 1000).over(
        Window.partitionBy("stops_no")
    )
    return top_stops.select(
        threshold,
        "place",
        "stops_no",
        "candidate_count",
        "robust_score",
        in_report.alias("in_report"),
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reports for underserved thresholds of 500 m, 750 m, 1 km, 1.5 km and 2 km.

    Candidates and percentile ranks are computed per threshold. ``in_report`` flags the stops in the
    default 1 km report.
    """
    return compare_thresholds(load_access(spark, data_dir))


def _build_weight_grid(steps: int) -> list[WeightVector]:
    """Return the weight vectors with a GCD of 1, since their multiples produce the same ranking."""
    return [
        weights
        for weights in itertools.product(range(steps + 1), repeat=3)
        if math.gcd(*weights) == 1
    ]


def _get_top_stops_per_weighting(
    ranks: DataFrame, min_scores: Mapping[WeightVector, int], size: int
) -> DataFrame:
    """Return the top ``size`` stops per weight vector among those that meet its minimum score."""
    weight_rows = literal_rows(
        [(*weights, min_score) for weights, min_score in min_scores.items()],
        {"i": "int", "j": "int", "k": "int", "floor": "long"},
    )
    # A weighted mean of ranks cannot exceed the maximum rank, so most stops can be pruned early.
    min_rank = min(
        min_score // sum(weights) for weights, min_score in min_scores.items()
    )
    candidates = (
        ranks.filter(F.greatest(*RANK_COLUMNS.values()) >= min_rank)
        .select("stops_no", *RANK_COLUMNS.values(), F.inline(weight_rows))
        .withColumn("points", F.expr("i * p_rank + j * b_rank + k * d_rank"))
        .filter("points >= floor")
    )
    return top_per_group(
        candidates, ["i", "j", "k"], build_ranking_order("points"), size
    )


def count_top_k_appearances(
    ranks: DataFrame, steps: int = WEIGHT_STEPS, size: int = REPORT_SIZE
) -> DataFrame:
    """Count how many integer weight vectors (0 to ``steps``) rank each stop in the top ``size``.

    The top stops from a coarse grid of 19 vectors give a lower bound on the cutoff score for every
    vector in the full grid: a stop that scores below ``size`` of them cannot qualify. Such stops are
    pruned before sorting.
    """
    grid = _build_weight_grid(steps)
    coarse_top = _get_top_stops_per_weighting(
        ranks, dict.fromkeys(_build_weight_grid(2), 0), size
    )
    coarse_top = coarse_top.select("stops_no", *RANK_COLUMNS.values()).distinct()
    cutoffs = _get_top_stops_per_weighting(
        coarse_top, dict.fromkeys(grid, 0), size
    ).filter(F.col("place") == size)
    min_scores = {(row.i, row.j, row.k): row.points for row in cutoffs.take(len(grid))}
    top_stops = _get_top_stops_per_weighting(
        ranks, {weights: min_scores.get(weights, 0) for weights in grid}, size
    )
    multiplicity = F.floor(steps / F.greatest("i", "j", "k"))
    return top_stops.groupBy("stops_no").agg(
        F.sum(multiplicity).cast("int").alias("times_in_top"),
        F.sum(F.when(F.col("place") == 1, multiplicity).otherwise(0))
        .cast("int")
        .alias("times_first"),
        F.min("place").alias("best_place"),
    )


def weight_grid_stability(
    spark: SparkSession, data_dir: str, ranking_dir: str | None = None
) -> DataFrame:
    """Count how many of the 1,330 weight vectors put each stop in the report.

    The grid contains all nonzero triples of integers from 0 to 10. Weights are applied to integer
    ranks, so floating-point rounding cannot affect the order.
    """
    return count_top_k_appearances(
        add_measure_ranks(load_underserved(spark, data_dir, ranking_dir))
    )


def pareto_candidates(
    spark: SparkSession, data_dir: str, ranking_dir: str | None = None
) -> DataFrame:
    """Return the Pareto front: candidates that are not dominated on population, demand and distance.

    For any positive weights, the top-ranked stop is in this set.
    """
    pareto_front = compute_skyline(
        add_measure_ranks(load_underserved(spark, data_dir, ranking_dir)),
        "d_rank",
        "p_rank",
        "b_rank",
    )
    return pareto_front.select("stops_no", "adstrd_cd", *PERCENTILES)
