"""Score underserved stops by their population, demand and distance percentile ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.operators.cleaning import union_batches
from railgap.operators.ranking import percentile_normalize, top_k, top_per_group
from railgap.plans.access.distances import WALKING_KM, is_underserved

PERCENTILES = {
    "total_living_pop": "p_norm",
    "daily_total_on": "b_norm",
    "distance_km": "d_norm",
}

# Defaults for the published report: score weights (population, demand, distance) and row limit.
DEFAULT_WEIGHTS = (0.3, 0.4, 0.3)
REPORT_SIZE = 100


def filter_underserved(access: DataFrame, min_km: float = WALKING_KM) -> DataFrame:
    return access.filter(is_underserved(min_km))


def compute_weighted_score(
    weights: Sequence[float | Column] = DEFAULT_WEIGHTS,
) -> Column:
    """Return the weighted sum of the percentile ranks.

    The addition order is fixed because floating-point rounding can affect ties.
    """
    population, demand, distance = (
        F.col(p) * w for p, w in zip(PERCENTILES.values(), weights)
    )
    return population + demand + distance


def build_ranking_order(score_col: str = "robust_score") -> list[Column]:
    """Return the sort order used by all rankings: score descending, then stop code ascending."""
    return [F.desc_nulls_last(score_col), F.asc("stops_no")]


def score_stops(
    stops: DataFrame, by: Sequence[str] = (), weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add the three percentile ranks and ``robust_score``, computed within each ``by`` group."""
    ranked = percentile_normalize(stops, PERCENTILES, by)
    return ranked.withColumn("robust_score", compute_weighted_score(weights))


def rank_candidates(
    access: DataFrame,
    min_km: float = WALKING_KM,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Filter a stored access table to underserved stops and score them relative to each other."""
    return score_stops(filter_underserved(access, min_km), weights=weights)


def build_report(ranking: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return the top ``size`` candidates by score, with their rank in ``place``."""
    return top_k(ranking, build_ranking_order(), size)


def compare_rankings(
    old: DataFrame, new: DataFrame, size: int = REPORT_SIZE
) -> DataFrame:
    """Rank two stored candidate sets in one pass and compare their top ``size`` stops.

    Each stop gets its old and new rank and a ``movement`` of "entered", "left" or "stayed".
    """
    runs = union_batches(
        candidates.select("stops_no", *PERCENTILES, F.lit(run).alias("run"))
        for run, candidates in enumerate([old, new])
    )
    old_rank, new_rank = (
        F.max(F.when(F.col("run") == run, F.col("place"))) for run in (0, 1)
    )
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .otherwise("stayed")
    )
    return (
        top_per_group(
            score_stops(runs, by=["run"]), ["run"], build_ranking_order(), size
        )
        .groupBy("stops_no")
        .agg(
            old_rank.alias("old_place"),
            new_rank.alias("new_place"),
            movement.alias("movement"),
        )
    )
