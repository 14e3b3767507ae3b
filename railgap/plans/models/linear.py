"""Linear regression of stop demand and PCA-derived score weights."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions import literal_table
from railgap.operators.moments import Moments, compute_moments
from railgap.plans.access.inputs import load_access
from railgap.plans.access.scoring import PERCENTILES, rank_candidates
from railgap.sources.tables import read_table

REGRESSION_TERMS = {
    "distance": "distance_km",
    "population": "total_living_pop",
    "routes": "route_count",
}
MEASURES = ("population", "demand", "distance")

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(moments: Moments) -> tuple[np.ndarray, float] | None:
    """Regress the last column on the others. Return ([intercept, *slopes], R-squared), or None if degenerate."""
    stddev = np.sqrt(np.diag(moments.covariance))
    if not (stddev.all() and np.isfinite(stddev).all()):
        return None
    correlation = moments.covariance / np.outer(stddev, stddev)
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(feature_corr)[0] < COLLINEARITY_TOLERANCE:
        return None
    standardized_slopes = np.linalg.solve(feature_corr, target_corr)
    slopes = standardized_slopes * stddev[-1] / stddev[:-1]
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return np.array([intercept, *slopes]), standardized_slopes @ target_corr


def regress_demand(access: DataFrame, ridership: DataFrame) -> DataFrame:
    """Fit the demand regression and return one row per term. Excludes stops with null or negative measures."""
    route_counts = ridership.groupBy(F.col("stops_id").alias("stops_no")).agg(
        F.count_distinct("rte_no").alias("route_count")
    )
    columns = [*REGRESSION_TERMS.values(), "daily_total_on"]
    stops = access.filter("daily_total_on >= 0 AND total_living_pop >= 0").join(
        route_counts, "stops_no"
    )
    moments = compute_moments(
        stops.select(*(F.log1p(name).alias(name) for name in columns)), columns
    )
    coefficients, r_squared = fit_least_squares(moments) or ([], None)
    rows = [
        (*term, moments.rows, r_squared)
        for term in zip(["intercept", *REGRESSION_TERMS], coefficients)
    ]
    fields = {
        "term": "string",
        "coefficient": "double",
        "stop_count": "long",
        "r_squared": "double",
    }
    return literal_table(access.sparkSession, rows, fields)


def demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress stop demand on distance, population and route count using ordinary least squares.

    All four are log1p-transformed. Returns no rows if the fit is not unique or demand is constant.
    """
    return regress_demand(
        load_access(spark, data_dir), read_table(spark, data_dir, "ridership")
    )


def compute_pca_weights(ranking: DataFrame) -> DataFrame:
    """Return one PCA weight per measure, signing the component so its largest-magnitude loading is positive."""
    covariance = compute_moments(ranking, list(PERCENTILES.values())).covariance
    rows = []
    if covariance.any():
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        first_component = eigenvectors[:, -1]
        loadings = first_component * np.sign(
            first_component[np.abs(first_component).argmax()]
        )
        explained_variance_ratio = eigenvalues[-1] / eigenvalues.sum()
        rows = [
            (name, loading, loading**2, explained_variance_ratio)
            for name, loading in zip(MEASURES, loadings)
        ]
    metric_fields = dict.fromkeys(
        ("loading", "score_weight", "explained_share"), "double"
    )
    return literal_table(
        ranking.sparkSession, rows, {"measure_name": "string", **metric_fields}
    )


def learned_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive score weights as the squared loadings of the percentiles' first principal component.

    Returns no rows if the percentiles have zero variance.
    """
    return compute_pca_weights(rank_candidates(load_access(spark, data_dir)))
