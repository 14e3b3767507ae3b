"""Aggregates for scenario charts: stop rollups by zone and demand regressions.

The job options are documented in :mod:`railgap.plans.explore.scenarios`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.numbers import correlation, shared_value, has_variation
from railgap.plans.explore.scenarios import load_map_points


def roll_up(
    points: DataFrame, zone_col: str = "adstrd_nm", stop_col: str = "stops_nm"
) -> DataFrame:
    """Aggregate by scenario (depth 0), zone (1) and stop (2).

    Pass code columns to avoid merging zones or stops that share a name.
    """
    demand = F.col("daily_total_on")
    metrics = {
        "stop_count": F.count("*"),
        "demand": F.sum(demand),
        "mean_score": F.try_divide(
            F.sum(F.col("dynamic_score") * demand), F.sum(demand)
        ),
        "distance_km": shared_value("distance_km"),
        "total_living_pop": shared_value("total_living_pop"),
    }
    group_cols = ["scenario_id", zone_col, stop_col]
    depth = (2 - F.grouping(zone_col) - F.grouping(stop_col)).cast("int")
    return (
        points.groupingSets([group_cols[:1], group_cols[:2], group_cols], *group_cols)
        .agg(
            depth.alias("depth"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("scenario_id", "depth", zone_col, stop_col, *metrics)
    )


def fit_line(points: DataFrame, x: str, y: str = "daily_total_on") -> DataFrame:
    """Compute the Pearson correlation and least-squares fit per scenario, with null where undefined."""
    slope = F.when(has_variation(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    return (
        points.dropna(subset=[x, y])
        .groupBy("scenario_id")
        .agg(
            F.count("*").alias("pairs"),
            correlation(x, y).alias("pearson_r"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        )
    )


def zone_rollup(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    weights: Sequence[float] | None = None,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Return treemap aggregates for each scenario: overall, by zone name and by stop name.

    Tile size is demand and colour is the demand-weighted score. Distance and population are null
    unless all stops in the group have the same value.
    """
    return roll_up(load_map_points(spark, data_dir, report_dir, weights, zones))


def distance_demand_relation(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    weights: Sequence[float] | None = None,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Fit a linear regression of stop demand on station distance for each scenario.

    A positive slope means that bus demand increases with distance from the subway.
    """
    return fit_line(
        load_map_points(spark, data_dir, report_dir, weights, zones), "distance_km"
    )


def population_demand_relation(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    weights: Sequence[float] | None = None,
    zones: Sequence[str] | None = None,
) -> DataFrame:
    """Fit a linear regression of stop demand on zone population for each scenario.

    Stops with null population are excluded.
    """
    return fit_line(
        load_map_points(spark, data_dir, report_dir, weights, zones), "total_living_pop"
    )
