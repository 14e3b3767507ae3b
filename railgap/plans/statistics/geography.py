"""Spatial statistics for underserved stops: zone summaries, map tiles and spatial autocorrelation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgap.functions.geo import KM_PER_LAT, KM_PER_LON
from railgap.functions.numbers import safe_ratio, sum_or_zero
from railgap.operators.moments import compute_moments
from railgap.operators.radius import radius_join_summed
from railgap.operators.ranking import first_per_group
from railgap.plans.access.distances import (
    OTHER_STOP_COORDS,
    STOP_COORDS,
    STOP_TO_STOP,
    build_demand_aggregates,
)
from railgap.plans.access.inputs import load_access, load_ranking
from railgap.plans.access.scoring import (
    build_ranking_order,
    filter_underserved,
    rank_candidates,
    build_report,
)
from railgap.workspace import materialize

CELL_SIZES_KM = (1, 4, 16)
NEIGHBOURHOOD_RADII_M = (500, 1000, 2000)


def summarize_zones(access: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return access metrics and the most underserved stop for each zone code that has stops."""
    aggregates = build_demand_aggregates()
    passenger_km = F.sum(F.col("daily_total_on") * F.col("distance_km"))
    aggregates["passenger_mean_km"] = safe_ratio(passenger_km, aggregates["demand"])
    zones = access.groupBy("adstrd_cd", "adstrd_nm").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    worst_stops = first_per_group(
        ranking, ["adstrd_cd"], build_ranking_order()
    ).selectExpr("adstrd_cd", "stops_no AS worst_stop", "robust_score AS worst_score")
    return zones.join(worst_stops, "adstrd_cd", "left")


def zone_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each zone's stops, passengers, mean distance to the subway and most underserved stop."""
    access = load_access(spark, data_dir)
    return summarize_zones(access, rank_candidates(access))


def compute_zone_shares(report: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the share and cumulative share of report stops for each zone code in the report."""
    report_counts = report.groupBy("adstrd_cd", "adstrd_nm").agg(
        F.count("*").alias("report_stops")
    )
    candidate_counts = candidates.groupBy("adstrd_cd").agg(
        F.count("*").alias("candidate_stops")
    )
    # Unpartitioned windows are safe here because the row count is bounded by the report size.
    rank_window = Window.orderBy(F.desc("report_stops"), "adstrd_cd")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    report_size = F.sum("report_stops").over(total_window)
    report_share = F.col("report_stops") / report_size
    candidate_share = F.col("candidate_stops") / candidates.agg(F.count("*")).scalar()
    return report_counts.join(candidate_counts, "adstrd_cd").select(
        F.row_number().over(rank_window).alias("zone_place"),
        *report_counts.columns,
        "candidate_stops",
        report_share.alias("report_share"),
        (report_share / candidate_share).alias("lift"),
        (F.sum("report_stops").over(rank_window) / report_size).alias(
            "cumulative_share"
        ),
    )


def report_zone_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zones by their number of report stops.

    ``lift`` is above 1 when a zone's share of report stops exceeds its share of candidates.
    """
    access = load_access(spark, data_dir)
    return compute_zone_shares(
        build_report(rank_candidates(access)), filter_underserved(access)
    )


def build_map_tiles(
    access: DataFrame, ranking: DataFrame, cell_sizes_km: Sequence[int] = CELL_SIZES_KM
) -> DataFrame:
    """Aggregate stops into square grids, with one row per cell size and non-empty cell."""
    cell_size = F.col("cell_km")
    return (
        access.join(ranking.select("stops_no", "robust_score"), "stops_no", "left")
        .withColumn("cell_km", F.explode(F.lit(list(cell_sizes_km))))
        .groupBy(
            cell_size,
            F.floor(KM_PER_LON * F.col("xcrd") / cell_size).alias("cell_x"),
            F.floor(KM_PER_LAT * F.col("ycrd") / cell_size).alias("cell_y"),
        )
        .agg(
            F.count("*").alias("stop_count"),
            sum_or_zero("daily_total_on").alias("demand"),
            F.count("robust_score").alias("underserved_stops"),
            F.avg("robust_score").alias("mean_score"),
        )
    )


def demand_heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stops, demand and scores into grid cells of 1, 4 and 16 km."""
    access = load_access(spark, data_dir)
    return build_map_tiles(access, rank_candidates(access))


def morans_i(
    ranking: DataFrame, radii_m: Sequence[int] = NEIGHBOURHOOD_RADII_M
) -> DataFrame:
    """Compute Moran's I of the score per radius. Co-located stops are aggregated before the self-join."""
    _, (mean,), ((variance,),) = compute_moments(ranking, ["robust_score"])
    deviation = F.col("robust_score") - float(mean)
    locations = materialize(
        ranking.groupBy(*STOP_COORDS).agg(
            F.count("*").alias("stops"),
            F.sum(deviation).alias("deviation"),
            F.sum(deviation * deviation).alias("squares"),
        )
    )
    other_locations = locations.drop("squares").toDF(
        *OTHER_STOP_COORDS, "other_stops", "other_deviation"
    )
    radii_km = [radius / 1000 for radius in radii_m]
    neighbourhoods = (
        radius_join_summed(
            locations, other_locations, STOP_TO_STOP, "km", radii_km, inclusive=True
        )
        .groupBy(*locations.columns)
        .agg(
            *(
                sum_or_zero(f"other_{name}", F.col("km") <= radius / 1000).alias(
                    f"{name}_{radius}"
                )
                for radius in radii_m
                for name in ("stops", "deviation")
            )
        )
    )

    def build_result_struct(radius: int) -> Column:
        # Each neighbourhood includes the stop itself, and every pair is counted in both directions.
        ordered_pair_count = sum_or_zero(F.expr(f"stops * (stops_{radius} - 1)"))
        cross_products = F.expr(f"sum(deviation * deviation_{radius} - squares)")
        return F.struct(
            F.lit(radius).alias("radius_m"),
            F.shiftright(ordered_pair_count, 1).alias("neighbour_pairs"),
            F.count_if(F.col(f"stops_{radius}") == 1).alias("isolated_stops"),
            safe_ratio(cross_products, ordered_pair_count * float(variance)).alias(
                "morans_i"
            ),
        )

    return neighbourhoods.agg(
        F.array(*map(build_result_struct, radii_m)).alias("results")
    ).select(F.inline("results"))


def score_spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Moran's I of the score among neighbours within 500 m, 1 km and 2 km.

    Values well above 0 indicate that high-need stops are spatially clustered rather than isolated.
    """
    return morans_i(load_ranking(spark, data_dir))
