"""Site selection for new stations and transfer hubs."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from railgap.functions import literal_rows, literal_table
from railgap.functions.geo import KM_PER_DEGREE, planar_distance_km
from railgap.functions.numbers import sum_or_zero
from railgap.operators.geometric_median import compute_geometric_medians
from railgap.operators.radius import radius_join_summed, sum_within_radius
from railgap.operators.skew import lookup_join
from railgap.plans.access.distances import (
    OTHER_STOP_COORDS,
    STOP_COORDS,
    STOP_TO_STOP,
    WALKING_KM,
)
from railgap.plans.access.inputs import load_underserved
from railgap.workspace import materialize

MAX_NEW_STATIONS = 20
SHORTLIST = 1000

# Sites farther apart than this cannot cover the same stop. The epsilon allows for rounding error.
OVERLAP_DISTANCE_KM = 2 * WALKING_KM + 1e-6


def compute_site_gains(candidates: DataFrame) -> DataFrame:
    """Compute the coverage gain for each candidate stop. Co-located stops are aggregated first."""
    positions = materialize(
        candidates.groupBy(*STOP_COORDS).agg(
            F.count("*").alias("stops"),
            sum_or_zero("daily_total_on").alias("demand"),
            sum_or_zero(F.col("daily_total_on") * F.col("distance_km")).alias(
                "passenger_km"
            ),
        )
    )
    demand_points = positions.withColumnsRenamed(STOP_TO_STOP)
    gains = sum_within_radius(
        positions, demand_points, STOP_TO_STOP, WALKING_KM, weight="demand"
    ).selectExpr(
        *STOP_COORDS,
        "stops AS stops_covered",
        "demand AS demand_covered",
        "passenger_km - weighted_km AS passenger_km_saved",
    )
    return lookup_join(
        candidates.select("stops_no", *STOP_COORDS), gains, STOP_COORDS
    ).drop(*STOP_COORDS)


def station_site_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gain from building a station at each underserved stop.

    Reports the underserved stops and passengers less than 1 km away, and the passenger-km saved.
    Sites are evaluated independently, so their gains overlap.
    """
    return compute_site_gains(load_underserved(spark, data_dir))


def _site_sort_key(site: Row) -> tuple[int, str]:
    return -site.demand, site.stops_no


def _select_non_overlapping_sites(ranked_sites: list[Row]) -> list[Row]:
    """Return the sites whose gain no higher-ranked site can reduce. The input must be sorted best first."""
    coords = np.array([(site.xcrd, site.ycrd) for site in ranked_sites]).reshape(-1, 2)
    return [
        site
        for rank, site in enumerate(ranked_sites)
        if np.all(
            np.linalg.norm((coords[:rank] - coords[rank]) * KM_PER_DEGREE, axis=1)
            > OVERLAP_DISTANCE_KM
        )
    ]


def _is_near(point: tuple[str, str], sites: list[Row], km: float) -> Column:
    site_coords = literal_rows(
        ((site.xcrd, site.ycrd) for site in sites), {"x": "double", "y": "double"}
    )
    return F.exists(
        site_coords, lambda site: planar_distance_km(point, (site.x, site.y)) < km
    )


def _compute_coverage(sites: DataFrame, demand_points: DataFrame) -> DataFrame:
    """Return partial sums of the ``stops`` and ``demand`` that each site covers."""
    sites = sites.select("stops_no", *STOP_COORDS)
    coverage = radius_join_summed(
        sites, demand_points, STOP_TO_STOP, "km", [WALKING_KM]
    )
    return coverage.select(*sites.columns, "stops", "demand")


def _aggregate_gains(coverage: DataFrame) -> DataFrame:
    aggregates = (F.sum(name).alias(name) for name in ("stops", "demand"))
    return materialize(
        coverage.groupBy("stops_no", *STOP_COORDS).agg(*aggregates).filter("demand > 0")
    )


def pick_sites(candidates: DataFrame, count: int = MAX_NEW_STATIONS) -> DataFrame:
    """Select up to ``count`` sites by greedy maximum coverage, several per pass over the data.

    A site with no higher-ranked site nearby keeps its current marginal gain until it is selected.
    Each pass selects such sites from the top-ranked candidates and reduces the gains of nearby sites.
    Sorted by gain, the result matches that of selecting one site at a time.
    """
    sites = materialize(
        candidates.groupBy(*STOP_COORDS).agg(
            F.min("stops_no").alias("stops_no"),
            F.count("*").alias("stops"),
            F.sum(F.greatest("daily_total_on", F.lit(0))).alias("demand"),
        )
    )
    demand_points = sites.drop("stops_no").withColumnsRenamed(STOP_TO_STOP)
    negated_demand = demand_points.withColumns(
        {"stops": -F.col("stops"), "demand": -F.col("demand")}
    )
    gains, selected = _aggregate_gains(_compute_coverage(sites, demand_points)), []
    while True:
        ranked_sites = gains.orderBy(F.desc("demand"), "stops_no").take(SHORTLIST)
        top_sites = sorted(
            [*selected, *_select_non_overlapping_sites(ranked_sites)],
            key=_site_sort_key,
        )[:count]
        new_sites = [site for site in top_sites if site not in selected]
        if not new_sites:
            break
        is_newly_covered = _is_near(
            OTHER_STOP_COORDS, new_sites, WALKING_KM
        ) & ~_is_near(OTHER_STOP_COORDS, selected, WALKING_KM)
        affected = gains.filter(_is_near(STOP_COORDS, new_sites, OVERLAP_DISTANCE_KM))
        gains = _aggregate_gains(
            gains.unionByName(
                _compute_coverage(affected, negated_demand.filter(is_newly_covered))
            )
        )
        selected += new_sites

    cumulative_demand = np.cumsum([site.demand for site in top_sites]).tolist()
    rows = [
        (rank, site.stops_no, site.stops, site.demand, total)
        for rank, (site, total) in enumerate(zip(top_sites, cumulative_demand), 1)
    ]
    metric_types = dict.fromkeys(
        ("stops_added", "demand_added", "cumulative_demand"), "long"
    )
    return literal_table(
        sites.sparkSession,
        rows,
        {"pick_no": "int", "stops_no": "string", **metric_types},
    )


def greedy_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 20 new station sites, each covering as much of the remaining demand as possible.

    Any underserved stop can be a site. Ties go to the lowest stop code.
    """
    return pick_sites(load_underserved(spark, data_dir))


def place_hubs(candidates: DataFrame) -> DataFrame:
    """Place one hub per zone at the demand-weighted geometric median of the stops that have passengers."""
    stops = candidates.filter("daily_total_on > 0")
    zone_totals = stops.groupBy("adstrd_cd").agg(
        F.count("*").alias("stop_count"), F.sum("daily_total_on").alias("demand")
    )
    return zone_totals.join(
        compute_geometric_medians(stops, "adstrd_cd", STOP_COORDS, "daily_total_on"),
        "adstrd_cd",
    )


def zone_hub_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the point that minimizes the mean distance to each zone's underserved passengers.

    The mean distance is guaranteed to be within 0.1% plus one metre of the optimum.
    """
    return place_hubs(load_underserved(spark, data_dir))
