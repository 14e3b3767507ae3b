"""Aggregate demand per stop and population per zone over the full period.

Both fact tables are aggregated before joining to avoid skew: a hot key, such as a busy interchange,
shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.functions.counts import NullRule, row_total
from railgap.functions.numbers import is_finite, nan_to_null
from railgap.functions.projection import reproject_points
from railgap.operators.skew import lookup_join

ZONE_GRID_COORDS = ("xcnts_value", "ydnts_value")
ZONE_CENTRE_COORDS = ("dong_lon", "dong_lat")


def aggregate_demand_by_stop(
    ridership: DataFrame,
    nulls: NullRule = "discard",
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Sum boardings and alightings per stop code, without deduplicating rows.

    ``by`` adds grouping columns and ``also`` adds aggregates to compute in the same scan.
    """
    return ridership.groupBy(F.col("stops_id").alias("stops_no"), *by).agg(
        F.sum(row_total(ridership, nulls)).alias("total_passengers"), *also
    )


def aggregate_population_by_zone(population: DataFrame) -> DataFrame:
    """Return the exact sum of hourly readings per zone. This is person-hours, not a head count."""
    return population.groupBy(F.col("adstrd_code_se").alias("adstrd_cd")).agg(
        F.sum("tot_lvpop_co").alias("annual_tot_lvpop_co")
    )


def project_stops(stops: DataFrame, stop_code: str = "stops_no") -> DataFrame:
    """Select the stop code, name and coordinates, replacing NaN coordinates with null.

    Pass ``stop_code="node_id"`` if ridership uses the alternate stop identifier.
    """
    return stops.select(
        F.col(stop_code).alias("stops_no"),
        "stops_nm",
        nan_to_null("xcrd").alias("xcrd"),
        nan_to_null("ycrd").alias("ycrd"),
    )


def join_stop_demand(
    stops: DataFrame, demand: DataFrame, stop_code: str = "stops_no"
) -> DataFrame:
    """Join demand totals to the stop reference table, dropping rows without ridership."""
    return lookup_join(project_stops(stops, stop_code), demand, ["stops_no"])


def join_zone_population(zones: DataFrame, population_totals: DataFrame) -> DataFrame:
    """Join population totals to the zone reference table, dropping rows without readings."""
    cleaned = zones.withColumns(
        {name: nan_to_null(name) for name in (*ZONE_GRID_COORDS, "relm_ar")}
    )
    return lookup_join(cleaned, population_totals, ["adstrd_cd"])


def add_zone_coordinates(zones: DataFrame) -> DataFrame:
    """Add each zone centre's longitude and latitude, dropping zones without finite grid coordinates."""
    return reproject_points(
        zones.filter(is_finite(*ZONE_GRID_COORDS)), ZONE_GRID_COORDS, ZONE_CENTRE_COORDS
    )
