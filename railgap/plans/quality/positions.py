"""Audits of the coordinates and distances used in the ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.geo import chord_to_arc_km, planar_distance_km, to_unit_sphere
from railgap.functions.numbers import is_finite
from railgap.operators.diameter import compute_diameters
from railgap.operators.nearest import SearchParams, nearest_distance, nearest_join
from railgap.operators.skew import lookup_join
from railgap.plans.access.distances import (
    STATION_COORDS,
    STOP_COORDS,
    STOP_TO_ZONE,
    WALKING_KM,
    is_underserved,
    round_distance,
)
from railgap.plans.access.inputs import load_access, load_stations
from railgap.plans.access.totals import ZONE_CENTRE_COORDS, add_zone_coordinates
from railgap.sources.tables import read_table
from railgap.workspace import materialize


def audit_register(stops: DataFrame) -> DataFrame:
    """Return one row per stop code that fails validation. Spread is computed only for these codes."""
    lon, lat = map(F.col, STOP_COORDS)
    has_coords = is_finite(*STOP_COORDS)
    has_valid_coords = (
        has_coords
        & lon.between(-180, 180)
        & lat.between(-90, 90)
        & ((lon != 0) | (lat != 0))
    )
    flagged_codes = materialize(
        stops.groupBy("stops_no")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("stops_nm").alias("name_count"),
            F.count_if(~has_coords).alias("unlocated_rows"),
            F.count_if(has_coords & ~has_valid_coords).alias("implausible_rows"),
        )
        .filter("row_count > 1 OR unlocated_rows > 0 OR implausible_rows > 0")
    )
    positions = lookup_join(
        stops.filter(has_valid_coords), flagged_codes, ["stops_no"], "left_semi"
    )
    return flagged_codes.join(
        compute_diameters(positions, "stops_no", STOP_COORDS, "spread_km"),
        "stops_no",
        "left",
    )


def stop_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stop codes that are duplicated or have missing, out-of-range or (0, 0) coordinates.

    ``spread_km`` is the maximum distance between a code's valid positions.
    """
    return audit_register(read_table(spark, data_dir, "bus_stops"))


def compare_zones(access: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each stop with its assigned zone and the nearest of all ``zones`` that have coordinates."""
    centres = add_zone_coordinates(zones).select("adstrd_cd", *ZONE_CENTRE_COORDS)
    assigned = lookup_join(access, centres, ["adstrd_cd"]).select(
        "stops_no",
        "adstrd_cd",
        *STOP_COORDS,
        planar_distance_km(STOP_COORDS, ZONE_CENTRE_COORDS).alias("zone_km"),
    )
    candidate_zones = centres.withColumnRenamed("adstrd_cd", "nearest_cd")
    with_nearest = nearest_join(
        assigned, candidate_zones, STOP_TO_ZONE, "nearest_km", "stops_no", "nearest_cd"
    )
    is_displaced = (F.col("nearest_cd") != F.col("adstrd_cd")).alias("is_displaced")
    return with_nearest.select(
        "stops_no", "adstrd_cd", "zone_km", "nearest_cd", "nearest_km", is_displaced
    )


def zone_assignment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stop's assigned zone with its nearest zone.

    They differ when the nearest zone has no population data, in which case the stop is scored with
    another zone's population.
    """
    return compare_zones(
        load_access(spark, data_dir), read_table(spark, data_dir, "zone_areas")
    )


def compare_with_great_circle(access: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare planar and great-circle distances to the nearest station.

    Searches on the unit sphere so that results are correct across the poles and the antimeridian.
    """
    coord_mapping = {f"stop_{axis}": f"station_{axis}" for axis in "xyz"}
    stops = access.filter(F.col("ycrd").between(-90, 90))
    stations = stations.filter(F.col("lat").between(-90, 90))
    distances = nearest_distance(
        stops.withColumns(dict(zip(coord_mapping, to_unit_sphere(STOP_COORDS)))),
        stations.withColumns(
            dict(zip(coord_mapping.values(), to_unit_sphere(STATION_COORDS)))
        ),
        coord_mapping,
        "chord",
        SearchParams(scale=(1, 1, 1)),
        how="left",
    ).withColumn("great_circle_km", chord_to_arc_km("chord"))
    status_differs = is_underserved() != (
        round_distance("great_circle_km") >= WALKING_KM
    )
    is_reclassified = F.coalesce(status_differs, F.lit(False)).alias("changes_side")
    return distances.select(
        "stops_no", "distance_km", "great_circle_km", is_reclassified
    )


def planar_distance_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stop's planar distance to the nearest station against the great-circle distance.

    ``changes_side`` flags stops classified as underserved by only one of the two metrics.
    """
    return compare_with_great_circle(
        load_access(spark, data_dir), load_stations(spark, data_dir)
    )
