"""Subway access metrics for zones and their populations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.numbers import exact_mean, safe_ratio
from railgap.operators.nearest import SearchParams, nearest_distance, nearest_join
from railgap.operators.radius import radius_join_summed
from railgap.plans.access.distances import STATION_COORDS, WALKING_KM, ZONE_TO_STATION
from railgap.plans.access.inputs import load_stations
from railgap.plans.access.totals import (
    ZONE_CENTRE_COORDS,
    join_zone_population,
    add_zone_coordinates,
)
from railgap.schemas import AGE_BAND_COLUMNS
from railgap.sources.tables import read_table
from railgap.workspace import materialize

SQUARE_METRES_PER_KM2 = 1e6


def load_zone_means(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    """Load the zones that have coordinates and population, with the per-zone mean of each of ``columns``."""
    means = (
        read_table(spark, data_dir, "living_population")
        .groupBy(F.col("adstrd_code_se").alias("adstrd_cd"))
        .agg(*(exact_mean(name).alias(name) for name in columns))
    )
    return add_zone_coordinates(
        join_zone_population(read_table(spark, data_dir, "zone_areas"), means)
    )


def compute_density_and_station_distance(
    zones: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute population density and station access from materialized zone means.

    Returns one row per zone, even if there are no stations.
    """
    centres = zones.select("adstrd_cd", *ZONE_CENTRE_COORDS)
    station_positions = stations.select("bldn_id", *STATION_COORDS)
    nearest = nearest_join(
        centres,
        station_positions,
        ZONE_TO_STATION,
        "station_km",
        "adstrd_cd",
        "bldn_id",
    )
    position_counts = station_positions.groupBy(*STATION_COORDS).count()
    nearby_station_counts = (
        radius_join_summed(
            centres, position_counts, ZONE_TO_STATION, "km", [WALKING_KM]
        )
        .groupBy("adstrd_cd")
        .agg(F.sum("count").alias("stations_in_reach"))
    )
    return (
        zones.join(nearest, "adstrd_cd", "left")
        .join(nearby_station_counts, "adstrd_cd", "left")
        .select(
            "adstrd_cd",
            "adstrd_nm",
            F.col("tot_lvpop_co").alias("mean_population"),
            safe_ratio("tot_lvpop_co", F.col("relm_ar") / SQUARE_METRES_PER_KM2).alias(
                "people_per_km2"
            ),
            "bldn_id",
            "station_km",
            F.coalesce("stations_in_reach", F.lit(0)).alias("stations_in_reach"),
        )
    )


def zone_station_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's population per square km, nearest station and station count within walking distance."""
    zones = materialize(load_zone_means(spark, data_dir, ["tot_lvpop_co"]))
    return compute_density_and_station_distance(zones, load_stations(spark, data_dir))


def remote_people(zones: DataFrame, stations: DataFrame) -> DataFrame:
    """Sum the zone means per sex and age band, overall and beyond walking distance of a station."""
    search_params = SearchParams(radius=WALKING_KM)
    zone_distances = nearest_distance(
        zones, stations, ZONE_TO_STATION, "km", search_params, how="left"
    )
    is_remote = F.col("km").isNull() | (F.col("km") >= WALKING_KM)
    band_structs = ", ".join(
        f"struct('{sex}' AS sex, '{band}' AS age_band, coalesce(sum({name}), 0) AS people, "
        f"coalesce(sum({name}) FILTER (WHERE is_remote), 0) AS remote_people)"
        for name, (sex, band) in AGE_BAND_COLUMNS.items()
    )
    totals = zone_distances.withColumn("is_remote", is_remote).selectExpr(
        f"inline(array({band_structs}))"
    )
    return totals.withColumn("remote_share", safe_ratio("remote_people", "people"))


def age_groups_beyond_rail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each sex and age band in zones with no station within walking distance.

    A zone's population is its mean over all readings, and distance is measured from its centre.
    """
    zones = load_zone_means(spark, data_dir, list(AGE_BAND_COLUMNS))
    return remote_people(zones, read_table(spark, data_dir, "subway_stations"))
