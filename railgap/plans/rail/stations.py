"""Bus stop proximity and coverage metrics by subway station and line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.numbers import is_finite, sum_or_zero
from railgap.operators.nearest import nearest_join, nearest_sites
from railgap.operators.radius import radius_join, radius_join_summed
from railgap.operators.ranking import top_per_group
from railgap.operators.skew import lookup_join
from railgap.plans.access.distances import (
    STATION_COORDS,
    STOP_COORDS,
    STOP_TO_STATION,
    WALKING_KM,
    build_demand_aggregates,
)
from railgap.plans.access.inputs import load_access, load_stations
from railgap.sources.tables import read_table
from railgap.workspace import materialize

NEAREST_COUNT = 3


def load_stop_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct finite coordinates of each registered stop code, with or without ridership."""
    stops = read_table(spark, data_dir, "bus_stops")
    return (
        stops.filter(is_finite(*STOP_COORDS))
        .select("stops_no", *STOP_COORDS)
        .distinct()
    )


def _get_min_distance_per_pair(pairs: DataFrame, *station_columns: str) -> DataFrame:
    """Return the minimum distance per stop-station pair, since a code can have several positions."""
    by_pair = pairs.groupBy("stops_no", "bldn_id", *station_columns)
    return by_pair.agg(F.min("station_km").alias("station_km"))


def rank_stations(
    stops: DataFrame, stations: DataFrame, k: int = NEAREST_COUNT
) -> DataFrame:
    """Return the ``k`` nearest stations for each stop code, with their rank in ``nearness``."""
    candidates = nearest_sites(
        stops, stations, STOP_TO_STATION, "station_km", ["bldn_id"], k
    )
    pairs = _get_min_distance_per_pair(candidates, "bldn_nm", "line_nm")
    ranked = top_per_group(
        pairs, ["stops_no"], ["station_km", "bldn_id"], k, "nearness"
    )
    return ranked.select(
        "stops_no", "nearness", "bldn_id", "bldn_nm", "line_nm", "station_km"
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three nearest stations for each stop code, with no distance limit.

    Each line of a transfer station counts as a separate station. Ties are broken by station code.
    """
    return rank_stations(
        load_stop_positions(spark, data_dir), load_stations(spark, data_dir)
    )


def stop_station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find walkable transfers: all stop-station pairs less than 1 km apart."""
    stops = load_stop_positions(spark, data_dir)
    stations = load_stations(spark, data_dir)
    pairs = radius_join(stops, stations, STOP_TO_STATION, "station_km", WALKING_KM)
    return _get_min_distance_per_pair(pairs, "line_nm")


def compute_catchment_load(access: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate stops by nearest station, one row per station. Ties go to the lowest station code."""
    station_positions = stations.select("bldn_id", *STATION_COORDS)
    assigned = nearest_join(
        access, station_positions, STOP_TO_STATION, "station_km", "stops_no", "bldn_id"
    )
    aggregates = build_demand_aggregates()
    loads = assigned.groupBy("bldn_id").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        F.max("distance_km").alias("farthest_km"),
    )
    return (
        stations.select("bldn_id", "bldn_nm")
        .join(loads, "bldn_id", "left")
        .fillna(0, list(aggregates))
    )


def station_catchment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stop to its nearest station, and total the stops and passengers per station.

    Totals beyond walking distance are also reported separately. Stations with no assigned stops are
    included with zero totals.
    """
    return compute_catchment_load(
        load_access(spark, data_dir), load_stations(spark, data_dir)
    )


def compute_line_coverage(access: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute coverage per named line. A stop counts once per line, even if near several of its stations."""
    line_positions = stations.select("line_nm", *STATION_COORDS).dropna().distinct()
    stops = access.select("stops_no", *STOP_COORDS, "daily_total_on")
    pairs = radius_join_summed(
        stops, line_positions, STOP_TO_STATION, "km", [WALKING_KM], by=["line_nm"]
    )
    stop_lines = materialize(
        pairs.select("stops_no", "daily_total_on", "line_nm").distinct()
    )
    single_line_flags = stop_lines.groupBy("stops_no").agg(
        (F.count("*") == 1).alias("is_sole")
    )
    line_coverage = (
        lookup_join(stop_lines, single_line_flags, ["stops_no"])
        .groupBy("line_nm")
        .agg(
            F.count("*").alias("stops_reached"),
            sum_or_zero("daily_total_on").alias("demand_reached"),
            F.count_if("is_sole").alias("sole_stops"),
            sum_or_zero("daily_total_on", where=F.col("is_sole")).alias("sole_demand"),
        )
    )
    return (
        line_positions.select("line_nm")
        .distinct()
        .join(line_coverage, "line_nm", "left")
        .fillna(0)
    )


def line_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of closing each line from the stops within walking distance of only that line."""
    return compute_line_coverage(
        load_access(spark, data_dir), load_stations(spark, data_dir)
    )
