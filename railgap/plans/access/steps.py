"""Individual steps of the core analysis, exposed as jobs for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession

from railgap.functions import counts
from railgap.operators import ranking
from railgap.plans.access import distances, scoring, totals
from railgap.plans.access.inputs import load_access, load_stop_demand, load_zone_points
from railgap.sources.tables import read_table


def row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ridership row's passenger total, which is null if any hourly count is null."""
    ridership = read_table(spark, data_dir, "ridership")
    total = counts.row_total(ridership).alias("row_total")
    return ridership.select("stops_id", "use_ym", "rte_no", "reg_ymd", total)


def demand_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum passengers per stop code, including codes missing from the stop reference table."""
    return totals.aggregate_demand_by_stop(read_table(spark, data_dir, "ridership"))


def population_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum population readings per zone code, including codes missing from the zone reference table."""
    return totals.aggregate_population_by_zone(
        read_table(spark, data_dir, "living_population")
    )


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the centres of all zones, including unpopulated ones, to longitude and latitude."""
    zones = totals.add_zone_coordinates(read_table(spark, data_dir, "zone_areas"))
    return zones.select("adstrd_cd", *totals.ZONE_CENTRE_COORDS)


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop code's selected position, nearest zone and distance to that zone's centre."""
    stops = load_stop_demand(spark, data_dir)
    zones = load_zone_points(spark, data_dir)
    assigned = distances.assign_nearest_zone(stops, zones)
    return assigned.select("stops_no", *distances.STOP_COORDS, "adstrd_cd", "zone_km")


def nearest_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded distance to the nearest station for each stop row with coordinates."""
    stops = totals.project_stops(read_table(spark, data_dir, "bus_stops"))
    return distances.nearest_station_distance(
        stops, read_table(spark, data_dir, "subway_stations")
    )


def filter_underserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscored candidates: stops whose rounded distance meets the underserved threshold."""
    return scoring.filter_underserved(load_access(spark, data_dir))


def percentile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three percentile ranks across all stops, not just the underserved ones."""
    return ranking.percentile_normalize(
        load_access(spark, data_dir), scoring.PERCENTILES
    )
