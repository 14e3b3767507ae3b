"""Build the access table: each stop with its nearest populated zone and distance to the subway."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.functions import ColumnOrName
from railgap.functions.numbers import is_finite, sum_or_zero
from railgap.operators.nearest import nearest_distance, nearest_sites
from railgap.operators.ranking import first_per_group
from railgap.plans.access.totals import ZONE_CENTRE_COORDS

STOP_COORDS = ("xcrd", "ycrd")
STATION_COORDS = ("lot", "lat")
OTHER_STOP_COORDS = ("other_lon", "other_lat")
STOP_TO_STOP = dict(zip(STOP_COORDS, OTHER_STOP_COORDS))
STOP_TO_ZONE = dict(zip(STOP_COORDS, ZONE_CENTRE_COORDS))
STOP_TO_STATION = dict(zip(STOP_COORDS, STATION_COORDS))
ZONE_TO_STATION = dict(zip(ZONE_CENTRE_COORDS, STATION_COORDS))

# A stop is underserved if its nearest station is at least this far away.
WALKING_KM = 1.0


def round_distance(distance_km: ColumnOrName) -> Column:
    """Round half up to the nearest ten metres. Stops are filtered and ranked by the rounded distance."""
    return F.round(distance_km, 2)


def is_underserved(min_km: float = WALKING_KM) -> Column:
    """Return a predicate for access table rows at least ``min_km`` from the nearest station."""
    return F.col("distance_km") >= min_km


def build_demand_aggregates() -> dict[str, Column]:
    """Return stop count and demand aggregates over the access table, for all and underserved stops."""
    return {
        "stop_count": F.count("*"),
        "demand": sum_or_zero("daily_total_on"),
        "underserved_stops": F.count_if(is_underserved()),
        "underserved_demand": sum_or_zero("daily_total_on", where=is_underserved()),
    }


def located_stations(stations: DataFrame) -> DataFrame:
    """Return deduplicated stations with finite coordinates."""
    return stations.filter(is_finite(*STATION_COORDS)).distinct()


def assign_nearest_zone(stops: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the closest (stop row, zone) pair for each stop code, with its distance in ``zone_km``."""
    centres = zones.select(
        "adstrd_cd", "adstrd_nm", "annual_tot_lvpop_co", *ZONE_CENTRE_COORDS
    )
    candidates = nearest_sites(
        stops, centres, STOP_TO_ZONE, "zone_km", ["adstrd_cd", "adstrd_nm"]
    )
    order_by = ["zone_km", "adstrd_cd", *STOP_COORDS, "stops_nm", "adstrd_nm"]
    return first_per_group(
        candidates, ["stops_no"], [F.asc_nulls_last(name) for name in order_by]
    )


def nearest_station_distance(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``station_km``, the unrounded distance to the nearest station."""
    return nearest_distance(stops, stations, STOP_TO_STATION, "station_km")


def project_stop_access(stops: DataFrame) -> DataFrame:
    """Select the published columns.

    Despite its name, ``daily_total_on`` is boardings plus alightings over the whole period.
    """
    return stops.select(
        "stops_no",
        "stops_nm",
        "adstrd_cd",
        "adstrd_nm",
        *STOP_COORDS,
        F.col("annual_tot_lvpop_co").cast("long").alias("total_living_pop"),
        round_distance("station_km").alias("distance_km"),
        F.col("total_passengers").alias("daily_total_on"),
    )


def build_access_table(
    stops: DataFrame, zones: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build the access table from stop demand, zone coordinates and population, and stations."""
    return project_stop_access(
        nearest_station_distance(assign_nearest_zone(stops, zones), stations)
    )
