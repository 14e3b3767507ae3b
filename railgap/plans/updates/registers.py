"""Apply a newly fetched snapshot of the stop or station register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.numbers import is_finite
from railgap.operators.ranking import first_per_group
from railgap.operators.skew import lookup_join
from railgap.plans.access.distances import (
    STATION_COORDS,
    nearest_station_distance,
    round_distance,
)
from railgap.plans.access.inputs import load_access
from railgap.plans.access.scoring import compare_rankings, filter_underserved
from railgap.plans.access.totals import project_stops
from railgap.sources.landings import get_latest_snapshot
from railgap.sources.stored_table import VersionedTable, upsert_by_key
from railgap.sources.tables import read_table
from railgap.workspace import materialize, output_folder

STOP_VALUE_COLUMNS = ["stops_nm", "xcrd", "ycrd"]


def get_or_create_register(stops: DataFrame, table_path: str) -> VersionedTable:
    """Return the stop register at ``table_path``, creating it if needed.

    The initial load deduplicates by stop code, keeping the first row ordered by coordinates, then name.
    """
    order_by = [F.asc_nulls_last(name) for name in ("xcrd", "ycrd", "stops_nm")]
    unique_stops = first_per_group(project_stops(stops), ["stops_no"], order_by)
    table = VersionedTable(stops.sparkSession, table_path, unique_stops.schema)
    if not table.exists():
        table.load(unique_stops)
    return table


def upsert_stops(table: VersionedTable, snapshot: DataFrame) -> DataFrame:
    """Upsert a snapshot with one row per stop code, and return each stop with its merge action.

    Nothing is deleted, since a pull may be incomplete.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "not_pulled")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    target = table.read().select("stops_no", F.struct(*STOP_VALUE_COLUMNS).alias("old"))
    source = snapshot.select("stops_no", F.struct(*STOP_VALUE_COLUMNS).alias("new"))
    merged = materialize(
        target.join(source, "stops_no", "full")
        .withColumn("current", F.coalesce(new, old))
        .select("stops_no", "current.*", action.alias("merge_action"))
    )
    changes = merged.filter(F.col("merge_action").isin("inserted", "updated"))
    table.merge(changes.drop("merge_action"), upsert_by_key(["stops_no"]))
    return merged


def stop_register_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest snapshot from the request log into the stored stop register.

    Every stop is reported as ``inserted``, ``updated``, ``unchanged`` or ``not_pulled``. Later runs with
    the same ``out_dir`` reuse the stored register.
    """
    table_path = f"{output_folder(spark, out_dir)}/stop_register"
    table = get_or_create_register(read_table(spark, data_dir, "bus_stops"), table_path)
    request_log = read_table(spark, data_dir, "api_pages")
    return upsert_stops(
        table, get_latest_snapshot(request_log, "bus_stops", ["stops_no"])
    )


def compare_networks(access: DataFrame, new_stations: DataFrame) -> DataFrame:
    """Recompute nearest-station distances using ``new_stations``, and compare the old and new rankings."""
    stops = materialize(
        nearest_station_distance(access, new_stations)
        .withColumnRenamed("distance_km", "old_km")
        .withColumn("new_km", round_distance("station_km"))
    )
    old, new = (
        filter_underserved(stops.withColumnRenamed(name, "distance_km"))
        for name in ("old_km", "new_km")
    )
    rank_changes = compare_rankings(old, new).join(stops, "stops_no")
    return rank_changes.select(
        "stops_no", "old_place", "new_place", "old_km", "new_km", "movement"
    )


def report_after_station_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report before and after applying the station updates in the request log.

    Each stop in either report is labelled ``entered``, ``left`` or ``stayed``, and is returned with its
    old and new distances.
    """
    request_log = read_table(spark, data_dir, "api_pages")
    updates = materialize(
        get_latest_snapshot(
            request_log,
            "subway_stations",
            ["bldn_id"],
            usable=is_finite(*STATION_COORDS),
        )
    )
    existing_stations = read_table(spark, data_dir, "subway_stations")
    stations = lookup_join(
        existing_stations, updates, ["bldn_id"], "left_anti"
    ).unionByName(updates)
    return compare_networks(load_access(spark, data_dir), stations)
