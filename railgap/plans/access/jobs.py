"""Jobs that publish the core analysis. Each job runs its upstream stages first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgap import schemas
from railgap.functions.counts import NullRule
from railgap.plans.access.distances import WALKING_KM, build_access_table
from railgap.plans.access.inputs import (
    load_access,
    load_stop_demand,
    load_zone_population,
)
from railgap.plans.access.scoring import (
    DEFAULT_WEIGHTS,
    REPORT_SIZE,
    rank_candidates,
    build_report,
)
from railgap.plans.access.totals import add_zone_coordinates
from railgap.sources.catalog import create_external_table, register_temp_views
from railgap.sources.csv import scan_csv, sink_csv, sink_report, materialize_stage
from railgap.sources.tables import read_table
from railgap.workspace import output_folder

CATALOG_TABLE = "stop_access_table"
CATALOG_SCHEMA = StructType(
    [
        field
        for field in schemas.STOP_ACCESS
        if field.name not in ("stops_no", "adstrd_cd")
    ]
)


def stop_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    nulls: NullRule = "discard",
    stop_code: str = "stops_no",
) -> DataFrame:
    """Write the stop reference table joined with each stop's total boardings and alightings.

    Ridership is not deduplicated, so duplicates and corrections are included. By default, rows with
    a null hourly count are excluded from the sum, and a stop with only such rows has null demand.
    Stops without ridership are dropped.
    """
    path = f"{output_folder(spark, out_dir)}/stop_demand"
    return materialize_stage(
        load_stop_demand(spark, data_dir, nulls, stop_code), path, schemas.STOP_DEMAND
    )


def zone_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the zone reference table joined with the sum of each zone's hourly population readings.

    Readings are not filtered by date or hour. Zones without readings are dropped.
    """
    path = f"{output_folder(spark, out_dir)}/zone_population"
    return materialize_stage(
        load_zone_population(spark, data_dir), path, schemas.ZONE_POPULATION
    )


def zone_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the populated zones with their centres reprojected from EPSG:5181 to longitude/latitude."""
    out_dir = output_folder(spark, out_dir)
    zones = add_zone_coordinates(zone_population(spark, data_dir, out_dir))
    return materialize_stage(zones, f"{out_dir}/zone_points", schemas.ZONE_POINTS)


def stop_access(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    nulls: NullRule = "discard",
    stop_code: str = "stops_no",
) -> DataFrame:
    """Write each stop with its nearest populated zone and distance to the nearest subway station.

    If a stop code has multiple positions, the one closest to a zone is used. Ties between zones are
    broken by zone code. The inputs are registered as the temp views ``stop_demand``, ``zone_points``
    and ``stations``.
    """
    out_dir = output_folder(spark, out_dir)
    stops = stop_demand(spark, data_dir, out_dir, nulls, stop_code)
    zones = zone_points(spark, data_dir, out_dir)
    stations = read_table(spark, data_dir, "subway_stations")
    register_temp_views(
        {"stop_demand": stops, "zone_points": zones, "stations": stations}
    )
    access = build_access_table(stops, zones, stations)
    return materialize_stage(access, f"{out_dir}/stop_access", schemas.STOP_ACCESS)


def ranked_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all underserved stops with their percentile ranks and score for later re-weighting.

    A percentile rank is the fraction of the other candidates with a smaller value. Null values rank
    lowest.
    """
    path = f"{output_folder(spark, out_dir)}/ranked_candidates"
    rank_candidates(load_access(spark, data_dir)).write.parquet(path, mode="overwrite")
    return spark.read.schema(schemas.RANKING).parquet(path)


def underserved_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_km: float = WALKING_KM,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    size: int = REPORT_SIZE,
    nulls: NullRule = "discard",
    stop_code: str = "stops_no",
) -> DataFrame:
    """Run the full pipeline and publish the stops most underserved by the subway.

    Intermediate stages are written as CSV. If a stage fails, the run aborts and the previous report
    is left in place.

    Args:
        min_km: minimum distance to the subway for a stop to be a candidate.
        weights: weights for the population, demand and distance percentiles.
        size: number of stops to publish.
        nulls: how to handle a null hourly count: exclude the row ("discard") or treat it as 0 ("zero").
        stop_code: the stop table's join key for ridership, "stops_no" or "node_id".
    """
    out_dir = output_folder(spark, out_dir)
    access = stop_access(spark, data_dir, out_dir, nulls, stop_code)
    return publish_report(
        build_report(rank_candidates(access, min_km, weights), size), out_dir
    )


def publish_report(report: DataFrame, out_dir: str) -> DataFrame:
    """Write ``report`` and then ``report_backup``, so that one copy is always complete."""
    sink_report(report, f"{out_dir}/report", ["place"])
    published = scan_csv(report.sparkSession, f"{out_dir}/report", schemas.REPORT)
    sink_report(published, f"{out_dir}/report_backup", ["place"])
    return published


def access_external_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the access table, without stop and zone codes, as an external table and return it.

    Demand is written as a floating-point number to match exports from dataframe tools.
    """
    table_path = f"{output_folder(spark, out_dir)}/{CATALOG_TABLE}"
    access = load_access(spark, data_dir).select(*CATALOG_SCHEMA.names)
    sink_csv(
        access.withColumn("daily_total_on", F.col("daily_total_on").cast("double")),
        table_path,
    )
    return create_external_table(
        spark,
        CATALOG_TABLE,
        table_path,
        CATALOG_SCHEMA,
        spelled_as_reals=["daily_total_on"],
    )
