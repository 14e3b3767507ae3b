"""Loaders that compute core pipeline stages for downstream jobs without publishing them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap import schemas
from railgap.functions.counts import NullRule
from railgap.plans.access import totals
from railgap.plans.access.distances import located_stations, build_access_table
from railgap.plans.access.scoring import (
    filter_underserved,
    rank_candidates,
    build_report,
)
from railgap.sources.csv import scan_csv
from railgap.sources.tables import read_table
from railgap.workspace import materialize

# Config key for a previous run's ``stop_access`` directory, which jobs read instead of the fact tables.
PUBLISHED_ACCESS_SETTING = "spark.railgap.publishedAccess"


def load_stop_demand(
    spark: SparkSession,
    data_dir: str,
    nulls: NullRule = "discard",
    stop_code: str = "stops_no",
) -> DataFrame:
    demand = totals.aggregate_demand_by_stop(
        read_table(spark, data_dir, "ridership"), nulls
    )
    return totals.join_stop_demand(
        read_table(spark, data_dir, "bus_stops"), demand, stop_code
    )


def load_zone_population(spark: SparkSession, data_dir: str) -> DataFrame:
    population = totals.aggregate_population_by_zone(
        read_table(spark, data_dir, "living_population")
    )
    return totals.join_zone_population(
        read_table(spark, data_dir, "zone_areas"), population
    )


def load_zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.add_zone_coordinates(load_zone_population(spark, data_dir))


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated stations with finite coordinates."""
    return located_stations(read_table(spark, data_dir, "subway_stations"))


def load_access(
    spark: SparkSession, data_dir: str, subtotals: DataFrame | None = None
) -> DataFrame:
    """Load the access table, materialized so that reusing it does not rescan the fact tables.

    Jobs that have already aggregated ridership can pass it as ``subtotals`` to avoid a second scan.
    """
    if published_dir := spark.conf.get(PUBLISHED_ACCESS_SETTING, None):
        return materialize(scan_csv(spark, published_dir, schemas.STOP_ACCESS))
    if subtotals is None:
        stops = load_stop_demand(spark, data_dir)
    else:
        demand = subtotals.groupBy("stops_no").agg(
            F.sum("total_passengers").alias("total_passengers")
        )
        stops = totals.join_stop_demand(
            read_table(spark, data_dir, "bus_stops"), demand
        )
    stations = read_table(spark, data_dir, "subway_stations")
    return materialize(
        build_access_table(stops, load_zone_points(spark, data_dir), stations)
    )


def load_underserved(
    spark: SparkSession, data_dir: str, ranking_dir: str | None = None
) -> DataFrame:
    """Load underserved stops from the access table, or from the saved ranking in ``ranking_dir``."""
    if ranking_dir:
        return load_ranking(spark, data_dir, ranking_dir).select(
            *schemas.STOP_ACCESS.names
        )
    return filter_underserved(load_access(spark, data_dir))


def load_ranking(
    spark: SparkSession, data_dir: str, ranking_dir: str | None = None
) -> DataFrame:
    """Load all scored candidates, materialized so that the percentiles are computed only once."""
    if ranking_dir:
        return spark.read.schema(schemas.RANKING).parquet(ranking_dir)
    return materialize(rank_candidates(load_access(spark, data_dir)))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with the default threshold, weights and row limit."""
    return build_report(rank_candidates(load_access(spark, data_dir)))
