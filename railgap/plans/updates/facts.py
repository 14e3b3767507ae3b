"""Incremental upserts into the ridership and population fact tables."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.counts import row_total
from railgap.functions.periods import day_partition, month_partition
from railgap.sources.landings import get_latest_snapshot
from railgap.sources.stored_table import (
    MergeRule,
    VersionedTable,
    upsert_if_greater,
    upsert_by_key,
)
from railgap.sources.tables import read_table
from railgap.workspace import materialize, output_folder

RIDERSHIP_KEY = ["use_ym", "rte_no", "stops_id"]
READING_KEY = ["stdr_de_id", "tmzon_pd_se", "adstrd_code_se"]
NUM_BATCHES = 3


def prepare_keyed_ridership(ridership: DataFrame) -> DataFrame:
    """Drop rows with a null key column, and add ``passengers`` and the month partition column."""
    return ridership.dropna(subset=RIDERSHIP_KEY).withColumns(
        {
            "passengers": row_total(ridership, nulls="zero"),
            "month_key": month_partition("use_ym"),
        }
    )


def get_latest_ridership(ridership: DataFrame) -> DataFrame:
    """Return the latest publication date and its passenger count per key, breaking ties by highest count."""
    latest = F.max(F.struct("reg_ymd", "passengers")).alias("latest")
    key_cols = [*RIDERSHIP_KEY, "month_key"]
    return ridership.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")


def build_latest_publication_rule() -> MergeRule:
    """Build a merge rule that selects the same rows as :func:`get_latest_ridership`, with all columns."""
    return upsert_if_greater(RIDERSHIP_KEY, ["reg_ymd", "passengers"])


def split_by_publication(ridership: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split all rows into at most ``num_batches`` batches of consecutive publication dates."""
    pub_date = F.col("reg_ymd")
    pub_dates = ridership.select(pub_date.try_cast("long").alias("day"))
    quantiles = pub_dates.approxQuantile(
        "day", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    bounds = sorted({f"{quantile:.0f}" for quantile in quantiles})
    if not bounds:
        return [ridership]
    inner_ranges = [
        (pub_date > low) & (pub_date <= high)
        for low, high in itertools.pairwise(bounds)
    ]
    ranges = [
        pub_date.isNull() | (pub_date <= bounds[0]),
        *inner_ranges,
        pub_date > bounds[-1],
    ]
    return [ridership.filter(condition) for condition in ranges]


def ridership_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert ridership in batches, keeping only the latest record for each month, route and stop.

    The latest publication is kept regardless of arrival order, so a rerun completes an interrupted load.
    """
    ridership = prepare_keyed_ridership(read_table(spark, data_dir, "ridership"))
    table_path = f"{output_folder(spark, out_dir)}/current_ridership"
    table = VersionedTable(spark, table_path, ridership.schema, "month_key")
    for batch in split_by_publication(ridership, deliveries):
        table.merge(batch, build_latest_publication_rule())
    return table.read().select(*RIDERSHIP_KEY, "reg_ymd", "passengers")


def _prepare_readings(readings: DataFrame, is_refreshed: bool) -> DataFrame:
    return readings.dropna(subset=READING_KEY).withColumns(
        {"is_refreshed": F.lit(is_refreshed), "day_key": day_partition("stdr_de_id")}
    )


def get_or_create_readings_table(
    population: DataFrame, table_path: str
) -> VersionedTable:
    """Return the readings table at ``table_path``, creating it if needed.

    The initial load drops readings with a null key column and does not deduplicate.
    """
    readings = _prepare_readings(population, is_refreshed=False)
    table = VersionedTable(
        population.sparkSession, table_path, readings.schema, "day_key"
    )
    if not table.exists():
        table.load(readings)
    return table


def upsert_readings(table: VersionedTable, request_log: DataFrame) -> None:
    """Upsert the readings from a request log, rewriting only the affected day partitions."""
    updates = get_latest_snapshot(request_log, "living_population", READING_KEY)
    table.merge(
        materialize(_prepare_readings(updates, is_refreshed=True)),
        upsert_by_key(READING_KEY),
    )


def population_day_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the day-partitioned population table from the request log, and total it by day and zone.

    A new reading replaces all stored rows for its day, hour and zone, even if its total is null. Later
    runs with the same ``out_dir`` reuse the stored table.
    """
    table_path = f"{output_folder(spark, out_dir)}/current_population"
    table = get_or_create_readings_table(
        read_table(spark, data_dir, "living_population"), table_path
    )
    upsert_readings(table, read_table(spark, data_dir, "api_pages"))
    return (
        table.read()
        .groupBy("stdr_de_id", "adstrd_code_se")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_refreshed").alias("refreshed_rows"),
            F.sum("tot_lvpop_co").alias("population"),
        )
    )
