"""Ingest the request log into raw CSV landing tables and build the report from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.counts import count_non_null, get_hour_columns, row_total
from railgap.operators.cleaning import union_batches
from railgap.plans.access.jobs import underserved_report
from railgap.schemas import AGE_BAND_COLUMNS
from railgap.sources.landings import land_services, read_landing
from railgap.sources.pages import REGISTERS, SERVICES
from railgap.sources.tables import read_table
from railgap.workspace import output_folder

ENTITY_COLUMNS = ("entity_id", "entity_nm", "x", "y")
ENTITY_SOURCES = {
    "bus_stops": ("stops_no", "stops_nm", "xcrd", "ycrd"),
    "subway_stations": ("bldn_id", "bldn_nm", "lot", "lat"),
    "zone_areas": ("adstrd_cd", "adstrd_nm", "xcnts_value", "ydnts_value"),
}


def _land_from_request_log(
    spark: SparkSession, data_dir: str, out_dir: str | None, services: Sequence[str]
) -> str:
    landing_dir = f"{output_folder(spark, out_dir)}/landing"
    land_services(read_table(spark, data_dir, "api_pages"), services, landing_dir)
    return landing_dir


def ingest_registers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the stop, station and zone registers and return each record's code, name and coordinates.

    Each pull is read up to its first failed or out-of-range page.
    """
    landing_dir = _land_from_request_log(spark, data_dir, out_dir, REGISTERS)
    return union_batches(
        read_landing(spark, landing_dir, service)
        .select(F.lit(service), "page_id", "record_no", *columns)
        .toDF("service_name", "page_id", "record_no", *ENTITY_COLUMNS)
        for service, columns in ENTITY_SOURCES.items()
    )


def ingest_monthly_ridership(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all months of ridership and return each record with the sum of its hourly counts.

    Each pull is read up to and including its first page that is not full.
    """
    records = read_landing(
        spark,
        _land_from_request_log(spark, data_dir, out_dir, ["ridership"]),
        "ridership",
    )
    return records.select(
        "page_id",
        "record_no",
        "use_ym",
        "rte_no",
        "rte_nm",
        "stops_id",
        "reg_ymd",
        count_non_null(get_hour_columns(records)).alias("counts_present"),
        row_total(records).alias("row_total"),
    )


def ingest_daily_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all days of population data and return each reading with its count of unmasked age bands.

    Each pull is read up to its first partial page or its end. Failed pages are skipped.
    """
    landing_dir = _land_from_request_log(
        spark, data_dir, out_dir, ["living_population"]
    )
    records = read_landing(spark, landing_dir, "living_population")
    return records.withColumn("bands_present", count_non_null(AGE_BAND_COLUMNS)).drop(
        *AGE_BAND_COLUMNS
    )


def pages_to_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all five sources from the request log, then run the analysis and publish the report."""
    out_dir = output_folder(spark, out_dir)
    return underserved_report(
        spark, _land_from_request_log(spark, data_dir, out_dir, SERVICES), out_dir
    )
