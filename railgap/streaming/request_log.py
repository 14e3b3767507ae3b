"""Streaming jobs that consume the request log during data collection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgap.sources.pages import unnest_json_rows
from railgap.sources.stored_table import (
    VersionedTable,
    upsert_if_greater,
    upsert_by_key,
)
from railgap.streaming.runner import process_available_batches, read_stream
from railgap.workspace import output_folder

ENTITY_FIELDS = {
    "bus_stops": "STOPS_NO",
    "subway_stations": "BLDN_ID",
    "zone_areas": "ADSTRD_CD",
    "ridership": "STOPS_ID",
    "living_population": "ADSTRD_CODE_SE",
}

# Consecutive pulls arrive together, so they share a partition of the record table.
PULLS_PER_BLOCK = 256
PULL_FOLDERS = 1024

OUTAGE_GAP_MINUTES = 10


def extract_numbered_records(attempts: DataFrame) -> DataFrame:
    """Return each record with its ``row_no`` within the pull, its entity ID and all its fields."""
    entity_id = F.coalesce(
        *(
            F.when(F.col("service_name") == service, F.col("record")[field])
            for service, field in ENTITY_FIELDS.items()
        )
    )
    return unnest_json_rows(attempts).select(
        "pull_id",
        (F.col("start_idx") + F.col("record_no") - 1).alias("row_no"),
        "page_id",
        "service_name",
        F.nullif(entity_id, F.lit("")).alias("entity_id"),
        "record",
        F.expr(f"pmod(pull_id div {PULLS_PER_BLOCK}, {PULL_FOLDERS})").alias(
            "pull_folder"
        ),
    )


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the request log and maintain a table of all records received so far.

    Each position in a pull keeps the record from the latest response that contained one, so a failed
    retry never removes data.
    """
    job_dir = f"{output_folder(spark, out_dir)}/received_records"
    records = extract_numbered_records(
        read_stream(spark, data_dir, "api_pages", files_per_batch)
    )
    table = VersionedTable(spark, job_dir, records.schema, "pull_folder")
    merge_rule = upsert_if_greater(["pull_id", "row_no"], ["page_id"])
    process_available_batches(
        records, lambda batch: table.merge(batch, merge_rule), job_dir
    )
    return table.read().drop("record", "pull_folder")


def count_failures_by_window(attempts: DataFrame) -> DataFrame:
    """Count failures per service in tumbling windows sized to the outage gap, so none spans two outages."""
    status = F.col("http_status")
    window_id = F.floor(F.unix_seconds("fetched_at") / (OUTAGE_GAP_MINUTES * 60))
    return (
        attempts.filter(~status.eqNullSafe(200))
        .groupBy("service_name", window_id.alias("slot"))
        .agg(
            F.min("fetched_at").alias("first_failure"),
            F.max("fetched_at").alias("last_failure"),
            F.count("*").alias("failures"),
            F.count_if(status.isNull()).alias("unanswered"),
        )
    )


def sessionize_outages(failure_counts: DataFrame) -> DataFrame:
    """Merge failure windows into outages. A service has at most 144 windows a day, however many requests fail."""
    window_spec = Window.partitionBy("service_name").orderBy("slot")
    gap_micros = F.unix_micros("first_failure") - F.lag(
        F.unix_micros("last_failure")
    ).over(window_spec)
    return (
        failure_counts.withColumn(
            "is_new", gap_micros > OUTAGE_GAP_MINUTES * 60 * 10**6
        )
        .withColumn("outage", F.count_if("is_new").over(window_spec))
        .groupBy("service_name", "outage")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failures").alias("failures"),
            F.sum("unanswered").alias("unanswered"),
        )
        .drop("outage")
    )


def stream_fetch_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the request log and report each service's outages.

    Failures up to ten minutes apart belong to one outage, so a late-arriving row may merge two outages.
    """
    job_dir = f"{output_folder(spark, out_dir)}/failure_slots"
    failure_counts = count_failures_by_window(
        read_stream(spark, data_dir, "api_pages", files_per_batch)
    )
    table = VersionedTable(spark, job_dir, failure_counts.schema)
    process_available_batches(
        failure_counts,
        lambda batch: table.merge(batch, upsert_by_key(["service_name", "slot"])),
        job_dir,
    )
    return sessionize_outages(table.read())
