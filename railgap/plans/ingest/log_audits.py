"""Data quality audits of the API request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.numbers import sum_or_zero
from railgap.operators.skew import lookup_join
from railgap.sources.pages import (
    PAGE_KEY,
    get_latest_records,
    flag_kept_pages,
    summarize_pages,
)
from railgap.sources.tables import read_table
from railgap.workspace import materialize


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its latest response: ``full``, ``short``, ``end`` (out of range) or ``error``.

    Uses the response body rather than the HTTP status, because the API reports errors inside
    successful responses.
    """
    pages = summarize_pages(read_table(spark, data_dir, "api_pages"))
    return pages.select(
        *PAGE_KEY, "page_id", "service_name", "attempts", "outcome", "record_count"
    )


def audit_pulls(pages: DataFrame) -> DataFrame:
    """Aggregate materialized page summaries into one row of completeness metrics per pull."""
    totals = (
        flag_kept_pages(pages)
        .groupBy("pull_id")
        .agg(
            F.max("service_name").alias("service_name"),
            F.count("*").alias("page_count"),
            F.count_if(F.col("outcome") == "error").alias("error_pages"),
            F.max("announced").alias("announced"),
            F.sum("record_count").alias("received"),
            sum_or_zero("record_count", where=F.col("is_kept")).alias("kept"),
        )
    )
    return totals.withColumn(
        "is_complete", F.col("kept").eqNullSafe(F.col("announced"))
    )


def pull_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the API-reported, received and ingested record counts for each pull.

    A pull is complete only if the ingested count matches the API-reported count.
    """
    return audit_pulls(
        materialize(summarize_pages(read_table(spark, data_dir, "api_pages")))
    )


def count_fields(records: DataFrame) -> DataFrame:
    """Count, per service and field, the records that contain the field and those where it is non-empty."""
    exploded_fields = records.select(
        "service_name",
        "page_id",
        F.posexplode_outer("record").alias("position", "field_name", "value"),
    )
    # Each record has exactly one row with position 0 or null, so the same pass can count records.
    counts = materialize(
        exploded_fields.groupBy("service_name", "field_name").agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("records_opened"),
            F.count("*").alias("records_with"),
            F.count_if(F.col("value") != "").alias("records_filled"),
            F.min("page_id").alias("first_page_id"),
        )
    )
    totals = counts.groupBy("service_name").agg(
        F.sum("records_opened").alias("records_total")
    )
    field_counts = counts.filter(F.col("field_name").isNotNull())
    return lookup_join(field_counts, totals, ["service_name"]).select(
        "service_name",
        "field_name",
        "records_total",
        "records_with",
        "records_filled",
        "first_page_id",
    )


def record_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields returned by the API and how often each is populated.

    No schema is assumed, so schema drift such as a renamed or added field shows up here first.
    """
    return count_fields(get_latest_records(read_table(spark, data_dir, "api_pages")))


def received_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all received records as JSON objects of strings, including those past a pagination cutoff."""
    return get_latest_records(read_table(spark, data_dir, "api_pages")).withColumn(
        "record", F.to_json("record")
    )
