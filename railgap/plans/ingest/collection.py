"""Plan and run the ingestion of one year of data from the paginated API."""

import calendar
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.periods import day_keys, month_keys
from railgap.operators.cleaning import union_batches
from railgap.sources import pages
from railgap.sources.fetch import PaginatedApiClient, collect_pages
from railgap.sources.tables import read_table
from railgap.workspace import materialize

YEAR = 2025
PAGE_SIZE = 1000

# Record count per pull, used to plan page requests. Ridership has no planned count.
PLANNED_RECORDS = {
    "bus_stops": 13_000,
    "subway_stations": 2_000,
    "zone_areas": 1_000,
    "living_population": 12_000,
}


def build_year_pulls(spark: SparkSession, year: int = YEAR) -> DataFrame:
    """Build one API pull per reference table, month of ridership and day of population data.

    ``pull_id`` is the period followed by a digit for the service, so it is stable across runs.
    """
    days = day_keys(spark, datetime.date(year, 1, 1), 365 + calendar.isleap(year))
    reference_services = F.explode(F.lit(list(pages.REGISTERS))).alias("service_name")
    pulls = union_batches(
        [
            spark.range(0, 1, numPartitions=1).select(reference_services),
            month_keys(spark, year).withColumn("service_name", F.lit("ridership")),
            days.withColumn("service_name", F.lit("living_population")),
        ]
    )
    period = F.coalesce(F.col("period_key").cast("long"), F.lit(year))
    service_index = F.array_position(F.lit(list(pages.SERVICES)), F.col("service_name"))
    return pulls.withColumns(
        {"pull_id": period * 10 + service_index, "page_size": F.lit(PAGE_SIZE)}
    )


def plan_requests(pulls: DataFrame) -> DataFrame:
    """Return one request per page that starts below its pull's planned record count.

    The first page of each pull is always included.
    """
    planned_counts = F.create_map(
        *(F.lit(part) for entry in PLANNED_RECORDS.items() for part in entry)
    )
    max_start_idx = F.greatest(
        F.try_element_at(planned_counts, "service_name") - 1, F.lit(1)
    )
    start_indices = F.sequence(F.lit(1).cast("long"), max_start_idx, "page_size")
    return (
        pulls.withColumn("start_idx", F.explode(start_indices))
        .withColumn("end_idx", F.col("start_idx") + F.col("page_size") - 1)
        .withColumn("request_path", pages.request_path())
    )


def fetch_year(
    spark: SparkSession,
    data_dir: str,
    endpoint: str,
    client: PaginatedApiClient,
    year: int = YEAR,
) -> DataFrame:
    """Fetch all five sources into the ``api_pages`` table in ``data_dir``, resuming any earlier run.

    Each pull is paginated until exhausted, even beyond the planned count or the API's reported total.
    """
    if not endpoint.startswith(("http://", "https://")):
        raise ValueError(
            f"the endpoint must be an http or https address, not {endpoint!r}"
        )
    pulls = build_year_pulls(spark, year).withColumn(
        "endpoint", F.lit(endpoint.rstrip("/"))
    )
    return collect_pages(pulls, client, f"{data_dir}/api_pages.parquet")


def page_manifest(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return each planned request for the year with its attempt count, to track ingestion progress.

    Ridership has no planned record count, so only the first page of each month is listed.
    """
    key_cols = ["service_name", "period_key", "start_idx", "end_idx"]
    planned_requests = plan_requests(build_year_pulls(spark, year)).select(
        "request_path", *key_cols
    )
    logged_requests = read_table(spark, data_dir, "api_pages").select(
        "page_id", *key_cols
    )
    return (
        union_batches([planned_requests, logged_requests])
        .groupBy(*key_cols)
        .agg(
            F.max("request_path").alias("request_path"),
            F.count("page_id").alias("attempts"),
        )
        .filter(F.col("request_path").isNotNull())
        .select("request_path", *key_cols, "attempts")
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the request log and return the pages to backfill.

    Missing pages within a pull's reported total are labelled ``never_asked``, ``failed`` or
    ``partial`` (too few records).
    """
    page_summaries = materialize(
        pages.summarize_pages(read_table(spark, data_dir, "api_pages"))
    )
    return pages.find_missing_pages(
        pages.get_logged_pulls(page_summaries), page_summaries
    ).drop("page_size")
