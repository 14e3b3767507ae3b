"""Fetch pages from the live API in Spark tasks and append them to the request log.

The log is the only state. Each pass derives the missing pages from it, requests them in parallel and
appends the responses, so rerunning an interrupted collection resumes it. The first pass discovers the
size of every pull, and the second fetches the bulk of the pages. Later passes retry failures and
continue paginating pulls whose reported size was missing or too small.
"""

import datetime
import http.client
import math
import time
import urllib.error
import urllib.parse
import urllib.request
import warnings
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from railgap import schemas
from railgap.sources.pages import (
    PAGE_KEY,
    SERVICES,
    classify_attempts,
    kept_records,
    get_latest_attempts,
    request_path,
    find_pages_to_fetch,
)
from railgap.workspace import ScratchScope, SharedPath, materialize

LOG_SCHEMA = schemas.TABLES["api_pages"]

# Per-connection delay after each request. Ridership pages are the largest.
REQUEST_DELAY_SECONDS = {**dict.fromkeys(SERVICES, 0.1), "ridership": 0.5}

ApiResponse = tuple[int | None, str | None]


class IncompleteCollectionError(RuntimeWarning):
    """Some pages exhausted their retries. All responses received are saved in the log."""


def http_get(url: str, timeout_seconds: float = 60) -> ApiResponse:
    """Return the status and body of a GET request. Errors are suppressed to avoid leaking the URL."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class PaginatedApiClient:
    """Rate-limited client for the paginated API.

    Attributes:
        api_key: the secret embedded in each URL. It is never stored in a column.
        connections: the maximum number of concurrent requests.
        pauses: per service, the seconds that a connection waits after each request.
        aliases: maps internal table names to the publisher's names. The log always uses internal names.
        requests_per_commit: the approximate batch size, and so how many responses an interruption can lose.
        transport: a callable that fetches a URL and returns its status and body.
    """

    api_key: str = field(repr=False)
    connections: int = 4
    pauses: Mapping[str, float] = field(default_factory=REQUEST_DELAY_SECONDS.copy)
    aliases: Mapping[str, str] = field(default_factory=dict)
    requests_per_commit: int = 10_000
    transport: Callable[[str], ApiResponse] = http_get

    def __post_init__(self):
        if not self.api_key:
            raise ValueError("the service needs an access key")

    def send(self, requests: DataFrame) -> DataFrame:
        """Send requests with assigned page IDs and return log rows. Each task decodes one request at a time."""
        arrow_schema = to_arrow_schema(LOG_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    [request] = batch.slice(row_index, 1).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        [request | self._ask(request)], arrow_schema
                    )
                    time.sleep(self.pauses.get(request["service_name"], 0))

        return (
            requests.withColumn("request_path", request_path())
            .repartition(self.connections, "page_id")
            .sortWithinPartitions(*PAGE_KEY)
            .mapInArrow(fetch_partition, LOG_SCHEMA)
        )

    def answer(self, url: str, request: dict) -> ApiResponse:
        return self.transport(url)

    def _ask(self, request: dict) -> dict:
        encoded_key = urllib.parse.quote(self.api_key, safe="")
        internal_name = request["service_name"]
        external_name = self.aliases.get(internal_name, internal_name)
        path = request["request_path"].replace(internal_name, external_name, 1)
        status, body = self.answer(
            f"{request['endpoint']}/{encoded_key}/{path}", request
        )
        if body:
            # Error pages often echo the API key. If the body has records, redact it only in URLs,
            # since other matches may be real data.
            redaction_template = "/{}/json/" if '"row"' in body else "{}"
            for key_variant in (encoded_key, self.api_key):
                body = body.replace(
                    redaction_template.format(key_variant),
                    redaction_template.format("[key]"),
                )
            body = body.replace(f'"{external_name}"', f'"{internal_name}"', 1)
        return {
            "fetched_at": datetime.datetime.now(datetime.UTC),
            "http_status": status,
            "body_text": body,
        }


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the request log, or return an empty DataFrame if it does not exist yet."""
    if SharedPath(spark, log_path).exists():
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return spark.createDataFrame([], LOG_SCHEMA).limit(0)


def collect_pages(
    pulls: DataFrame,
    client: PaginatedApiClient,
    log_path: str,
    attempts: int = 3,
    strict: bool = True,
) -> DataFrame:
    """Fetch the pages of ``pulls`` missing from the log at ``log_path``, and return the full log.

    A pull has ``pull_id``, ``endpoint``, ``service_name``, ``period_key`` and ``page_size``. Fetching
    continues until every required page has succeeded or has failed ``attempts`` times in this run.
    Exhausted retries raise :class:`IncompleteCollectionError`, or emit a warning if ``strict`` is false;
    :func:`find_pages_to_fetch` lists the missing pages.
    """
    spark = pulls.sparkSession
    with ScratchScope():
        classified_log = materialize(classify_attempts(read_log(spark, log_path)))
        first_id = next_id = _get_next_page_id(classified_log)
        while True:
            attempt_counts = (
                classified_log.where(F.col("page_id") >= first_id)
                .groupBy(*PAGE_KEY)
                .count()
            )
            missing_pages = find_pages_to_fetch(
                pulls, get_latest_attempts(classified_log)
            ).join(attempt_counts, PAGE_KEY, "left")
            has_attempts_left = F.coalesce("count", F.lit(0)) < attempts
            with ScratchScope():
                missing_pages = materialize(
                    missing_pages.withColumn(
                        "page_id", F.monotonically_increasing_id() + next_id
                    )
                )
                num_pending, num_failed = missing_pages.agg(
                    F.count_if(has_attempts_left), F.count_if(~has_attempts_left)
                ).first()
                if not num_pending:
                    break
                _send_in_batches(
                    missing_pages.where(has_attempts_left),
                    math.ceil(num_pending / client.requests_per_commit),
                    client,
                    log_path,
                )
            new_attempts = materialize(
                classify_attempts(
                    read_log(spark, log_path).where(F.col("page_id") >= next_id)
                )
            )
            classified_log, next_id = classified_log.unionByName(
                new_attempts
            ), _get_next_page_id(new_attempts)
    if num_failed:
        error = IncompleteCollectionError(
            f"{num_failed} pages are missing; run again to resume"
        )
        if strict:
            raise error
        warnings.warn(error, stacklevel=2)
    return read_log(spark, log_path)


def _get_next_page_id(classified_log: DataFrame) -> int:
    return (classified_log.agg(F.max("page_id")).first()[0] or 0) + 1


def _send_in_batches(
    requests: DataFrame, num_batches: int, client: PaginatedApiClient, log_path: str
) -> None:
    requests = requests.withColumn(
        "commit", F.pmod(F.xxhash64("page_id"), F.lit(num_batches))
    )
    if num_batches > 1:
        requests = materialize(requests.repartition("commit"), partition_by="commit")
    for batch_id in range(num_batches):
        client.send(requests.where(F.col("commit") == batch_id)).write.parquet(
            log_path, mode="append"
        )


def scan_paged(
    pulls: DataFrame,
    client: PaginatedApiClient,
    log_path: str,
    attempts: int = 3,
    strict: bool = True,
) -> DataFrame:
    """Fetch ``pulls`` and return their records, up to each service's pagination stop condition."""
    request_log = collect_pages(pulls, client, log_path, attempts, strict)
    return (
        kept_records(request_log)
        .drop("parsed")
        .join(pulls.select("pull_id"), "pull_id", "left_semi")
    )
