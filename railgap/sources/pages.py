"""Parse the paginated API's request log into page outcomes and records, and apply stop conditions.

A *pull* is one paginated extraction of a service and period, a *page* is a range of its records, and
each log row is one *attempt* to fetch a page. Response bodies are parsed map-side; only their
summaries are aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.operators.skew import (
    broadcast_if_small,
    lookup_join,
    replicate_rows,
    repartition_if_needed,
)
from railgap.workspace import materialize

REGISTERS = ("bus_stops", "subway_stations", "zone_areas")
TIME_SERIES = ("ridership", "living_population")
SERVICES = (*REGISTERS, *TIME_SERIES)

# Outcomes that terminate a pull. Any later pages are ignored.
REGISTER_TERMINAL_OUTCOMES = ("end", "error")
TIME_SERIES_TERMINAL_OUTCOMES = {
    "ridership": ("short", "end", "error"),
    "living_population": ("short", "end"),
}

PAGE_KEY = ["pull_id", "start_idx"]
_REQUEST_COLUMNS = ["start_idx", "end_idx", "reason"]

# About 25 MB as a hash table.
BROADCAST_PAGE_IDS = 500_000

# Maximum number of pages to request past the last non-empty page when a pull's length is unknown.
LOOKAHEAD_PAGES = 12


def _parse_envelopes(attempts: DataFrame) -> DataFrame:
    """Parse each body into its top-level ``members`` (null unless it is a JSON object) and ``envelope``.

    Duplicate JSON keys resolve to the last value, which Spark supports only through a session config.
    """
    attempts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after a complete value, so append a sentinel to detect it.
    document = F.try_parse_json(F.concat(F.lit("["), "body_text", F.lit(',"end"]')))
    is_valid_json = F.try_variant_get("document", "$[1]", "string") == "end"
    first_key = F.get(F.json_object_keys("body_text"), 0)
    service = F.col("service_name")
    envelope_key = F.when(service.isin(*TIME_SERIES), service).otherwise(first_key)
    members = F.when(
        is_valid_json, F.try_variant_get("document", "$[0]", "map<string, variant>")
    )
    return (
        attempts.withColumn("document", document)
        .withColumn("members", members)
        .withColumn("envelope", F.try_element_at("members", envelope_key))
    )


def classify_attempts(attempts: DataFrame, *also: Column) -> DataFrame:
    """Replace each response body with its ``outcome``, ``record_count`` and reported total (``announced``).

    ``also`` selects extra columns from the ``envelope``, to avoid parsing the body again.
    """
    row_count = F.col("rows")
    is_missing_service_key = ~F.array_contains(
        F.map_keys("members"), F.col("service_name")
    )
    outcome = (
        F.when(row_count >= F.col("end_idx") - F.col("start_idx") + 1, "full")
        .when(row_count.isNotNull(), "short")
        .when(is_missing_service_key, "end")
        .otherwise("error")
    )
    # Records cannot be cast to boolean, so this counts them without decoding them.
    array_length = F.array_size(
        F.try_variant_get("envelope", "$.row", "array<boolean>")
    )
    reported_total = F.try_variant_get("envelope", "$.list_total_count", "long")
    return (
        _parse_envelopes(attempts)
        .withColumn("rows", array_length)
        .select(
            *PAGE_KEY,
            "page_id",
            "service_name",
            "period_key",
            "end_idx",
            outcome.alias("outcome"),
            F.coalesce(row_count, F.lit(0)).alias("record_count"),
            F.when(row_count.isNotNull(), reported_total).alias("announced"),
            *also,
        )
    )


def get_latest_attempts(classified_df: DataFrame) -> DataFrame:
    """Return the latest attempt for each page, even if it failed, with the number of ``attempts``."""
    detail_columns = [
        name
        for name in classified_df.columns
        if name not in (*PAGE_KEY, "page_id", "period_key")
    ]
    return (
        classified_df.groupBy(*PAGE_KEY)
        .agg(
            F.max(F.struct("page_id", *detail_columns)).alias("latest"),
            F.max("period_key").alias("period_key"),
            F.count("*").alias("attempts"),
        )
        .select(*PAGE_KEY, "latest.*", "period_key", "attempts")
    )


def summarize_pages(request_log: DataFrame) -> DataFrame:
    """Return one row per page with the outcome of its latest attempt, excluding the response body."""
    return get_latest_attempts(classify_attempts(repartition_if_needed(request_log)))


def _is_terminal_page() -> Column:
    is_terminal = F.col("outcome").isin(*REGISTER_TERMINAL_OUTCOMES)
    for service, terminal_outcomes in TIME_SERIES_TERMINAL_OUTCOMES.items():
        is_service = F.col("service_name") == service
        is_terminal = F.when(
            is_service, F.col("outcome").isin(*terminal_outcomes)
        ).otherwise(is_terminal)
    return is_terminal


def flag_kept_pages(pages: DataFrame) -> DataFrame:
    """Add ``is_kept``, which is true unless an earlier page terminated the pull."""
    cutoffs = (
        pages.filter(_is_terminal_page())
        .groupBy("pull_id")
        .agg(F.min("start_idx").alias("last_idx"))
    )
    is_kept = F.col("last_idx").isNull() | (F.col("start_idx") <= F.col("last_idx"))
    return lookup_join(pages, cutoffs, ["pull_id"], "left").select(
        *pages.columns, is_kept.alias("is_kept")
    )


def _explode_with_record_numbers(
    attempts: DataFrame, records: Column, name: str
) -> DataFrame:
    page_columns = ["service_name", "pull_id", "page_id", "start_idx"]
    exploded_df = attempts.select(
        *page_columns, F.posexplode(records).alias("position", name)
    )
    return exploded_df.select(
        *page_columns, (F.col("position") + 1).alias("record_no"), name
    )


def unnest_json_rows(attempts: DataFrame) -> DataFrame:
    """Return one row per record, with a 1-based ``record_no`` and its fields as a string map in ``record``."""
    records = F.try_variant_get("envelope", "$.row", "array<map<string, string>>")
    return _explode_with_record_numbers(_parse_envelopes(attempts), records, "record")


def _exclude_attempts(attempts: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on ``page_id``. ``excluded_df`` is usually small enough to broadcast, so no body is shuffled."""
    return attempts.join(
        broadcast_if_small(excluded_df.select("page_id"), BROADCAST_PAGE_IDS),
        "page_id",
        "left_anti",
    )


def get_latest_records(request_log: DataFrame) -> DataFrame:
    """Return the records from each page's latest attempt, ignoring stop conditions."""
    latest_ids = request_log.groupBy(*PAGE_KEY).agg(F.max("page_id").alias("page_id"))
    return unnest_json_rows(
        _exclude_attempts(
            repartition_if_needed(request_log),
            request_log.join(latest_ids, "page_id", "left_anti"),
        )
    )


def kept_records(request_log: DataFrame) -> DataFrame:
    """Return the records from each page's latest attempt, through the pull's first terminal page.

    Each body is parsed once. Records are returned both as a variant (``parsed``) and as a string map
    (``record``).
    """
    records = F.try_variant_get("envelope", "$.row", "array<variant>").alias("records")
    classified_df = materialize(
        classify_attempts(repartition_if_needed(request_log), records),
        partition_by="service_name",
    )
    kept_pages = flag_kept_pages(
        get_latest_attempts(classified_df.drop("records"))
    ).filter("is_kept")
    kept_attempts = _exclude_attempts(
        classified_df,
        classified_df.filter("record_count > 0").join(
            kept_pages, "page_id", "left_anti"
        ),
    )
    return _explode_with_record_numbers(
        kept_attempts, F.col("records"), "parsed"
    ).withColumn("record", F.col("parsed").try_cast("map<string, string>"))


def get_logged_pulls(pages: DataFrame) -> DataFrame:
    """Return one row per pull in the log, with the ``page_size`` of its first page."""
    page_size = F.col("end_idx") - F.col("start_idx") + 1
    return pages.groupBy("pull_id").agg(
        F.max("service_name").alias("service_name"),
        F.max("period_key").alias("period_key"),
        F.min_by(page_size, "start_idx").alias("page_size"),
    )


def find_missing_pages(pulls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the pages each pull still needs to reach its reported total, with a ``reason``.

    A pull with no reported total yet needs its first page.
    """
    totals = pages.groupBy("pull_id").agg(F.max("announced").alias("total"))
    pulls_with_totals = pulls.join(totals, "pull_id", "left").fillna({"total": 1})
    return _find_pending_pages(
        pulls_with_totals.withColumn("last_needed", F.col("total")), pages
    ).select(*pulls.columns, *_REQUEST_COLUMNS)


def find_pages_to_fetch(pulls: DataFrame, pages: DataFrame) -> DataFrame:
    """Like :func:`find_missing_pages`, but paginate to the end of the data, regardless of the reported total.

    An unfinished pull doubles its range, adding at most ``LOOKAHEAD_PAGES`` pages. A failed page blocks
    the pull unless its service skips failed pages, in which case the full lookahead is used.
    """
    outcome = F.col("outcome")
    last_record_idx = F.expr("start_idx + record_count - 1")
    is_last_page = (outcome == "short") & (
        (F.col("record_count") == 0) | (last_record_idx == F.col("announced"))
    )
    progress = pages.groupBy("pull_id").agg(
        F.max("announced").alias("total"),
        F.min(
            F.when(
                is_last_page | (_is_terminal_page() & (outcome != "error")),
                F.col("start_idx"),
            )
        ).alias("ended"),
        F.min(
            F.when(_is_terminal_page() & (outcome == "error"), F.col("start_idx"))
        ).alias("blocked"),
        F.max(F.when(outcome == "error", F.col("start_idx"))).alias("failed"),
        F.max(F.when(F.col("record_count") > 0, F.col("end_idx"))).alias("reached"),
    )
    max_lookahead = F.col("page_size") * LOOKAHEAD_PAGES
    exponential_lookahead = F.least(
        F.expr("greatest(reached - coalesce(total, 0), 1)"), max_lookahead
    )
    lookahead = F.when(
        F.col("failed") > F.greatest("reached", "total"), max_lookahead
    ).otherwise(exponential_lookahead)
    last_needed = F.greatest(
        "total", F.coalesce(F.least("ended", "blocked"), F.col("reached") + lookahead)
    )
    pulls_with_progress = pulls.join(progress, "pull_id", "left").fillna({"reached": 0})
    return _find_pending_pages(
        pulls_with_progress.withColumn("last_needed", last_needed), pages
    ).select(*pulls.columns, *_REQUEST_COLUMNS)


def _find_pending_pages(pulls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the unrequested, failed or partial pages up to each pull's ``last_needed`` record index."""
    page_size, start_idx, total, outcome = map(
        F.col, ("page_size", "start_idx", "total", "outcome")
    )
    page_count = F.when(
        page_size > 0, F.expr("(last_needed + page_size - 1) div page_size")
    ).otherwise(1)
    expected_pages = replicate_rows(pulls, page_count, "page_no").withColumn(
        "start_idx", F.col("page_no") * page_size + 1
    )
    reason = (
        F.when(outcome.isNull(), "never_asked")
        .when(
            (outcome == "error") | ((outcome == "end") & (start_idx <= total)), "failed"
        )
        .when(
            total.isNotNull()
            & (F.col("record_count") < F.least(page_size, total - start_idx + 1)),
            "partial",
        )
    )
    return (
        expected_pages.join(
            pages.select(*PAGE_KEY, "outcome", "record_count"), PAGE_KEY, "left"
        )
        .withColumns({"end_idx": start_idx + page_size - 1, "reason": reason})
        .filter(F.col("reason").isNotNull())
    )


def request_path() -> Column:
    """Build the part of a page's URL that follows the API host and access key."""
    template = "json/%s/%d/%d/%s"
    period = F.coalesce("period_key", F.lit(""))
    return F.format_string(template, "service_name", "start_idx", "end_idx", period)
