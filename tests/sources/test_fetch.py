import io
import itertools
import json
import urllib.error
import urllib.request

import pytest

from railgap.plans.ingest.collection import fetch_year
from railgap.plans.ingest.landing import ingest_monthly_ridership
from railgap.sources.fetch import (
    IncompleteCollectionError,
    PaginatedApiClient,
    collect_pages,
    http_get,
    scan_paged,
)

# Dummy value for tests, not a real credential.
API_KEY = "not/a-real key"


def make_service(
    total: int,
    failing: tuple[int, ...] = (),
    announced: dict | None = None,
    **client_options,
) -> PaginatedApiClient:
    """Return a stub client with ``total`` records per pull. Pages whose start index is in ``failing`` return 502."""

    def transport(url: str):
        *_, key, _, service_name, start, end, period = url.split("/")
        if key != "not%2Fa-real%20key" or int(start) in failing:
            return 502, f"<html>No answer from {url}</html>"
        rows = [
            {"NO": n, "PERIOD": period}
            for n in range(int(start), min(int(end), total) + 1)
        ]
        return 200, json.dumps(
            {service_name: {"list_total_count": total, "row": rows} | (announced or {})}
        )

    return PaginatedApiClient(
        API_KEY, transport=transport, **{"pauses": {}} | client_options
    )


@pytest.fixture
def pulls(spark):
    rows = [
        (1, "bus_stops", None),
        (2, "ridership", "202501"),
        (3, "living_population", "20250101"),
    ]
    pulls_df = spark.createDataFrame(
        rows, "pull_id long, service_name string, period_key string"
    )
    return pulls_df.selectExpr(
        "*", "5 AS page_size", "'http://service.invalid' AS endpoint"
    )


def record_numbers_by_pull(rows: list) -> list[list[int]]:
    return [
        sorted(int(row.record["NO"]) for row in rows if row.pull_id == pull_id)
        for pull_id in (1, 2, 3)
    ]


def test_api_key_is_required_and_hidden_from_repr():
    with pytest.raises(ValueError, match="access key"):
        PaginatedApiClient("")
    assert API_KEY not in repr(make_service(1))


def test_resume_retries_only_failed_pages_and_does_not_log_api_key(pulls, tmp_path):
    log_path = f"{tmp_path}/log"
    with pytest.raises(IncompleteCollectionError, match="3 pages"):
        collect_pages(
            pulls,
            make_service(12, failing=(6,), requests_per_commit=4),
            log_path,
            attempts=2,
        )
    log_rows = (
        collect_pages(pulls, make_service(12), log_path).orderBy("page_id").collect()
    )

    for pull_id in (1, 2, 3):
        attempts = [
            (row.start_idx, row.http_status)
            for row in log_rows
            if row.pull_id == pull_id
        ]
        assert sorted(attempts[:-1]) == [
            (1, 200),
            (6, 502),
            (6, 502),
            (11, 200),
        ] and attempts[-1] == (6, 200)
    assert len({row.page_id for row in log_rows}) == len(log_rows)
    assert not any("a-real" in str(row) for row in log_rows)
    assert collect_pages(pulls, make_service(12), log_path).count() == len(log_rows)


def test_failed_page_truncates_pull_except_for_population(pulls, tmp_path):
    with pytest.warns(IncompleteCollectionError, match="3 pages"):
        rows = scan_paged(
            pulls,
            make_service(12, failing=(6,)),
            f"{tmp_path}/log",
            attempts=1,
            strict=False,
        ).collect()
    assert record_numbers_by_pull(rows) == [
        [1, 2, 3, 4, 5],
        [1, 2, 3, 4, 5],
        [1, 2, 3, 4, 5, 11, 12],
    ]
    assert {row.record["PERIOD"] for row in rows} == {"", "202501", "20250101"}


@pytest.mark.parametrize("total", [None, 10])
def test_pagination_completes_when_reported_total_is_missing_or_too_low(
    pulls, tmp_path, total
):
    rows = scan_paged(
        pulls,
        make_service(23, announced={"list_total_count": total}),
        f"{tmp_path}/log",
    ).collect()
    assert record_numbers_by_pull(rows) == [list(range(1, 24))] * 3


def test_population_pull_continues_after_first_page_fails(pulls, tmp_path):
    with pytest.warns(IncompleteCollectionError, match="3 pages"):
        rows = scan_paged(
            pulls,
            make_service(23, failing=(1,)),
            f"{tmp_path}/log",
            attempts=1,
            strict=False,
        ).collect()
    assert record_numbers_by_pull(rows) == [[], [], list(range(6, 24))]


def test_redacting_short_api_key_does_not_corrupt_records(pulls, tmp_path):
    def transport(url: str):
        return 200, json.dumps({"ridership": {"self": url, "row": [{"NO": "912345"}]}})

    log_df = collect_pages(
        pulls.filter("pull_id = 2"),
        PaginatedApiClient("1234", pauses={}, transport=transport),
        f"{tmp_path}/log",
    )
    assert (
        '"912345"' in log_df.first().body_text
        and "/1234/" not in log_df.first().body_text
    )


def test_ingest_supports_service_aliases_and_custom_hourly_columns(
    spark, pulls, tmp_path
):
    def transport(url: str):
        record = {"STOPS_ID": "01", "HR_4_GET_ON": 3, "HR_4_GET_OFF": "4"}
        return 200, json.dumps(
            {"Taps": {"row": [record]}} if "/json/Taps/1/5/" in url else {}
        )

    client = PaginatedApiClient(
        API_KEY, pauses={}, aliases={"ridership": "Taps"}, transport=transport
    )
    collect_pages(pulls.filter("pull_id = 2"), client, f"{tmp_path}/api_pages.parquet")
    ingested_df = ingest_monthly_ridership(spark, str(tmp_path))
    assert ingested_df.select("stops_id", "counts_present", "row_total").collect() == [
        ("01", 2, 7)
    ]


def test_connection_throttles_requests(pulls, tmp_path):
    throttled_client = make_service(19, connections=1, pauses={"ridership": 0.2})
    log_df = collect_pages(
        pulls.filter("pull_id = 2"), throttled_client, f"{tmp_path}/log"
    )
    fetch_times = sorted(row.fetched_at for row in log_df.collect())
    assert len(fetch_times) == 4
    assert all(
        (b - a).total_seconds() >= 0.2 for a, b in itertools.pairwise(fetch_times)
    )


def test_fetch_year_creates_one_pull_per_register_month_and_day(spark, tmp_path):
    log_df = fetch_year(
        spark, str(tmp_path), "http://service.invalid/", make_service(3), year=2024
    )
    assert log_df.count() == log_df.select("pull_id").distinct().count() == 3 + 12 + 366


@pytest.mark.parametrize(
    "failure, answer",
    [
        (
            urllib.error.HTTPError("", 503, "Busy", {}, io.BytesIO(b"later")),
            (503, "later"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, failure, answer):
    def failing_urlopen(*_, **__):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get("http://service.invalid") == answer
