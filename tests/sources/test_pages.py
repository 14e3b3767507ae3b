import pytest

from railgap import schemas
from railgap.plans.ingest.collection import plan_requests
from railgap.sources import pages
from railgap.sources.tables import read_table
from tests.support import assert_rows_equal, reference_rows, executed_plan
from tests.town import api_page_row

# Synthetic responses to a two-record request: (service, body, expected outcome, expected record count).
RESPONSE_CASES = [
    ("ridership", '{"note": 1, "ridership": {"row": [{}, {"A": null}]}}', "full", 2),
    ("ridership", ' {"ridership": {"row": [{}, null, 3]}}\n', "full", 3),
    ("ridership", '{"ridership": {"row": [{"A": 1, "A": 2}, {}]}}', "full", 2),
    ("ridership", '{"ridership": {"row": []}}', "short", 0),
    ("ridership", '{"Ridership": {"row": [{}]}}', "end", 0),
    ("ridership", "{}", "end", 0),
    ("ridership", '{"ridership": null}', "error", 0),
    ("ridership", '{"ridership": {"row": {"A": 1}}}', "error", 0),
    ("ridership", '{"ridership": "{\\"row\\": []}"}', "error", 0),
    ("bus_stops", '{"Stops": {"row": [{}]}, "Another": {"row": [{}, {}]}}', "short", 1),
    ("bus_stops", '{"RESULT": {}, "bus_stops": {"row": [{}]}}', "error", 0),
    ("bus_stops", '{"Stops": {"RESULT": {}}}', "end", 0),
    *(
        ("bus_stops", body, "error", 0)
        for body in (
            None,
            "",
            " ",
            "null",
            "[{}]",
            "{'a': 1}",
            '{"a": NaN}',
            "{}x",
            "{}]",
            "{},{}",
            '{"a"',
        )
    ),
]


def test_classifies_edge_case_responses(spark):
    rows = [
        api_page_row(n, n, service, 1, 2, body)
        for n, (service, body, *_) in enumerate(RESPONSE_CASES)
    ]
    classified_df = pages.classify_attempts(
        spark.createDataFrame(rows, schemas.TABLES["api_pages"])
    ).sort("page_id")
    assert classified_df.select("outcome", "record_count").collect() == [
        case[2:] for case in RESPONSE_CASES
    ]


@pytest.mark.parametrize(
    "limit, join", [(1000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_unused_page_ids_are_broadcast_only_within_threshold(
    spark, town, configure, monkeypatch, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(pages, "BROADCAST_PAGE_IDS", limit)
    records_df = pages.kept_records(read_table(spark, town, "api_pages")).select(
        "page_id", "record_no"
    )
    assert join in executed_plan(records_df)
    assert_rows_equal(
        records_df,
        [
            (row["page_id"], row["record_no"])
            for row in reference_rows(town, "kept_records")
        ],
    )


def test_planned_pages_start_strictly_below_the_limit(spark):
    pulls_df = spark.createDataFrame(
        [
            ("zone_areas", None, 999),
            ("zone_areas", None, 998),
            ("ridership", "202501", 5),
        ],
        "service_name string, period_key string, page_size int",
    )
    assert [row.request_path for row in plan_requests(pulls_df).collect()] == [
        "json/zone_areas/1/999/",
        "json/zone_areas/1/998/",
        "json/zone_areas/999/1996/",
        "json/ridership/1/5/202501",
    ]
