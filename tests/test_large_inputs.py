"""End-to-end tests that job results are unchanged when size thresholds force the large-input code paths."""

import pytest

from railgap.jobs import discover_jobs
from railgap.operators import skew
from railgap.operators.graph import MAX_EDGES_PER_TASK_SETTING
from railgap.operators.nearest import INDEX_LIMIT_SETTING
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "name, index_limit",
    [
        ("underserved_report", 3),
        ("nearest_stations", 2),
        ("approx_station_distance", 2),
        ("planar_distance_error", 3),
        ("age_groups_beyond_rail", 3),
        ("underserved_clusters", 25),
        ("stop_complexes", 25),
        ("branch_line_tree", 25),
    ],
)
def test_result_is_independent_of_execution_strategy(
    spark, town, configure, monkeypatch, name, index_limit
):
    job = discover_jobs()[name]
    expected = job(spark, town).collect()
    monkeypatch.setattr(skew, "BROADCAST_HOT_KEYS", 0)
    configure(
        {
            INDEX_LIMIT_SETTING: index_limit,
            MAX_EDGES_PER_TASK_SETTING: 8,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert_rows_equal(job(spark, town), expected)
