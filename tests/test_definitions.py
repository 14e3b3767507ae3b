"""Tests that job rows and column types match the results of their SQL definitions in DuckDB."""

import pytest
from pyspark.sql import DataFrameWriter

from railgap.definitions import has_definition
from railgap.jobs import discover_jobs
from tests.support import assert_matches_definition, executed_plan, write_tables
from tests.town import generate_town_tables

JOBS = discover_jobs()
JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_definition(name)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
FACT_TABLES = ("ridership", "living_population")

# Limits on scans of each fact table per job, and on shuffles per query plan.
DEFAULT_MAX_SCANS = 2
MAX_SCANS_BY_JOB = {"ridership_upsert": 12, "ridership_validation": 4}
MAX_SHUFFLES = 30


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.parametrize(
    "name", ["stop_access", "zone_station_gap", "age_groups_beyond_rail"]
)
def test_job_matches_definition_with_no_stations(spark, tmp_path, name):
    folder = write_tables(tmp_path, **generate_town_tables() | {"subway_stations": []})
    assert_matches_definition(JOBS[name](spark, folder), folder, name)
