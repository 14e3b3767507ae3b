"""Tests for exploring stored results in a data folder without fact tables."""

import pytest
from railgap.plans.access import jobs
from railgap.plans.explore.scenarios import scenario_listing
from railgap.sources.csv import sink_csv
from tests.support import write_rows
from tests.town import generate_town_tables

REPORT_VIEWS = [
    "scenario_export",
    "scenario_listing",
    "report_zone_options",
    "zone_rollup",
    "distance_demand_relation",
    "population_demand_relation",
]


@pytest.fixture(scope="module")
def stored(spark, town, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("stored")
    report_df = jobs.underserved_report(spark, town, str(output_dir)).drop("place")
    sink_csv(
        report_df.toDF(*(f"ranked.{name}" for name in report_df.columns)),
        f"{output_dir}/qualified",
    )
    jobs.ranked_candidates(spark, town, str(output_dir))
    write_rows(
        output_dir / "weight_scenarios.parquet",
        "weight_scenarios",
        generate_town_tables()["weight_scenarios"],
    )
    return str(output_dir)


def test_scenario_listing_rejects_wrong_number_of_weights(spark, stored):
    with pytest.raises(ValueError, match="three weights"):
        scenario_listing(spark, "unused", f"{stored}/report", weights=[1, 2])
