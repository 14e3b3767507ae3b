"""Tests for the core analysis and its output files, using hand-computed expected values."""

import codecs

import pytest
from pyspark.sql import functions as F

from railgap.plans.access import jobs
from railgap.plans.access.distances import round_distance
from railgap.plans.access.scoring import filter_underserved, compute_weighted_score
from railgap.plans.explore.scenarios import filter_zones, read_ranking, scenario_export
from railgap.plans.explore.views import roll_up
from tests.support import assert_rows_equal, write_tables
from tests.town import (
    population_row,
    ridership_row,
    station_row,
    stop,
    generate_town_tables,
    zone,
)


def test_stop_is_assigned_to_nearest_zone_with_population(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        bus_stops=[stop("01", 126.921018114, 37.4500584604)],
        ridership=[
            ridership_row("01", hr_8_on=1.0, hr_9_off=2.0),
            ridership_row("01", hr_8_on=5.0, hr_9_off=None),
        ],
        zone_areas=[zone("near", 192906.0, 439058.0), zone("far", 197503.0, 446189.0)],
        living_population=[
            population_row("far", "25226.171"),
            population_row("far", "0.8"),
        ],
        subway_stations=[station_row("1", 126.921018114, 37.4700584604)],
    )
    row = jobs.stop_access(spark, folder).first()
    assert (row.adstrd_cd, row.total_living_pop) == ("far", 25226)
    assert (row.distance_km, row.daily_total_on) == (2.22, 3)
    count_subqueries = (
        "(SELECT count(*) FROM zone_points), (SELECT count(*) FROM stations)"
    )
    assert spark.sql(
        f"SELECT total_passengers, {count_subqueries} FROM stop_demand"
    ).collect() == [(3, 1, 1)]


def test_distance_is_rounded_before_threshold_filter(spark):
    stops_df = spark.createDataFrame([(0.9949,), (0.995,), (1.0,)], "km double")
    underserved_df = filter_underserved(
        stops_df.withColumn("distance_km", round_distance("km"))
    )
    assert_rows_equal(underserved_df.select("km"), [(0.995,), (1.0,)])


def test_mathematically_equal_scores_preserve_floating_point_differences(spark):
    expected_scores = {
        (1109, 1312, 1268): 0.9335595776772248,
        (943, 1184, 655): 0.7187028657616894,
        (1109, 1101, 853): 0.7760180995475113,
        (943, 960, 1207): 0.7760180995475112,
    }
    percentiles = [[rank / 1326 for rank in ranks] for ranks in expected_scores]
    scores_df = spark.createDataFrame(
        percentiles, ["p_norm", "b_norm", "d_norm"]
    ).select(compute_weighted_score())
    assert [row[0] for row in scores_df.collect()] == list(expected_scores.values())


def test_report_supports_node_id_join_key_and_nulls_as_zero(spark, tmp_path):
    ridership = [ridership_row("90001", hr_8_on=7.0, hr_9_on=None)]
    folder = write_tables(tmp_path, **generate_town_tables() | {"ridership": ridership})
    assert jobs.stop_demand(spark, folder).isEmpty()
    report_df = jobs.underserved_report(
        spark, folder, min_km=0, nulls="zero", stop_code="node_id"
    )
    assert report_df.select("stops_no", "daily_total_on").collect() == [("90001", 7)]


def test_report_threshold_weights_and_size_are_configurable(spark, town):
    rows = jobs.underserved_report(
        spark, town, min_km=5, weights=(0, 0, 1), size=7
    ).collect()
    assert len(rows) == 7 and all(
        r.distance_km >= 5 and r.robust_score == r.d_norm for r in rows
    )


def test_read_ranking_allows_missing_code_columns(spark, tmp_path):
    column_names = "stops_nm adstrd_nm xcrd ycrd total_living_pop distance_km daily_total_on p_norm b_norm d_norm"
    header = ",".join(f"t.{name}" for name in column_names.split())
    lines = [
        f"{header},robust_score",
        "A,,127,37,,2.5,512.0,0,1,0,0.4",
        "B,Z,NaN,37,9,2.5,1,0,0,0,0",
    ]
    (tmp_path / "ranking.csv").write_text("\n".join(lines))
    ranking_df = read_ranking(spark, str(tmp_path)).select(
        "stops_nm", "lon", "daily_total_on"
    )
    assert ranking_df.collect() == [("A", 127.0, 512)]


def test_empty_zone_filter_keeps_all_rows(spark):
    stops_df = spark.createDataFrame(
        [("Hill",), ("hill",), (None,)], "adstrd_nm string"
    )
    assert [
        filter_zones(stops_df, names).count() for names in ([], ["Hill"], ["Dale"])
    ] == [3, 1, 0]


def test_roll_up_aggregates_same_name_stops_with_demand_weighted_score(spark):
    stops_df = spark.createDataFrame(
        [(100, 0.2, 1.5), (300, 0.6, 2.5)],
        "daily_total_on long, dynamic_score double, distance_km double",
    ).withColumns(
        dict.fromkeys(
            ["scenario_id", "adstrd_nm", "stops_nm", "total_living_pop"], F.lit(1)
        )
    )
    leaves_df = roll_up(stops_df).filter("depth = 2")
    metrics_df = leaves_df.select(
        "demand", "mean_score", "distance_km", "total_living_pop"
    )
    assert_rows_equal(metrics_df, [(400, 0.5, None, 1)])
