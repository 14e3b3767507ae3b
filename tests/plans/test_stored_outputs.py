"""Tests for the persisted outputs of the validation and update jobs, including reruns."""

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railgap.plans.quality import validation
from railgap.plans.rhythms.monthly import monthly_underserved_report
from railgap.plans.updates import facts, registers
from railgap.sources.landings import get_latest_snapshot
from railgap.sources.stored_table import VersionedTable
from railgap.sources.tables import read_table
from railgap.workspace import MAX_OPEN_FILES
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    reference_rows,
    write_tables,
)
from tests.town import api_page_row, response_body, population_row


def read_verdicts(spark, path) -> set[str]:
    return {
        row.verdict
        for row in spark.read.parquet(str(path)).select("verdict").distinct().collect()
    }


def test_ridership_validation_keeps_every_row_exactly_once(spark, town, city, tmp_path):
    for folder in (city, town):
        validation.ridership_validation(spark, folder, str(tmp_path))
    raw_df = read_table(spark, town, "ridership")
    output_path = tmp_path / "checked_ridership"
    assert_rows_equal(
        spark.read.parquet(str(output_path)).select(*raw_df.columns), raw_df.collect()
    )
    assert read_verdicts(spark, output_path / "standing=accepted/month_key=202501") == {
        "valid"
    }
    reject_reasons = {
        "missing_key",
        "bad_month",
        "unknown_stop",
        "missing_count",
        "negative_count",
        "repeat",
    }
    assert read_verdicts(spark, output_path / "standing=quarantined") == reject_reasons


def test_population_validation_accepts_masked_readings(spark, town, tmp_path):
    validation.population_validation(spark, town, str(tmp_path))
    output_path = tmp_path / "checked_population"
    assert read_verdicts(spark, output_path / "standing=accepted/day_key=20250101") == {
        "valid",
        "masked",
    }
    reject_reasons = {"bad_time", "unknown_zone", "bad_total", "band_mismatch"}
    assert read_verdicts(spark, output_path / "standing=quarantined") == reject_reasons


@pytest.mark.parametrize(
    ("days", "gathered"),
    [(MAX_OPEN_FILES // 2 - 1, False), (MAX_OPEN_FILES // 2, True)],
)
def test_readings_are_shuffled_only_when_task_writes_many_day_partitions(
    spark, tmp_path, shuffled_for_writing, days, gathered
):
    day_keys = [
        f"{datetime.date(2025, 1, 1) + datetime.timedelta(day):%Y%m%d}"
        for day in range(days)
    ]
    # Synthetic malformed dates, which all go to one additional partition.
    day_keys += [None, "", "20250230", "2025-01-01"]
    folder = write_tables(
        tmp_path,
        living_population=[population_row("1", 5, key) for key in day_keys * 2],
    )
    result_df = validation.population_validation(spark, folder, f"{tmp_path}/out")
    assert ("tot_lvpop_co" in shuffled_for_writing) == gathered
    assert_matches_definition(result_df, folder, "population_validation")
    assert len(list(tmp_path.glob("out/checked_population/*/*/*.parquet"))) == days + 1


@pytest.mark.parametrize("broadcast_codes", [validation.BROADCAST_CODES, 0])
def test_population_validation_keeps_every_row_and_overwrites_outputs(
    spark,
    town,
    city,
    nowhere,
    tmp_path,
    configure,
    monkeypatch,
    shuffled_for_writing,
    broadcast_codes,
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(validation, "BROADCAST_CODES", broadcast_codes)
    output_path = tmp_path / "checked_population"
    for folder in (city, town):
        result_df = validation.population_validation(spark, folder, str(tmp_path))
        assert_matches_definition(result_df, folder, "population_validation")
    assert ("standing" in shuffled_for_writing) == (broadcast_codes == 0)
    raw_df = read_table(spark, town, "living_population")
    assert_rows_equal(
        spark.read.parquet(str(output_path)).select(*raw_df.columns), raw_df.collect()
    )
    assert (
        validation.population_validation(spark, nowhere, str(tmp_path)).collect() == []
    )
    assert not list(output_path.rglob("*.parquet"))


def test_upsert_completes_load_when_latest_rows_arrive_first(spark, town, tmp_path):
    keyed_df = facts.prepare_keyed_ridership(read_table(spark, town, "ridership"))
    table = VersionedTable(
        spark, f"{tmp_path}/current_ridership", keyed_df.schema, "month_key"
    )
    table.merge(
        keyed_df.filter("reg_ymd > '20250500'"), facts.build_latest_publication_rule()
    )
    result_df = facts.ridership_upsert(spark, town, str(tmp_path), deliveries=2)
    assert_matches_definition(result_df, town, "ridership_upsert")
    assert table.read().exceptAll(keyed_df).isEmpty()


def test_split_by_publication_preserves_row_count(spark, folder):
    ridership_df = read_table(spark, folder, "ridership")
    batch_sizes = [
        batch_df.count() for batch_df in facts.split_by_publication(ridership_df, 3)
    ]
    assert len(batch_sizes) > 1 and sum(batch_sizes) == ridership_df.count()


def test_day_refresh_is_idempotent_and_preserves_other_partitions(
    spark, city, tmp_path
):
    def list_files_by_day() -> dict[str, set]:
        files_by_day = defaultdict(set)
        for file in table.read().inputFiles():
            files_by_day[file.split("/")[-2].removeprefix("part=")].add(file)
        return files_by_day

    table = facts.get_or_create_readings_table(
        read_table(spark, city, "living_population"), f"{tmp_path}/current_population"
    )
    before = {
        day: files for day, files in list_files_by_day().items() if day.startswith("2")
    }
    unchanged_days = before.keys() - {
        row["stdr_de_id"] for row in reference_rows(city, "ingest_daily_population")
    }
    for _ in range(2):
        assert_matches_definition(
            facts.population_day_refresh(spark, city, str(tmp_path)),
            city,
            "population_day_refresh",
        )
        assert unchanged_days and unchanged_days == {
            day
            for day, files in list_files_by_day().items()
            if files == before.get(day)
        }


def test_register_merge_retains_stops_from_earlier_snapshots(spark, tmp_path):
    def merge_stop(stop_code: str) -> dict[str, str]:
        page = api_page_row(
            1,
            1,
            "bus_stops",
            1,
            5,
            response_body("bus_stops", [{"stops_no": stop_code}], 1),
        )
        folder = write_tables(
            tmp_path / stop_code, bus_stops=[{"stops_no": "01"}], api_pages=[page]
        )
        merged_df = registers.stop_register_merge(spark, folder, str(tmp_path / "out"))
        return dict(merged_df.select("stops_no", "merge_action").collect())

    assert merge_stop("02") == {"01": "not_pulled", "02": "inserted"}
    assert merge_stop("03") == {
        "01": "not_pulled",
        "02": "not_pulled",
        "03": "inserted",
    }


def test_upsert_stops_is_idempotent(spark, town, tmp_path):
    table = registers.get_or_create_register(
        read_table(spark, town, "bus_stops"), str(tmp_path)
    )
    snapshot_df = get_latest_snapshot(
        read_table(spark, town, "api_pages"), "bus_stops", ["stops_no"]
    )
    first_df, second_df = (registers.upsert_stops(table, snapshot_df) for _ in range(2))
    actions = [
        set(df.agg(F.collect_set("merge_action")).first()[0])
        for df in (first_df, second_df)
    ]
    assert actions == [
        {"inserted", "updated", "unchanged", "not_pulled"},
        {"unchanged", "not_pulled"},
    ]
    assert_rows_equal(table.read(), first_df.drop("merge_action").collect())


def test_rerun_removes_stale_monthly_reports(spark, town, city, tmp_path):
    for folder in (town, city):
        reports_df = monthly_underserved_report(spark, folder, str(tmp_path))
        assert (tmp_path / "monthly_reports/use_ym=202411").exists() == (folder == town)
    assert_matches_definition(reports_df, city, "monthly_underserved_report")
