"""Tests for CSV round trips, declared schemas and the catalog."""

import codecs

import pytest
from pyspark.sql.types import StructType

from railgap.sources.catalog import create_external_table
from railgap.sources.csv import (
    scan_csv,
    sink_csv,
    sink_csv_bom,
    sink_report,
    materialize_stage,
)
from railgap.sources.exports import read_records
from railgap.sources.tables import SINGLE_LINE_SETTING, read_table
from tests.support import assert_rows_equal, list_csv_parts, read_csv_records
from tests.town import STOP_NAMES


@pytest.fixture(scope="module")
def names(spark):
    rows = [
        (name, f"0{index}", index / 7)
        for index, name in enumerate([*STOP_NAMES, "a\rb", '"'])
    ]
    return spark.createDataFrame(
        rows, "name string, code string, share double"
    ).repartition(3)


def test_staging_round_trip_preserves_names(names, tmp_path):
    assert_rows_equal(
        materialize_stage(names, str(tmp_path), names.schema), names.collect()
    )


def test_each_part_file_starts_with_bom(spark, names, tmp_path):
    sink_csv_bom(names, str(tmp_path))
    assert {part.read_bytes()[:8] for part in list_csv_parts(tmp_path)} == {
        codecs.BOM_UTF8 + b"name,"
    }
    assert {record["name"] for record in read_csv_records(tmp_path)} == {
        r.name or "" for r in names.collect()
    }
    assert_rows_equal(scan_csv(spark, str(tmp_path), names.schema), names.collect())


def test_sink_csv_overwrites_existing_output(names, tmp_path):
    sink_csv(names, str(tmp_path))
    sink_csv(names.limit(2), str(tmp_path))
    assert len(read_csv_records(tmp_path)) == 2


def test_sink_report_writes_single_sorted_file(names, tmp_path):
    sink_report(names, str(tmp_path), ["share"])
    assert len(list_csv_parts(tmp_path)) == 1
    assert [int(record["code"]) for record in read_csv_records(tmp_path)] == list(
        range(names.count())
    )


def test_external_csv_is_read_by_header_with_declared_types(spark, tmp_path):
    text = 'YCRD,STOPS_NO,NOTE,XCRD,STOPS_NM\r\n37.5,01001,x,n/a,"종로, 2가"\r\n'
    (tmp_path / "bus_stops.csv").write_bytes(text.encode("utf-8-sig"))
    stops_df = read_table(spark, str(tmp_path), "bus_stops")
    assert stops_df.collect() == [("01001", "종로, 2가", None, 37.5, None, None)]
    assert (
        scan_csv(spark, f"{tmp_path}/bus_stops.csv", infer=True).first().STOPS_NO
        == 1001
    )


def test_hourly_columns_are_detected_by_prefix(spark, tmp_path):
    (tmp_path / "ridership.csv").write_text(
        "STOPS_ID,USE_YM,RTE_NO,HR_4_GET_ON\n01,202501,7,3\n"
    )
    assert read_table(spark, str(tmp_path), "ridership").first().hr_4_get_on == 3.0


@pytest.mark.parametrize(
    "header, complaint",
    [
        ("STOPS_ID,USE_YM,RTE_NO,TOTAL", "no column starts with 'hr_'"),
        ("USE_YM,RTE_NO,HR_1", "stops_id"),
    ],
)
def test_read_table_raises_on_missing_required_columns(
    spark, tmp_path, header, complaint
):
    (tmp_path / "ridership.csv").write_text(f"{header}\n")
    with pytest.raises(ValueError, match=complaint):
        read_table(spark, str(tmp_path), "ridership")


def test_external_table_parses_float_notation_and_keeps_files_on_drop(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,demand\nfirst,34708.0\n")
    (tmp_path / "b.csv").write_text("name,demand\nsecond,1.2345678E7\nthird,\n")
    schema = StructType().add("name", "string").add("demand", "long")
    spark.sql("CREATE VIEW demands AS SELECT 1 AS stale")
    for _ in range(2):
        demands_df = create_external_table(
            spark, "demands", str(tmp_path), schema, spelled_as_reals=["demand"]
        )
    expected = [("first", 34708), ("second", 12345678), ("third", None)]
    assert demands_df.schema == schema
    assert_rows_equal(demands_df, expected)
    assert_rows_equal(spark.sql("SELECT * FROM demands"), expected)
    spark.sql("DROP TABLE demands")
    assert (
        not spark.catalog.tableExists("demands") and len(list(tmp_path.iterdir())) == 2
    )


def test_single_line_mode_splits_large_file_into_partitions(spark, configure, tmp_path):
    lines = [f'{index:05},202501,"7, express",3' for index in range(2000)]
    (tmp_path / "ridership.csv").write_text(
        "\r\n".join(["STOPS_ID,USE_YM,RTE_NO,HR_4_ON", *lines]), "utf-8-sig"
    )
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    unsplit_df = read_table(spark, str(tmp_path), "ridership")
    configure({SINGLE_LINE_SETTING: "true"})
    split_df = read_table(spark, str(tmp_path), "ridership")
    assert (unsplit_df.rdd.getNumPartitions(), split_df.rdd.getNumPartitions()) == (
        1,
        4,
    )
    assert_rows_equal(split_df, unsplit_df.collect())


def test_split_and_unsplit_export_reads_match(spark, configure, tmp_path):
    lines = [
        f'{index:05},"종로, ""{index}"""' if index % 50 else "" for index in range(3000)
    ]
    exports = {
        "bus_stops/large.csv": "\N{BOM}"
        + "\r\n".join(["STOPS_NO,STOPS_NM", *lines, "short"]),
        "bus_stops/late_header.csv": "\n" * 20_000 + "STOPS_NM,STOPS_NO\na\rb,1\n \n",
        "bus_stops/empty.csv": "",
        "bus_stops/only_mark.csv": "\N{BOM}",
        "zone_areas/large.csv": "ADSTRD_CD\n01\n01\n",
    }
    for name, text in exports.items():
        path = tmp_path / "csv_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    unsplit_rows = read_records(spark, str(tmp_path)).collect()
    assert len(unsplit_rows) == 2942 + 3 + 3

    configure({SINGLE_LINE_SETTING: "true", "spark.sql.files.maxPartitionBytes": "16k"})
    assert sorted(read_records(spark, str(tmp_path)).collect()) == sorted(unsplit_rows)
    assert read_records(spark, str(tmp_path), "zone_areas").count() == 3
