"""Tests for API landing and CSV ingestion, checked against Python's json and csv modules."""

import codecs
import csv
import io
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from railgap import schemas
from railgap.plans.ingest import files, landing
from railgap.plans.ingest.log_audits import received_records
from railgap.sources.pages import SERVICES
from tests.support import (
    assert_rows_equal,
    list_csv_parts,
    read_csv_records,
    reference_rows,
    read_rows,
    write_tables,
)
from tests.town import api_page_row, generate_town_tables, zone


def is_number(text: str | None) -> bool:
    return bool(
        re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII)
    )


def people(text: str) -> Decimal:
    return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def cast_record(table_name: str, record: dict) -> dict:
    """Cast a record with uppercase field names and string values to the table's schema."""
    row = {}
    for field in schemas.TABLES[table_name]:
        text = record.get(field.name.upper()) or None
        convert = {schemas.DOUBLE: float, schemas.POPULATION_DECIMAL: people}.get(
            field.dataType
        )
        row[field.name] = (
            text if convert is None else convert(text) if is_number(text) else None
        )
    return row


def parse_exports(folder: str, dataset: str | None = None):
    """Yield the ID, header, valid records and malformed records of each non-empty file."""
    for file in read_rows(folder, "csv_files"):
        buffer = io.StringIO(file["file_text"].removeprefix("\N{BOM}"), newline="")
        header, *records = [record for record in csv.reader(buffer) if record] or [None]
        if header and dataset in (None, file["dataset_name"]):
            valid_records = [record for record in records if len(record) == len(header)]
            yield file["file_id"], header, valid_records, [
                record for record in records if record not in valid_records
            ]


def test_landing_preserves_unknown_fields_and_overwrites_on_rerun(spark, tmp_path):
    # Synthetic record whose field names collide with each other and with the landing metadata columns.
    record = '{"STOPS_NO": "01", "XCRD": 1.5, "xcrd": "2", "Page_Id": "x", "a.b`": "\\u00e9", "": "?"}'
    page = api_page_row(
        7, 1, "bus_stops", 1, 5, f'{{"Stops": {{"row": [{record}, {{}}]}}, "a": 1}}'
    )
    folder = write_tables(tmp_path / "data", api_pages=[page])
    for _ in range(2):
        result_df = landing.ingest_registers(spark, folder, str(tmp_path))
    assert_rows_equal(
        result_df.drop("service_name", "entity_nm", "y"),
        [(7, 1, "01", 1.5), (7, 2, None, None)],
    )
    stops_path = tmp_path / "landing/bus_stops.csv"
    assert all(
        part.read_bytes().startswith(codecs.BOM_UTF8)
        for part in list_csv_parts(stops_path)
    )
    first_row, _ = read_csv_records(stops_path)
    assert [first_row[name] for name in ("_xcrd", "_Page_Id", "a.b`", "_")] == [
        "2",
        "x",
        "é",
        "?",
    ]


def test_stop_files_match_stdlib_csv_reader(spark, folder, tmp_path):
    parsed_files = list(parse_exports(folder, "bus_stops"))
    expected = [
        (file_id, *cast_record("bus_stops", dict(zip(header, record))).values())
        for file_id, header, valid_records, _ in parsed_files
        for record in valid_records
    ]
    assert_rows_equal(files.read_stop_files(spark, folder, str(tmp_path)), expected)
    quarantined = [
        (int(row["file_id"]), *csv.reader([row["record_text"]]))
        for row in read_csv_records(tmp_path / "quarantine/bus_stops")
    ]
    assert sorted(quarantined) == sorted(
        (file_id, r) for file_id, *_, malformed in parsed_files for r in malformed
    )


def test_zone_files_match_stdlib_csv_reader(spark, folder, tmp_path):
    rows = [
        (file_id, *cast_record("zone_areas", dict(zip(header, record))).values())
        for file_id, header, valid_records, _ in parse_exports(folder, "zone_areas")
        for record in valid_records
    ]
    indexed_zones_dir = write_tables(
        tmp_path, zone_areas=[zone(str(n), *r[3:5]) for n, r in enumerate(rows)]
    )
    expected = [
        (*rows[int(centre["adstrd_cd"])], centre["dong_lon"], centre["dong_lat"])
        for centre in reference_rows(indexed_zones_dir, "zone_centres")
    ]
    assert_rows_equal(files.convert_zone_files(spark, folder), expected)


def test_inferred_schemas_match_python_reference(spark, folder):
    expected = []
    for file_id, header, valid_records, _ in parse_exports(folder):
        for position, name in enumerate(header):
            values = [record[position] for record in valid_records if record[position]]
            dtype = "double" if values and all(map(is_number, values)) else "string"
            if values and all(
                re.fullmatch(r"[+-]?[0-9]{1,18}", value) for value in values
            ):
                dtype = "bigint"
            loses_leading_zeros = dtype == "bigint" and any(
                len(value) > 1 and value[0] == "0" for value in values
            )
            expected.append(
                (file_id, position + 1, name, dtype, len(values), loses_leading_zeros)
            )
    assert_rows_equal(files.infer_file_schemas(spark, folder), expected)


@pytest.mark.parametrize("job", [files.read_stop_files, files.infer_file_schemas])
def test_directory_source_matches_table_source(spark, town, tmp_path, job):
    for file in generate_town_tables()["csv_files"]:
        path = tmp_path / "csv_files" / file["dataset_name"] / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
    assert_rows_equal(
        job(spark, str(tmp_path)).drop("file_id"),
        job(spark, town).drop("file_id").collect(),
    )


def test_received_records_match_stdlib_json_parser(spark, folder):
    def normalize_record(record: dict) -> dict:
        string_values = {
            name: None if value is None else str(value)
            for name, value in record.items()
        }
        return {
            name: float(text) if is_number(text) else text
            for name, text in string_values.items()
        }

    non_empty_page_ids = {
        page["page_id"]
        for page in reference_rows(folder, "page_outcomes")
        if page["record_count"]
    }
    expected = {
        (page["page_id"], record_no): normalize_record(record)
        for page in read_rows(folder, "api_pages")
        if page["page_id"] in non_empty_page_ids
        for record_no, record in enumerate(
            next(iter(json.loads(page["body_text"]).values()))["row"], 1
        )
    }
    rows = received_records(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {
        (row.page_id, row.record_no): normalize_record(json.loads(row.record))
        for row in rows
    } == expected
