"""Helpers for building small tables and comparing results."""

import csv
import datetime
import io
import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from railgap import schemas
from railgap.definitions import build_definition_query

DUCKDB_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's declared schema. Missing columns are set to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[table_name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every declared table to ``folder`` and return its path. Omitted tables are written empty."""
    for name in schemas.TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its ``(column name, Spark type name)`` pairs and its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            if table_path.stem in query:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        schema_rows = connection.sql(f"DESCRIBE {query}").fetchall()
        dtypes = [
            (c[0], DUCKDB_TYPES.get(c[1].lower(), c[1].lower())) for c in schema_rows
        ]
        return dtypes, connection.sql(query).fetchall()


def reference_rows(folder: str, name: str) -> list[dict]:
    """Run a job's SQL definition in DuckDB, independently of Spark, and return the rows as dicts."""
    dtypes, rows = run_sql(folder, build_definition_query(name))
    return [dict(zip((column for column, _ in dtypes), row)) for row in rows]


def _normalize_value(value):
    return value.timestamp() if isinstance(value, datetime.datetime) else value


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(actual: DataFrame | list, expected: list) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted((tuple(map(_normalize_value, r)) for r in x), key=_sort_key)
        for x in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(map(_values_match, a, b)), f"{a} instead of {b}"


def assert_matches_definition(result_df: DataFrame, folder: str, name: str) -> None:
    expected_dtypes, expected_rows = run_sql(folder, build_definition_query(name))
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(result_df, expected_rows)


def km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the planar distance in kilometers between two ``(lon, lat)`` points."""
    east = 88 * (a[0] - b[0])
    north = 111 * (a[1] - b[1])
    return math.sqrt(north * north + east * east)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the physical plan of ``df``."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    column_names = set()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            column_names.update(column.name() for column in to_list(node.output()))
        nodes += (
            [node.initialPlan()]
            if node.nodeName() == "AdaptiveSparkPlan"
            else to_list(node.children())
        )
    return column_names


def list_csv_parts(folder: Path) -> list[Path]:
    return sorted(folder.glob("part-*.csv"))


def read_csv_records(folder: Path) -> list[dict]:
    """Read the records from all CSV part files in ``folder`` using Python's ``csv`` module."""
    contents = (
        part.read_bytes().decode("utf-8-sig") for part in list_csv_parts(folder)
    )
    return [
        record
        for text in contents
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]
