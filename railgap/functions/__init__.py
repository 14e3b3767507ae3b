"""Column expression helpers. All use built-in Spark functions and run in the JVM."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal_rows(rows: Iterable[Sequence], fields: Mapping[str, str]) -> Column:
    """Build a constant array of structs from a small table. ``fields`` maps field names to types.

    Rows are passed as one JSON string, since thousands of separate literals would take seconds to plan.
    """
    rows_json = json.dumps([dict(zip(fields, row)) for row in rows])
    fields_ddl = ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
    return F.from_json(F.lit(rows_json), f"array<struct<{fields_ddl}>>")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], fields: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(literal_rows(rows, fields))
    )
