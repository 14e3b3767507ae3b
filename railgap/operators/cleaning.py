"""Cleaning operators for tables ingested as text."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgap.functions.numbers import parse_number


def drop_header_rows(
    df: DataFrame, column: str, header: str | None = None
) -> DataFrame:
    """Drop header rows left in concatenated files, where ``column`` equals ``header`` (default: its name)."""
    return df.filter(~F.col(column).eqNullSafe(header or column))


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as doubles. Non-numeric values become null."""
    return df.withColumns({name: parse_number(name) for name in columns})


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of ``columns`` is null or NaN."""
    return df.dropna(subset=list(columns))


def normalize_columns(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Strip dotted prefixes from column names and lowercase them, then apply ``renames``."""
    names = [name.rpartition(".")[2].lower() for name in df.columns]
    return df.toDF(*((renames or {}).get(name, name) for name in names))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )
