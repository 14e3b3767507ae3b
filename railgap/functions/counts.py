"""Expressions over the hourly columns of wide-format ridership tables."""

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.functions import quote_identifier
from railgap.schemas import HOUR_PREFIX

NullRule = Literal["discard", "zero"]


def get_hour_columns(df: DataFrame, prefix: str = HOUR_PREFIX) -> list[str]:
    """Return the hourly boarding and alighting column names, matched by prefix only."""
    column_names = [name for name in df.columns if name.startswith(prefix)]
    if not column_names:
        raise ValueError(f"no column starts with {prefix!r}; found {df.columns}")
    return column_names


def sum_across(column_names: Iterable[str], template: str = "{}") -> Column:
    """Sum a SQL expression row-wise across columns; ``{}`` in ``template`` is the column placeholder."""
    return F.expr(
        " + ".join(template.format(quote_identifier(name)) for name in column_names)
    )


def count_non_null(column_names: Iterable[str]) -> Column:
    """Count the non-null values per row across the given columns."""
    return sum_across(column_names, "int({} IS NOT NULL)")


def row_total(
    df: DataFrame, nulls: NullRule = "discard", prefix: str = HOUR_PREFIX
) -> Column:
    """Sum each row's boardings and alightings over all hours and truncate the total to an integer.

    With ``nulls="discard"`` any null value makes the total null; with ``"zero"`` nulls count as 0.
    """
    template = {"discard": "{}", "zero": "coalesce({}, 0)"}[nulls]
    return sum_across(get_hour_columns(df, prefix), template).try_cast("long")
