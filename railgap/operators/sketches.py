"""Approximate percentiles from a fixed-size quantile sketch, for when exact ranking is too costly."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.functions import literal_rows

SEARCH_STEPS = 9
CUT_POINTS = 2**SEARCH_STEPS - 1
SKETCH_ACCURACY = 5000


def approx_percentile_normalize(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add each column's ``percent_rank`` to within 0.005, without shuffling the input rows.

    The first pass estimates 511 quantiles per column; the second binary-searches them for each value.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / CUT_POINTS}D' for i in range(CUT_POINTS))})"
    )
    values = [
        F.coalesce(F.col(name).cast("double"), F.lit(-math.inf)) for name in columns
    ]
    sketches = (
        F.percentile_approx(value, probabilities, SKETCH_ACCURACY) for value in values
    )
    row_count, *column_quantiles = df.agg(F.count("*"), *sketches).first()
    estimates = {}
    for name, value, quantiles in zip(columns.values(), values, column_quantiles):
        rows_below = F.round(
            _count_quantiles_below(value, quantiles or []) * (row_count / CUT_POINTS)
        )
        estimates[name] = F.least(rows_below / max(row_count - 1, 1), F.lit(1.0))
    return df.withColumns(estimates)


def _count_quantiles_below(value: Column, quantiles: list[float]) -> Column:
    """Count the sorted quantiles that are less than ``value``, using binary search."""
    cut_points = literal_rows(
        ([quantile] for quantile in quantiles), {"cut": "double"}
    )["cut"]

    def advance(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(cut_points, offset + step - 1) < value, offset + step
        ).otherwise(offset)

    return F.aggregate(
        F.lit([2**n for n in reversed(range(SEARCH_STEPS))]), F.lit(0), advance
    )
