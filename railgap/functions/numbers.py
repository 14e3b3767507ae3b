"""Numeric parsing, validation and aggregation expressions."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from railgap.functions import ColumnOrName, as_column

# Digits with an optional sign, decimal point, exponent and surrounding spaces.
NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(*columns: ColumnOrName) -> Column:
    """Return true if no column is null, NaN or infinite. The result is never null."""
    checks = (
        column.isNotNull() & (F.abs(column) < math.inf)
        for column in map(as_column, columns)
    )
    return reduce(operator.and_, checks)


def nan_to_null(column: ColumnOrName) -> Column:
    return F.nanvl(column, F.lit(None))


def parse_number(text: ColumnOrName, kind: DataType | str = "double") -> Column:
    """Parse ``text`` as a number, returning null if invalid. A plain cast would accept 'NaN' and '1d'."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(kind))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return F.when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )


def sum_or_zero(column: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate: sum the rows matching ``where``, returning 0 if there are no non-null values."""
    values = as_column(column) if where is None else F.when(where, as_column(column))
    return F.coalesce(F.sum(values), F.lit(0))


def exact_mean(column: ColumnOrName) -> Column:
    """Aggregate: return a decimal column's mean as a double. ``avg`` would round it to eight places."""
    return safe_ratio(F.sum(column), F.count(column))


def has_variation(column: ColumnOrName) -> Column:
    """Aggregate: check whether the values differ, without the rounding error of a variance check."""
    return F.min(column) < F.max(column)


def shared_value(column: ColumnOrName) -> Column:
    """Aggregate: return the value common to all rows, or null if any value is null or differs."""
    return F.when(
        (F.count(column) == F.count("*")) & ~has_variation(column), F.min(column)
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: return Pearson's r, or null if either column is constant (``corr`` would raise)."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_variation(x) & has_variation(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )
