"""Exact ranks, running totals and top-k queries that avoid a single-partition global sort.

Running totals use a two-level prefix scan over distinct values: within narrow range buckets, then
across the bucket totals. Buckets are log-scaled, so their number is bounded by the range of a
double, and duplicate values are aggregated into a single row.
"""

import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgap.functions import ColumnOrName
from railgap.operators.skew import lookup_join
from railgap.workspace import materialize

# A bucket spans about a thousandth of its values' magnitude.
BUCKETS_PER_E_FOLD = 1024


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in the ``place`` column.

    Spark applies the limit in each task before the shuffle, so hot groups cost no more than others.
    """
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(place) <= k)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_per_group(df, by, order_by, 1, "_first").drop("_first")


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, place: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based row number as the first column."""
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias(place), "*"
    )


def _bucket(order_col: str) -> Column:
    """Return a bucket ID that is non-decreasing in ``order_col``, with null lowest and NaN highest."""
    value = F.coalesce(F.col(order_col).cast("double"), F.lit(-sys.float_info.max))
    magnitude = F.floor(
        F.log1p(F.least(F.abs(value), F.lit(sys.float_info.max))) * BUCKETS_PER_E_FOLD
    )
    return F.when(value < 0, -magnitude).otherwise(magnitude)


def _two_level_scan(
    df: DataFrame,
    order_col: str,
    value_col: str,
    by: Sequence[str],
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Aggregate ``value_col`` over preceding buckets, preceding rows in the bucket and the full group."""
    preceding = (Window.unboundedPreceding, -1)
    across_buckets = Window.partitionBy(*by).orderBy("_bucket")
    within_bucket = (
        Window.partitionBy(*by, "_bucket").orderBy(order_col).rowsBetween(*preceding)
    )
    full_group = across_buckets.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucketed = df.withColumn("_bucket", _bucket(order_col))
    bucket_aggregates = (
        bucketed.groupBy(*by, "_bucket")
        .agg(agg_fn(value_col).alias("_part"))
        .select(
            *by,
            "_bucket",
            agg_fn("_part")
            .over(across_buckets.rowsBetween(*preceding))
            .alias("_across"),
            agg_fn("_part").over(full_group).alias("_whole"),
        )
    )
    bucketed = bucketed.withColumn("_inside", agg_fn(value_col).over(within_bucket))
    return lookup_join(bucketed, bucket_aggregates, [*by, "_bucket"], nulls_match=True)


def running_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum ``value_col`` over preceding rows in the group, or null for the first row.

    ``order_col`` must be numeric and unique within each group.
    """
    scanned = _two_level_scan(df, order_col, value_col, by, F.max)
    return scanned.select(
        *df.columns, F.greatest("_across", "_inside").alias(output_col)
    )


def compute_value_ranks(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return rank counts per group and distinct value of the numeric ``value_col``, with null lowest.

    ``ties`` counts the rows with that value, ``below`` those with a smaller one, and ``total`` all
    rows in the group.
    """
    counts = df.groupBy(*by, value_col).agg(F.count("*").alias("ties"))
    return _two_level_scan(counts, value_col, "ties", by, F.sum).selectExpr(
        *counts.columns,
        "coalesce(_across, 0) + coalesce(_inside, 0) AS below",
        "_whole AS total",
    )


def rank_columns(
    df: DataFrame, columns: Mapping[str, str], rank_expr: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Rank several numeric columns, comparing them as doubles.

    ``columns`` maps each input column to its output rank column, and ``rank_expr`` is an expression
    over the counts from :func:`compute_value_ranks`. ``df`` is read twice: once to materialize the
    ranks of all distinct values, and once to join them back.
    """
    values = {name: F.col(column).cast("double") for column, name in columns.items()}
    unpivoted = df.select(
        *by, F.posexplode(F.array(*values.values())).alias("_measure", "_value")
    )
    rank_counts = compute_value_ranks(unpivoted, "_value", [*by, "_measure"])
    ranks = materialize(
        rank_counts.select(*unpivoted.columns, rank_expr.alias("_rank"))
    )
    join_keys, ranked = [*by, "_value"], df
    for position, (name, value) in enumerate(values.items()):
        column_ranks = ranks.filter(F.col("_measure") == position).select(
            *join_keys, F.col("_rank").alias(name)
        )
        ranked = lookup_join(
            ranked.withColumn("_value", value),
            column_ranks,
            join_keys,
            "left",
            nulls_match=True,
        )
    return ranked.drop("_value")


def percentile_normalize(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each column's ``percent_rank``. Ties share the lowest rank, and single-row groups get 0."""
    return rank_columns(df, columns, F.expr("below / greatest(total - 1, 1)"), by)
