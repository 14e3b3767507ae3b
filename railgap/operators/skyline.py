"""Three-dimensional skyline (Pareto frontier), computed without pairwise comparisons.

For a fixed ``x``, a row is dominated if the running maximum of ``z`` over preceding rows, in
descending order of ``y``, is at least its own ``z``. To compare across ``x``, note that one integer
exceeds another if and only if it has a 1 at the highest bit where they differ. Each bit therefore
partitions the rows by their higher bits into groups with an upper and a lower half, and a second
running maximum per group finds the lower-half rows dominated by the upper half.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgap.operators.ranking import running_max
from railgap.operators.skew import lookup_join
from railgap.workspace import materialize


def compute_skyline(df: DataFrame, x: str, y: str, z: str) -> DataFrame:
    """Return the non-dominated rows of ``df``.

    A row is dominated if another is at least as large in all three columns and larger in one. The
    columns must hold non-negative integers, such as ranks; pass the one with the lowest cardinality
    as ``x``. ``df`` is read twice.
    """
    maxima = df.groupBy(x, y).agg(F.max(z).alias(z)).withColumn("_falling", -F.col(y))
    candidates = running_max(maxima, "_falling", z, "_before", by=[x])
    candidates = materialize(
        candidates.filter(F.coalesce("_before", F.lit(-1)) < F.col(z)).drop("_before")
    )

    num_bits = max((candidates.agg(F.max(x)).first()[0] or 0).bit_length(), 1)
    bit_groups = candidates.withColumn(
        "_bit", F.explode(F.sequence(F.lit(0), F.lit(num_bits - 1)))
    ).withColumns(
        {
            "_group": F.expr(f"shiftright({x}, _bit + 1)"),
            "_upper": F.bit_get(x, "_bit") == 1,
        }
    )
    group_keys = ["_bit", "_group", "_falling"]
    upper_max = bit_groups.groupBy(*group_keys).agg(
        F.max(F.when(F.col("_upper"), F.col(z))).alias("_here")
    )
    upper_running_max = running_max(
        upper_max, "_falling", "_here", "_before", by=["_bit", "_group"]
    )
    lower_rows = lookup_join(
        bit_groups.filter(~F.col("_upper")), upper_running_max, group_keys
    )
    dominated = lower_rows.filter(F.greatest("_here", "_before") >= F.col(z)).select(
        x, y
    )

    non_dominated = candidates.join(dominated, [x, y], "left_anti").select(x, y, z)
    return lookup_join(df, non_dominated, [x, y, z])
