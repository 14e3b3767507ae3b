"""Joins, row replication and salting that keep partitions balanced under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgap.workspace import materialize

BLOCK_ROWS = 10_000
BROADCAST_HOT_KEYS = 100_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table with few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits the skewed partitions
    of ``df``. This skew join optimization requires both sides to come directly from a shuffle, which
    is not the case for a table just grouped by the join key. Null-safe equality forces that shuffle.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    if not nulls_match:
        lookup_df = lookup_df.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in key_aliases.values())
        )
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {key}" for name, key in key_aliases.items())
    )
    return df.join(lookup_df, join_condition, how).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it has at most ``max_rows`` rows."""
    materialized = materialize(df)
    return (
        F.broadcast(materialized) if materialized.count() <= max_rows else materialized
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a compute-heavy stage that Spark would give too few tasks."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive parsing, unless it has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def replicate_rows(
    df: DataFrame, num_copies: Column, index: str, block: int = BLOCK_ROWS
) -> DataFrame:
    """Replicate each row ``num_copies`` times, with a 0-based copy number in the ``index`` column.

    Copies are generated in blocks distributed across all tasks, so one large count causes no skew.
    """
    block_start = F.col("_first")
    count = F.col("_times")
    blocks = df.withColumn("_times", num_copies).filter(count > 0)
    blocks = blocks.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(block)))
    )
    return (
        repartition_for_compute(blocks, *blocks.columns)
        .withColumn(
            index,
            F.explode(F.sequence(block_start, F.least(block_start + block, count) - 1)),
        )
        .drop("_first", "_times")
    )


def sliced_key(key: str, slice_number: str) -> Column:
    """Pack an integer key and its salt bucket into a single long.

    Spark would remove a separate, constant salt from the join keys and reshuffle the partitioned rows.
    """
    return F.shiftleft(F.col(key).cast("long"), 32) + F.col(slice_number)


class Salting:
    """Splits a table's hot keys into numbered salt buckets (slices). All other keys use bucket 0.

    The constructor eagerly counts rows per key. Hot keys are broadcast if there are few of them, and
    shuffle-joined otherwise. If there are no hot keys, applying the salt adds no overhead.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], num_buckets: Column):
        """``num_buckets`` is an aggregate expression giving the number of salt buckets per key."""
        hot_keys = (
            df.groupBy(*keys)
            .agg(F.ceil(num_buckets).alias("_slices"))
            .filter("_slices > 1")
        )
        collected_keys = hot_keys.limit(BROADCAST_HOT_KEYS + 1).toArrow()
        if 0 < collected_keys.num_rows <= BROADCAST_HOT_KEYS:
            hot_keys = F.broadcast(df.sparkSession.createDataFrame(collected_keys))
        self._keys = keys
        self._hot = hot_keys if collected_keys.num_rows else None

    @classmethod
    def by_size(
        cls, df: DataFrame, keys: Sequence[str], rows_per_slice: int
    ) -> "Salting":
        return cls(df, keys, F.count("*") / rows_per_slice)

    def to_one_slice(
        self, df: DataFrame, hash_cols: Sequence[str], name: str = "_slice"
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing ``hash_cols``."""
        return self._with_slice(df, name, F.pmod(F.xxhash64(*hash_cols), "_slices"))

    def to_every_slice(self, df: DataFrame, name: str = "_slice") -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return self._with_slice(
            df, name, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )

    def _with_slice(self, df: DataFrame, name: str, salt_expr: Column) -> DataFrame:
        if self._hot is None:
            return df.withColumn(name, F.lit(0).cast("long"))
        with_bucket_counts = lookup_join(df, self._hot, self._keys, "left").fillna(
            {"_slices": 1}
        )
        return with_bucket_counts.withColumn(name, salt_expr).drop("_slices")
