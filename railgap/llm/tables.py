"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from railgap.operators.graph import connected_components
from railgap.operators.skew import (
    broadcast_if_small,
    repartition_for_compute,
    lookup_join,
)
from railgap.workspace import materialize


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def content_key(*extra_cols: Column) -> Column:
    """Return a content hash that distinguishes rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string"), *extra_cols).alias("content")


def get_task_count(df: DataFrame) -> int:
    """Return the target number of shuffle tasks for the DataFrame's session."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, spreading the groups across all tasks regardless of data size."""
    # toDF assigns new attribute IDs, so both sides of a cogroup can come from the same DataFrame.
    return repartition_for_compute(df.toDF(*df.columns), *keys).groupBy(*keys)


def replicate_selected_rows(
    docs: DataFrame, selection: DataFrame, content_hash: Column
) -> DataFrame:
    """Return the ``docs`` rows that match ``selection`` on ``doc_id`` and ``content``, ``copies`` times each.

    Rows with the same key are interchangeable: their ``copies`` are summed and an arbitrary one is used.
    """
    # Plain non-null join keys let the deduplication and the join share one shuffle of the texts.
    join_keys = ["has_id", "id", "content"]
    id_cols = [
        doc_id().isNotNull().alias("has_id"),
        F.coalesce(doc_id(), F.lit(0)).alias("id"),
    ]
    keyed_docs = docs.select(*id_cols, content_hash, F.struct("*").alias("row"))
    copy_counts = selection.groupBy(*id_cols, "content").agg(
        F.sum("copies").cast("int").alias("copies")
    )
    matched_docs = keyed_docs.dropDuplicates(join_keys).join(copy_counts, join_keys)
    return matched_docs.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def sample_excerpts(
    df: DataFrame, sample_size: int, max_chars: int, seed: int, by: Sequence[str] = ()
) -> pa.Table:
    """Collect up to ``max_chars`` characters from each of at most ``sample_size`` distinct ``text`` values.

    Sampling is hash-based and stratified as evenly as possible over the ``by`` columns. Each row's rank
    is estimated from its hash and its group's size, so most unneeded rows are dropped before the shuffle.
    """
    sample_hash = F.xxhash64("text", F.lit(seed))
    start = F.pmod(
        sample_hash, F.greatest(F.length("text") - max_chars, F.lit(0)) + 1
    ).cast("int")
    excerpts = df.select(
        *by,
        sample_hash.alias("lot"),
        F.substring("text", start + 1, max_chars).alias("text")
    )
    if by:
        with_counts = excerpts.join(
            broadcast_if_small(df.groupBy(*by).count(), sample_size), list(by)
        )
    else:
        with_counts = excerpts.withColumn("count", F.lit(df.count()))
    ranked = with_counts.withColumn(
        "place", (F.col("lot") / 2.0**64 + 0.5) * F.col("count")
    )
    sampled = (
        ranked.filter(F.col("place") <= sample_size)
        .select(*by, "place", "text")
        .distinct()
    )
    return sampled.orderBy("place", *by).limit(sample_size).toArrow()


def exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def with_rank(df: DataFrame, order_cols: Sequence[str], rank_col: str) -> DataFrame:
    """Add a zero-based global rank to a materialized DataFrame. ``order_cols`` must have no ties.

    Rows are numbered within range partitions. Only one count per partition is broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(get_task_count(df), *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    counts = partitioned.groupBy("_range").count()
    offsets = counts.withColumn(
        "_first", exclusive_running_sum("count", Window.orderBy("_range"))
    )
    ranked = partitioned.withColumn(
        rank_col, F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols))
    )
    return ranked.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_first") + F.col(rank_col) - 1).alias(rank_col)
    )


def with_components(nodes: DataFrame, edges: DataFrame, label_col: str) -> DataFrame:
    """Add ``component_id``: the minimum ``label_col`` in each node's connected component, or its own if isolated."""
    members = materialize(
        connected_components(edges).join(nodes.select("node", label_col), "node")
    )
    min_labels = members.groupBy("component").agg(
        F.min(label_col).alias("component_id")
    )
    component_ids = lookup_join(members, min_labels, ["component"]).select(
        "node", "component_id"
    )
    return nodes.join(component_ids, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", label_col)
    )
