"""Tests for the data cleaning and skew handling operators."""

import math

import pytest
from pyspark.sql import functions as F

from railgap.operators import cleaning, skew
from railgap.operators.skew import lookup_join, replicate_rows
from tests.support import assert_rows_equal, executed_plan


def test_cleaning_drops_header_rows_and_non_numeric_values(spark):
    raw_df = spark.createDataFrame(
        [(v,) for v in ["1.5", "x", "abc", "NaN", "1d", None]], "x string"
    )
    without_headers_df = cleaning.drop_header_rows(raw_df, "x")
    assert without_headers_df.count() == 5
    numeric_df = cleaning.coerce_numeric(without_headers_df, ["x"])
    assert cleaning.drop_incomplete(numeric_df, ["x"]).collect() == [(1.5,)]


def test_drop_incomplete_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(math.nan, 1), (1.0, None)], "x double, y int")
    assert cleaning.drop_incomplete(df, ["x"]).collect() == [(1.0, None)]


def test_normalize_columns_strips_qualifiers_and_renames(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["db.table.XCRD", "table.b", "c"])
    assert cleaning.normalize_columns(df, {"xcrd": "lon"}).columns == ["lon", "b", "c"]


def test_union_batches_aligns_by_name_and_keeps_duplicates(spark):
    first_df = spark.createDataFrame([(1,)], "a int")
    second_df = spark.createDataFrame([(2, 3)], "b int, a int")
    assert_rows_equal(
        cleaning.union_batches([first_df, first_df, second_df]),
        [(1, None), (1, None), (3, 2)],
    )


def test_null_safe_join_is_opt_in(spark):
    df = spark.createDataFrame([(1,), (None,)], "k int")
    lookup_df = df.withColumn("v", F.lit("found"))
    assert_rows_equal(
        lookup_join(df, lookup_df, ["k"], "left"), [(1, "found"), (None, None)]
    )
    assert lookup_join(df, lookup_df, ["k"], nulls_match=True).count() == 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_to_own_aggregate_uses_aqe_skew_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    joined_df = lookup_join(df, df.groupBy("k").count(), ["k"], how)
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in executed_plan(joined_df)


@pytest.mark.parametrize("broadcast_limit", [10, 1])
def test_salting_splits_only_hot_keys_and_preserves_matches(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "BROADCAST_HOT_KEYS", broadcast_limit)
    df = spark.range(3000).selectExpr("if(id % 3 < 2, id % 3, id) AS k", "id")
    salting = skew.Salting.by_size(df, ["k"], rows_per_slice=100)
    salted_df = salting.to_one_slice(df, ["id"])
    replicated_df = salting.to_every_slice(df.select("k").distinct())
    assert salted_df.groupBy("k", "_slice").count().agg(F.max("count")).first()[0] < 150
    assert replicated_df.count() == 1000 + 2 * 10
    assert salted_df.join(replicated_df, ["k", "_slice"]).count() == 3000


def test_replicate_rows_distributes_large_counts_across_partitions(spark):
    rows = [("many", 1001), ("one", 1), ("none", 0), ("null", None)]
    counts_df = spark.createDataFrame(rows, "k string, n long")
    replicated_df = replicate_rows(counts_df, F.col("n"), "i", block=100)
    assert_rows_equal(
        replicated_df.select("k", "i"),
        [("one", 0), *(("many", i) for i in range(1001))],
    )
    assert (
        replicated_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 300
    )
