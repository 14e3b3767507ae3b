import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from railgap.operators.ranking import (
    percentile_normalize,
    running_max,
    top_k,
    top_per_group,
)
from railgap.operators.sketches import approx_percentile_normalize
from railgap.operators.skyline import compute_skyline
from tests.support import assert_rows_equal


def test_percentiles_match_percent_rank_exactly(spark):
    rng = random.Random(1)
    edge_cases = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 5e-324, -1e308, 1e308]
    rows = [
        (
            n,
            n % 3,
            rng.choice([*edge_cases, rng.gauss(0, 1e3), 1 + rng.random() / 1e9]),
            n * n % 1009,
        )
        for n in range(3000)
    ]
    df = spark.createDataFrame(
        [*rows, (0, 9, None, 4)], "id int, g int, real double, whole long"
    )
    exact_ranks = (
        F.percent_rank().over(Window.partitionBy("g").orderBy(c))
        for c in ("real", "whole")
    )
    ranked_df = percentile_normalize(df, {"real": "a", "whole": "b"}, by=["g"])
    expected = df.select("id", "g", *exact_ranks).collect()
    assert sorted(ranked_df.select("id", "g", "a", "b").collect()) == sorted(expected)


def test_ties_share_lowest_percentile_and_nulls_rank_first(spark):
    df = spark.createDataFrame(enumerate([None, 1, 1, 3]), "id int, v int")
    ranked_df = percentile_normalize(df, {"v": "p"}).orderBy("id")
    assert [row.p for row in ranked_df.collect()] == [0, 1 / 3, 1 / 3, 1]


def test_percentile_normalize_preserves_duplicate_rows(spark):
    df = spark.createDataFrame([(None, 2), (None, 2), (None, 1)], "id int, v int")
    assert_rows_equal(
        percentile_normalize(df, {"v": "p"}),
        [(None, 2, 0.5), (None, 2, 0.5), (None, 1, 0.0)],
    )


def test_running_max_matches_window_function(spark):
    df = spark.range(-3000, 3000).selectExpr(
        "id", "pmod(id, 2) AS g", "if(id % 7 = 0, NULL, id + pmod(hash(id), 500)) AS v"
    )
    preceding_window = (
        Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn("best", F.max("v").over(preceding_window)).collect()
    assert_rows_equal(running_max(df, "id", "v", "best", by=["g"]), expected)


def test_top_k_breaks_ties_and_allows_fewer_than_k_rows(spark):
    rows = [("a", 3, 1), ("a", 2, 1), ("a", 1, 0), ("b", 4, 1)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    order_by = [F.desc("v"), "id"]
    assert top_k(df, order_by, 2).select("place", "id").collect() == [(1, 2), (2, 3)]
    assert top_k(df, order_by, 9).count() == 4
    assert_rows_equal(
        top_per_group(df, ["g"], order_by, 2).select("place", "id"),
        [(1, 2), (2, 3), (1, 4)],
    )


@pytest.mark.parametrize("shape", ["independent", "opposed", "flat"])
def test_skyline_matches_brute_force(spark, shape):
    rng = random.Random(shape)
    pairs = [
        (rng.randrange(1 if shape == "flat" else 37), rng.randrange(20))
        for _ in range(600)
    ]
    rows = [
        (
            x,
            y,
            60 - x - y + rng.randrange(2) if shape == "opposed" else rng.randrange(30),
        )
        for x, y in pairs
    ]
    expected = [
        p
        for p in rows
        if not any(q != p and all(b >= a for a, b in zip(p, q)) for q in rows)
    ]
    assert_rows_equal(
        compute_skyline(
            spark.createDataFrame(rows, "x long, y long, z long"), "x", "y", "z"
        ),
        expected,
    )


@pytest.mark.parametrize("count", [1, 2, 3, 50, 40_000])
def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, count):
    value_expr = "CASE WHEN id % 10 = 1 THEN NULL WHEN id % 3 = 0 THEN 500 ELSE pmod(hash(id), 9000) END AS v"
    ranked_df = approx_percentile_normalize(
        spark.range(count).selectExpr(value_expr), {"v": "p"}
    )
    rows = (
        ranked_df.withColumn("exact", F.percent_rank().over(Window.orderBy("v")))
        .orderBy("v")
        .collect()
    )
    assert all(abs(row.p - row.exact) <= 0.005 for row in rows)
    assert [row.p for row in rows] == sorted(row.p for row in rows)
    assert all(row.p == 0 for row in rows if row.v is None)
