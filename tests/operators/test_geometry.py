import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from railgap.operators.diameter import compute_diameters
from railgap.operators.geometric_median import compute_geometric_medians
from railgap.operators.proximity import assign_proximity_groups
from railgap.operators.radius import radius_join, radius_join_summed, sum_within_radius
from tests.brute_force import components, min_mean_distance, mean_distance
from tests.support import assert_rows_equal, km


@pytest.mark.parametrize("inclusive, crowded", [(False, 2048), (True, 4)])
def test_radius_join_matches_brute_force(spark, inclusive, crowded):
    rng = random.Random(2)
    # The lattice includes pairs exactly one radius apart, on both sides of zero and on cell boundaries.
    points = [
        (rng.randrange(-6, 6) / 64, rng.randrange(-6, 6) / 64) for _ in range(150)
    ]
    points += [(rng.random() / 500, rng.random() / 500) for _ in range(80)]
    points += [(1e300, -1e300), (1e300, -1e300), (2e300, -1e300)]
    rows = [
        (n, *point) for n, point in enumerate([*points, (math.nan, 0.0), (None, None)])
    ]
    left_df = spark.createDataFrame(rows, "a int, x double, y double")
    right_df = left_df.toDF("b", "sx", "sy")
    pairs_df = radius_join(
        left_df, right_df, {"x": "sx", "y": "sy"}, "km", 88 / 64, inclusive, crowded
    )
    expected = [
        (a, b, km(p, q))
        for (a, p), (b, q) in itertools.product(enumerate(points), repeat=2)
        if km(p, q) < 88 / 64 or (inclusive and km(p, q) == 88 / 64)
    ]
    assert_rows_equal(pairs_df.select("a", "b", "km"), expected)


@pytest.mark.parametrize("crowded", [2048, 4])
def test_radius_sums_match_brute_force(spark, crowded):
    rng = random.Random(3)
    points = [(x / 64, y / 64) for x in range(-3, 4) for y in range(-3, 4)]
    points += [(rng.gauss(0, 4e-3), rng.gauss(0, 4e-3)) for _ in range(300)]
    points_df = spark.createDataFrame(
        [(*p, n) for n, p in enumerate(points)], "x double, y double, n long"
    )
    sums_df = sum_within_radius(
        points_df,
        points_df.toDF("sx", "sy", "amount"),
        {"x": "sx", "y": "sy"},
        88 / 64,
        "amount",
        crowded,
    )
    neighbors = {
        p: [(n, km(p, q)) for n, q in enumerate(points) if km(p, q) < 88 / 64]
        for p in points
    }
    assert_rows_equal(
        sums_df,
        [
            (
                *p,
                sum(n for n, _ in neighbors[p]),
                sum(n * dist for n, dist in neighbors[p]),
            )
            for p in points
        ],
    )


def test_summed_join_preserves_sums_with_fewer_rows(spark):
    rng = random.Random(7)
    points = [(x / 256, y / 256) for x in range(-5, 6) for y in range(-5, 6)]
    points += [(rng.gauss(0, 4e-4), rng.gauss(0, 4e-4)) for _ in range(1200)]
    points_df = spark.createDataFrame(
        [(*p, n) for n, p in enumerate(points)], "x double, y double, n long"
    )
    radii = [88 / 256, 88 / 64]
    join_keys = {"x": "sx", "y": "sy"}
    joined_df = radius_join_summed(
        points_df,
        points_df.toDF("sx", "sy", "amount"),
        join_keys,
        "km",
        radii,
        inclusive=True,
    )
    sums_df = joined_df.groupBy("n").agg(
        *(F.sum(F.when(F.col("km") <= r, F.col("amount"))) for r in radii)
    )
    expected = [
        (
            n,
            *(
                sum(m for m, q in enumerate(points) if km(p, q) <= radius)
                for radius in radii
            ),
        )
        for n, p in enumerate(points)
    ]
    assert_rows_equal(sums_df, expected)
    assert joined_df.count() < len(points) ** 2 / 4


def test_proximity_groups_match_connected_components_per_kind(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.random() / 8, rng.random() / 8) for _ in range(900)]
    rows += [("a", 1 + step / 256, 1.0) for step in range(200)] + [
        ("b", 0.05, 0.05)
    ] * 300
    rows += [("c", 1e300, 0.0), ("c", 1e300, 0.0), ("c", 2e300, 0.0)]
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    points_df = spark.createDataFrame(
        indexed_rows, "n int, kind string, x double, y double"
    )
    grouped_rows = (
        assign_proximity_groups(points_df, ("x", "y"), 88 / 256, "g", by=["kind"])
        .orderBy("g")
        .collect()
    )
    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(indexed_rows, 2)
        if a[1] == b[1] and km(a[2:], b[2:]) <= 88 / 256
    ]
    actual = {
        frozenset(r.n for r in group)
        for _, group in itertools.groupby(grouped_rows, lambda r: r.g)
    }
    assert actual == components(range(len(rows)), edges)


@pytest.mark.parametrize("slice_points", [1000, 12])
def test_diameters_match_brute_force(spark, slice_points):
    rng = random.Random(4)
    shapes = {
        "point": [(1.0, 2.0)] * 3,
        "upright": [(1.0, float(n)) for n in range(9)],
        "slanted": [(n / 10, n * 0.3) for n in range(40)],
        "square": [(float(x), float(y)) for x in range(6) for y in range(6)],
        "ring": [(math.cos(n / 15) / 88, math.sin(n / 15) / 111) for n in range(94)],
    }
    for size in range(2, 60):
        shapes[f"cloud {size}"] = [
            (rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(size)
        ]
        shapes[f"grid {size}"] = [
            (rng.randrange(4) / 10, rng.randrange(4) / 10) for _ in range(size)
        ]
    rows = [(name, *point) for name, points in shapes.items() for point in points]
    points_df = spark.createDataFrame(rows, "shape string, x double, y double")
    expected = [
        (name, max(km(p, q) for p in points for q in points))
        for name, points in shapes.items()
    ]
    assert_rows_equal(
        compute_diameters(points_df, "shape", ("x", "y"), "km", slice_points), expected
    )


def test_geometric_medians_are_near_optimal_for_edge_cases(spark):
    rng = random.Random(6)

    def make_cluster(x, y, stddev, count=30):
        return [
            (x + rng.gauss(0, stddev), y + rng.gauss(0, stddev), 10)
            for _ in range(count)
        ]

    shapes = {
        "one spot": [(127.1, 37.3, 7)] * 3,
        "pair": [(0.0, 0.0, 1000), (1.0, 1.0, 1001)],
        "line": [(n / 10, 0.0, n + 1) for n in range(9)],
        "on a heavy stop": [(0.0, 0.0, 300), *make_cluster(0.3, 0.1, 0.1)],
        "far outlier": [(0.0, 0.0, 120), *make_cluster(127.0, 37.0, 0.01)],
        "even knots": make_cluster(0.0, 0.0, 0.004) + make_cluster(1.0, 0.3, 0.004),
        "nested knots": make_cluster(0, 0, 1e-4, 90)
        + make_cluster(0.01, 0, 1e-3)
        + make_cluster(1, 1, 0.01, 3),
        "crowd": make_cluster(5.0, 5.0, 0.02, 3000),
    }
    rows = [(name, *stop) for name, stops in shapes.items() for stop in stops]
    points_df = spark.createDataFrame(rows, "shape string, x double, y double, w long")
    medians = compute_geometric_medians(points_df, "shape", ("x", "y"), "w").collect()
    assert sorted(median.shape for median in medians) == sorted(shapes)
    for median in medians:
        stops = shapes[median.shape]
        assert median.mean_km == pytest.approx(
            mean_distance((median.hub_lon, median.hub_lat), stops), abs=1e-8
        )
        assert median.mean_km <= min_mean_distance(stops) * 1.001 + 0.001
