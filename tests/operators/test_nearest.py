import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railgap.operators import box_tree
from railgap.operators.nearest import (
    INDEX_LIMIT_SETTING,
    SearchParams,
    nearest_distance,
    nearest_join,
    nearest_positions,
)
from tests.support import assert_rows_equal, km

JOIN_KEYS = {"x": "sx", "y": "sy"}

coordinates = st.one_of(st.integers(-4, 4).map(float), st.floats(-1e6, 1e6))
point_lists = st.lists(st.tuples(coordinates, coordinates), max_size=70, unique=True)


def to_array(points):
    return np.array(points, dtype=float).reshape(-1, 2).T


def index(sites):
    return box_tree.build(to_array(sites), to_array(sites), (88, 111))


def brute_force(point, sites, k=1, radius=math.inf):
    """Return the k nearest sites within the radius, including ties."""
    max_distance = min([radius, *sorted(km(point, site) for site in sites)[k - 1 : k]])
    return [site for site in sites if km(point, site) <= max_distance]


def in_octant(point, site, octant):
    axis, major_sign, minor_sign = octant
    offset = [(site[0] - point[0]) * 88, (site[1] - point[1]) * 111]
    major_offset = major_sign * offset[axis]
    minor_offset = minor_sign * offset[1 - axis]
    return major_offset > 0 and major_offset >= minor_offset >= 0


@settings(deadline=None, database=None)
@given(
    point_lists, point_lists, st.integers(1, 5), st.sampled_from([math.inf, 111.0, 0.0])
)
def test_index_finds_all_ties(points, sites, k, radius):
    matches, _ = box_tree.find_k_nearest(
        index(sites), to_array(points), k, radius, ties=True
    )
    expected = [
        (p, s, km(p, s)) for p in points for s in brute_force(p, sites, k, radius)
    ]
    assert sorted((points[q], sites[i], d) for q, i, d in zip(*matches)) == sorted(
        expected
    )


@settings(deadline=None, database=None)
@given(point_lists, st.sampled_from(box_tree.OCTANTS))
def test_index_restricts_search_to_octant(sites, octant):
    matches, _ = box_tree.find_k_nearest(
        index(sites), to_array(sites), octant=octant, ties=True
    )
    expected = [
        (p, s)
        for p in sites
        for s in brute_force(p, [s for s in sites if in_octant(p, s, octant)])
    ]
    assert sorted((sites[q], sites[i]) for q, i, _ in zip(*matches)) == sorted(expected)


def test_index_handles_multiple_query_batches():
    grid = [(float(x), float(y)) for x in range(50) for y in range(50)]
    matches, search_radii = box_tree.find_k_nearest(index(grid), to_array(grid))
    assert (
        list(matches.query) == list(matches.item) == list(range(len(grid)))
        and not search_radii.any()
    )


@pytest.fixture(scope="module")
def landscape():
    """Return points and sites with distance ties, a dense cluster, duplicate coordinates and two outliers."""
    rng = random.Random(5)
    grid = [(rng.randrange(16) / 64, rng.randrange(16) / 64) for _ in range(260)]
    cluster = [(0.1 + rng.random() / 1e4, 0.1 + rng.random() / 1e4) for _ in range(160)]
    points = (
        grid[:120]
        + cluster[:100]
        + [(0.125, 0.125)] * 110
        + [(127.0, -37.0), (-5.0, 0.1)]
    )
    return points, grid[120:] + cluster[100:] + [(0.2, 0.2)] * 100


@pytest.fixture(params=[10_000, 40], ids=["broadcast", "tiles"])
def both_strategies(request, configure):
    configure({INDEX_LIMIT_SETTING: request.param})


def create_dataframes(spark, points, sites):
    invalid_coords = [(None, 0.0), (math.nan, 0.0), (0.0, math.inf)]
    return (
        spark.createDataFrame(points + invalid_coords, "x double, y double"),
        spark.createDataFrame(sites + invalid_coords, "sx double, sy double"),
    )


@pytest.mark.parametrize("k, radius", [(1, math.inf), (4, 2.0)])
def test_nearest_positions_match_brute_force(
    spark, landscape, both_strategies, k, radius
):
    points, sites = landscape
    params = SearchParams(k, radius, ties=True)
    expected = [
        (*p, *s, km(p, s))
        for p in points
        for s in brute_force(p, set(sites), k, radius)
    ]
    assert_rows_equal(
        nearest_positions(
            *create_dataframes(spark, *landscape), JOIN_KEYS, "km", params
        ),
        expected,
    )


def test_per_octant_search_matches_brute_force(spark, landscape, both_strategies):
    points, sites = landscape
    params = SearchParams(ties=True, per_octant=True)
    expected = [
        (*p, *s, km(p, s))
        for p in points
        for octant in box_tree.OCTANTS
        for s in brute_force(p, [s for s in set(sites) if in_octant(p, s, octant)])
    ]
    assert_rows_equal(
        nearest_positions(
            *create_dataframes(spark, *landscape), JOIN_KEYS, "km", params
        ),
        expected,
    )


def test_left_join_keeps_unmatched_points(spark, landscape, both_strategies):
    points, sites = landscape
    params = SearchParams(radius=1.0)
    distances = [min(km(p, s) for s in sites) for p in points]
    expected = [
        (*p, distance if distance <= 1 else None)
        for p, distance in zip(points, distances)
    ]
    assert_rows_equal(
        nearest_distance(
            *create_dataframes(spark, *landscape), JOIN_KEYS, "km", params, "left"
        ),
        expected,
    )


@pytest.mark.parametrize("points", [[], [(0.0, 0.0)]])
def test_nearest_distance_handles_unmatched_sites(
    spark, landscape, both_strategies, points
):
    sites = landscape[1]
    result_df = nearest_distance(
        *create_dataframes(spark, points, sites), JOIN_KEYS, "km"
    )
    assert_rows_equal(result_df, [(*p, min(km(p, s) for s in sites)) for p in points])


def test_nearest_join_breaks_ties_by_lowest_site_key(spark):
    points_df = spark.createDataFrame(
        [("p", 0.0, 0.0), ("p", 9.0, 9.0)], "id string, x double, y double"
    )
    rows = [("c", 1.0, 0.0), ("b", -1.0, 0.0), ("d", -1.0, 0.0), ("a", 0.0, 1.0)]
    sites_df = spark.createDataFrame(rows, "site string, sx double, sy double")
    joined_df = nearest_join(points_df, sites_df, JOIN_KEYS, "km", "id", "site")
    assert joined_df.select("id", "site", "km").collect() == [("p", "b", 88.0)]
