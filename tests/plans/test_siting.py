"""Tests for siting jobs that cannot be expressed in SQL, checked against brute force."""

import itertools
from collections import defaultdict

import pytest

from railgap.plans.siting import networks, sites
from tests.brute_force import kruskal, min_mean_distance, mean_distance
from tests.support import assert_rows_equal, reference_rows, km


@pytest.fixture
def candidates(folder):
    return {
        row["stops_no"]: row for row in reference_rows(folder, "filter_underserved")
    }


def position(stop: dict) -> tuple[float, float]:
    return stop["xcrd"], stop["ycrd"]


@pytest.mark.parametrize("shortlist", [sites.SHORTLIST, 40])
def test_greedy_sites_match_sequential_selection(
    spark, folder, candidates, shortlist, monkeypatch
):
    monkeypatch.setattr(sites, "SHORTLIST", shortlist)
    demand = {
        code: max(stop["daily_total_on"] or 0, 0) for code, stop in candidates.items()
    }
    coverage = {
        code: {
            other
            for other in candidates
            if km(position(site), position(candidates[other])) < 1
        }
        for code, site in candidates.items()
    }
    expected, covered = [], set()
    while len(expected) < 20:
        neg_gain, code = min(
            (-sum(map(demand.get, coverage[code] - covered)), code) for code in coverage
        )
        if neg_gain == 0:
            break
        newly_covered, covered = coverage[code] - covered, coverage[code] | covered
        expected.append(
            (
                len(expected) + 1,
                code,
                len(newly_covered),
                -neg_gain,
                sum(map(demand.get, covered)),
            )
        )
    assert_rows_equal(sites.greedy_station_sites(spark, folder), expected)


def test_branch_lines_match_minimum_spanning_tree_of_complete_graph(
    spark, folder, candidates
):
    stations = [
        (row["lot"], row["lat"]) for row in reference_rows(folder, "located_stations")
    ]
    coords = {code: position(candidates[code]) for code in sorted(candidates)}
    edges = [
        (a, b, km(coords[a], coords[b])) for a, b in itertools.combinations(coords, 2)
    ]
    edges += [
        (code, "rail", min(km(coords[code], station) for station in stations))
        for code in coords
    ]
    expected_mst, _ = kruskal(
        [*coords, "rail"], sorted(edges, key=lambda edge: (edge[2], edge))
    )
    assert_rows_equal(networks.branch_line_tree(spark, folder), expected_mst)


def test_hub_mean_distance_is_within_tolerance_of_optimum(spark, folder, candidates):
    stops_by_zone = defaultdict(list)
    for stop in candidates.values():
        if (stop["daily_total_on"] or 0) > 0:
            stops_by_zone[stop["adstrd_cd"]].append(
                (*position(stop), stop["daily_total_on"])
            )
    hubs = sites.zone_hub_location(spark, folder).collect()
    expected_totals = [
        (code, len(stops), sum(stop[2] for stop in stops))
        for code, stops in stops_by_zone.items()
    ]
    assert_rows_equal([hub[:3] for hub in hubs], expected_totals)
    for hub in hubs:
        stops = stops_by_zone[hub.adstrd_cd]
        assert hub.mean_km == pytest.approx(
            mean_distance((hub.hub_lon, hub.hub_lat), stops), abs=1e-6
        )
        assert hub.mean_km <= min_mean_distance(stops) * 1.001 + 0.001
