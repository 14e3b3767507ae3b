import itertools
import random

import pytest

from railgap.operators.graph import (
    MAX_EDGES_PER_TASK_SETTING,
    connected_components,
    compute_hop_distances,
    minimum_spanning_forest,
)
from tests.brute_force import components, kruskal
from tests.support import assert_rows_equal


@pytest.fixture(params=[10_000, 25], ids=["small", "contracted"])
def both_strategies(request, configure):
    configure({MAX_EDGES_PER_TASK_SETTING: request.param})


def test_connected_components_on_chain_star_and_random_edges(spark, both_strategies):
    rng = random.Random(1)
    edges = [*itertools.pairwise(range(400)), *((1000, 1000 + n) for n in range(300))]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges_df = spark.createDataFrame(edges + edges[:9], "a long, b long")
    rows = connected_components(edges_df).orderBy("component").collect()
    actual = {
        component_id: frozenset(row.node for row in group)
        for component_id, group in itertools.groupby(rows, lambda row: row.component)
    }
    assert set(actual.values()) == components(set(itertools.chain(*edges)), edges)
    assert len(rows) == sum(map(len, actual.values()))
    assert all(component_id in members for component_id, members in actual.items())


def test_spanning_forest_with_many_equal_weights(spark, both_strategies):
    rng = random.Random(2)
    nodes = [f"n{i}" for i in range(60)]
    pairs = rng.sample(list(itertools.combinations(nodes[:50], 2)), 200) + [
        (nodes[55], nodes[56])
    ]
    edges = sorted(
        ((*pair, float(rng.randrange(4))) for pair in pairs), key=lambda e: (e[2], e)
    )
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)), "u string, v string, w double"
    )
    forest_df = minimum_spanning_forest(edges_df, ("u", "v"), ["w", "u", "v"])
    assert_rows_equal(forest_df, kruskal(nodes, edges)[0])


def test_hop_distances_use_shortest_path_and_exclude_unreachable_nodes(spark):
    groups = {
        "g1": "sab",
        "g2": "bc",
        "g3": "cd",
        "g4": "def",
        "shortcut": "sd",
        "island": "xy",
    }
    rows = [(group, node) for group, nodes in groups.items() for node in nodes]
    members_df = spark.createDataFrame(rows, "g string, node string")
    sources_df = spark.createDataFrame([("s",), ("alone",)], "node string")
    hops = dict(compute_hop_distances(members_df, sources_df, "g", "hops").collect())
    assert hops == {"s": 0, "alone": 0, "a": 1, "b": 1, "d": 1, "c": 2, "e": 2, "f": 2}
