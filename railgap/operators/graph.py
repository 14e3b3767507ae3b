"""Connected components, minimum spanning forests and hop distances on edge tables.

A large graph is contracted with joins and aggregations in a number of iterations logarithmic in its
size, regardless of diameter. It is finished in a single task only once its edge count is small enough.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgap.operators.cleaning import union_batches
from railgap.operators.ranking import first_per_group
from railgap.operators.skew import lookup_join
from railgap.workspace import ScratchScope, materialize

MAX_EDGES_PER_TASK = 250_000
MAX_EDGES_PER_TASK_SETTING = "spark.railgap.edgesPerTask"

ENDPOINT_COLUMNS = ["a", "b"]


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return the ``component`` of every ``node`` in columns ``a`` and ``b``, labelled by one of its members.

    In each iteration, every node is assigned to the node with the lowest seeded hash among itself and
    its neighbours.
    """
    edges = materialize(edges.select(*ENDPOINT_COLUMNS))
    if _fits_in_one_task(edges):
        return _run_in_one_task(
            edges, _label_nodes, edges.toDF("node", "component").schema
        )
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, component)"
    )
    label_hash = F.xxhash64("component", F.lit(seed))
    components = materialize(
        candidates.groupBy("node").agg(
            F.min_by("component", label_hash).alias("component")
        )
    )
    parent_components = connected_components(
        _contract_edges(edges, components).distinct(), seed + 1
    )
    joined_df = lookup_join(
        components, parent_components.toDF("component", "outer"), ["component"], "left"
    )
    return joined_df.select("node", F.coalesce("outer", "component").alias("component"))


def minimum_spanning_forest(
    edges: DataFrame, endpoint_cols: tuple[str, str], order: Sequence[str]
) -> DataFrame:
    """Return the edges of the minimum spanning forest. The ``order`` sort key must be unique per edge.

    In each iteration, every component selects its minimum-weight edge, as in Borůvka's algorithm.
    """
    active_edges = materialize(
        edges.withColumns(
            {
                endpoint: F.col(name)
                for endpoint, name in zip(ENDPOINT_COLUMNS, endpoint_cols)
            }
        )
    )
    forest_dfs = []
    while not _fits_in_one_task(active_edges):
        incident_edges = active_edges.withColumn(
            "node", F.explode(F.array(*ENDPOINT_COLUMNS))
        )
        min_edges = (
            first_per_group(incident_edges, ["node"], order).drop("node").distinct()
        )
        forest_dfs.append(materialize(min_edges))
        components = materialize(connected_components(forest_dfs[-1]))
        active_edges = materialize(
            first_per_group(
                _contract_edges(active_edges, components), ENDPOINT_COLUMNS, order
            )
        )

    def run_kruskal(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(list(order))
        return table[_run_union_find(table)[0]]

    return union_batches(
        [*forest_dfs, _run_in_one_task(active_edges, run_kruskal, active_edges.schema)]
    ).drop(*ENDPOINT_COLUMNS)


def compute_hop_distances(
    members: DataFrame, sources: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Return the minimum hop count from ``sources`` to each reachable node, using breadth-first search.

    ``members`` maps nodes to groups in ``group_col``, and nodes in the same group are one hop apart.
    Groups are expanded whole, which avoids generating member pairs. ``members`` is scanned in every
    iteration, so pass a materialized table; each iteration writes only the newly reached nodes.
    """
    (node_col,) = sources.columns
    with ScratchScope() as scope:
        levels = [materialize(sources.distinct())]
        while not levels[-1].isEmpty():
            frontier_groups = (
                lookup_join(members, levels[-1], [node_col], "left_semi")
                .select(group_col)
                .distinct()
            )
            neighbours = (
                lookup_join(members, frontier_groups, [group_col], "left_semi")
                .select(node_col)
                .distinct()
            )
            # The graph is undirected, so visited neighbours can only be in the last two levels.
            levels.append(
                materialize(
                    neighbours.join(union_batches(levels[-2:]), node_col, "left_anti")
                )
            )
        return scope.keep(
            union_batches(
                level.withColumn(output_col, F.lit(hops))
                for hops, level in enumerate(levels)
            )
        )


def _fits_in_one_task(edges: DataFrame) -> bool:
    return edges.count() <= int(
        edges.sparkSession.conf.get(MAX_EDGES_PER_TASK_SETTING, str(MAX_EDGES_PER_TASK))
    )


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each endpoint with its component label and drop the resulting self-loops."""
    for endpoint in ENDPOINT_COLUMNS:
        edges = lookup_join(
            edges, components.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    label_cols = ("new_a", "new_b")
    cross_edges = edges.where("new_a != new_b")
    return cross_edges.withColumns(
        {"a": F.least(*label_cols), "b": F.greatest(*label_cols)}
    ).drop(*label_cols)


def _run_in_one_task(
    edges: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType
) -> DataFrame:
    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if frames := list(batches):
            yield func(pd.concat(frames, ignore_index=True))

    return edges.coalesce(1).mapInPandas(process_partition, schema)


def _run_union_find(table: pd.DataFrame) -> tuple[np.ndarray, pd.DataFrame]:
    """Run union-find. Return a mask of the edges that merged two components, and each node's component."""
    codes, nodes = pd.factorize(
        pd.concat([table[endpoint] for endpoint in ENDPOINT_COLUMNS]), sort=True
    )
    parent = list(range(len(nodes)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    is_forest_edge = np.zeros(len(table), dtype=bool)
    for row, endpoints in enumerate(zip(*codes.reshape(2, -1).tolist())):
        low, high = sorted(map(find_root, endpoints))
        parent[high], is_forest_edge[row] = low, low != high
    roots = [find_root(node) for node in range(len(nodes))]
    return is_forest_edge, pd.DataFrame({"node": nodes, "component": nodes.take(roots)})


def _label_nodes(table: pd.DataFrame) -> pd.DataFrame:
    return _run_union_find(table)[1]
