"""Brute-force reference implementations for verifying the distributed algorithms."""

import numpy as np


def kruskal(nodes, edges) -> tuple[list, set[frozenset]]:
    """Process edges in the given order and return the spanning forest edges and connected components."""
    component_by_node = {node: {node} for node in nodes}
    forest_edges = []
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node[edge[0]], component_by_node[edge[1]]), key=len
        )
        if smaller is not larger:
            forest_edges.append(edge)
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return forest_edges, set(map(frozenset, component_by_node.values()))


def components(nodes, edges) -> set[frozenset]:
    return kruskal(nodes, edges)[1]


def mean_distance(point, stops) -> float:
    """Return the weighted mean planar distance from ``point`` to the ``(lon, lat, weight)`` stops."""
    lon, lat, weight = np.asarray(stops, dtype=float).T
    return (
        np.hypot(88 * (lon - point[0]), 111 * (lat - point[1])) @ weight / weight.sum()
    )


def _minimize_convex(objective, low: float, high: float) -> float:
    for _ in range(45):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def min_mean_distance(stops) -> float:
    stops = np.asarray(stops, dtype=float)
    (west, south, _), (east, north, _) = stops.min(axis=0), stops.max(axis=0)
    return _minimize_convex(
        lambda x: _minimize_convex(
            lambda y: mean_distance((x, y), stops), south, north
        ),
        west,
        east,
    )
