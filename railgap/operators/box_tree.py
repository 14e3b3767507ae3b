"""Task-local index for the nearest-neighbour join: a packed k-d tree, queried in batches.

Coordinate arrays have one row per axis. Distances to boxes and points use the same floating-point
formula, so a box is never farther than a point inside it and pruning is exact, including ties.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np

FANOUT = 4

# A query far from all points has many candidate boxes, so keep batches small to bound memory usage.
QUERY_BATCH_SIZE = 1024

# A 45-degree sector of the plane: (primary axis, sign on that axis, sign on the other axis).
Octant = tuple[int, int, int]
OCTANTS: list[Octant] = list(itertools.product((0, 1), (1, -1), (1, -1)))


class BoxTree(NamedTuple):
    """Bounding-box tree. ``levels[0]`` holds the item bounds; each parent encloses up to ``FANOUT`` children."""

    items: np.ndarray
    scale: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]


class Matches(NamedTuple):
    """Pairs of query and item indices, with their distances."""

    query: np.ndarray
    item: np.ndarray
    distance: np.ndarray

    @staticmethod
    def joined(batches: list["Matches"]) -> "Matches":
        return Matches(*map(np.concatenate, zip(*batches)))

    def take(self, indexer: np.ndarray) -> "Matches":
        return Matches(*(field[indexer] for field in self))

    def within(self, radii: np.ndarray) -> "Matches":
        return self.take(np.flatnonzero(self.distance <= radii[self.query]))


def build(low: np.ndarray, high: np.ndarray, scale: tuple[float, ...]) -> BoxTree:
    """Build a tree over boxes with bounds ``low`` and ``high``. For points, pass the same array twice."""
    weights = np.asarray(scale, dtype=float)[:, None]
    n_items = low.shape[1]
    items = positions = np.arange(n_items)
    for power in range(max(n_items - 1, 0).bit_length(), 1, -1):
        coords = low[:, items]
        starts = positions[:: 1 << power]
        block_idx = positions >> power
        extent = np.maximum.reduceat(coords, starts, 1) - np.minimum.reduceat(
            coords, starts, 1
        )
        split_axes = (extent * weights).argmax(axis=0)
        items = items[np.lexsort((coords[split_axes[block_idx], positions], block_idx))]
    levels = [(low.take(items, 1), high.take(items, 1))]
    while levels[-1][0].shape[1] > FANOUT:
        lows, highs = levels[-1]
        starts = np.arange(0, lows.shape[1], FANOUT)
        levels.append(
            (
                np.minimum.reduceat(lows, starts, 1),
                np.maximum.reduceat(highs, starts, 1),
            )
        )
    return BoxTree(items, weights, levels)


def _distance_to_boxes(
    tree: BoxTree,
    level: int,
    box_idx: np.ndarray,
    origins: np.ndarray,
    octant: Octant | None,
) -> np.ndarray:
    """Return each origin's distance to its box. Boxes outside the octant get NaN, which fails any radius check."""
    low, high = (
        (corner.take(box_idx, 1) - origins) * tree.scale
        for corner in tree.levels[level]
    )
    gap = np.maximum(np.maximum(low, -high), 0)
    distance = np.sqrt((gap * gap).sum(axis=0))
    if octant:
        axis, primary_sign, secondary_sign = octant
        primary_max = high[axis] if primary_sign > 0 else -low[axis]
        near, far = (low, high) if secondary_sign > 0 else (-high, -low)
        distance[
            (primary_max <= 0) | (far[1 - axis] < 0) | (primary_max < near[1 - axis])
        ] = np.nan
    return distance


def _root_matches(queries: np.ndarray) -> Matches:
    query_idx = np.arange(queries.shape[1])
    return Matches(query_idx, np.zeros_like(query_idx), np.zeros(len(query_idx)))


def _expand_children(
    tree: BoxTree,
    level: int,
    parents: Matches,
    queries: np.ndarray,
    octant: Octant | None,
) -> Matches:
    """Replace each query's candidate boxes with their children at ``level``."""
    children = (parents.item[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    exists = children < tree.levels[level][0].shape[1]
    query_idx = parents.query.repeat(FANOUT)[exists]
    children = children[exists]
    return Matches(
        query_idx,
        children,
        _distance_to_boxes(tree, level, children, queries.take(query_idx, 1), octant),
    )


def within(
    tree: BoxTree, queries: np.ndarray, radii: np.ndarray, octant: Octant | None
) -> Matches:
    """Return all items within each query's search radius."""
    candidates = _root_matches(queries)
    for level in reversed(range(len(tree.levels))):
        candidates = _expand_children(tree, level, candidates, queries, octant).within(
            radii
        )
    return candidates._replace(item=tree.items[candidates.item])


def find_k_nearest(
    tree: BoxTree,
    queries: np.ndarray,
    k: int = 1,
    radius: float = math.inf,
    octant: Octant | None = None,
    ties: bool = False,
) -> tuple[Matches, np.ndarray]:
    """Return each query's ``k`` nearest points and the k-th distance (``radius`` if fewer are found)."""
    batch_matches, batch_radii = [], []
    for start in range(0, max(queries.shape[1], 1), QUERY_BATCH_SIZE):
        matches, radii = _search(
            tree, queries[:, start : start + QUERY_BATCH_SIZE], k, radius, octant, ties
        )
        batch_matches.append(
            Matches(matches.query + start, tree.items[matches.item], matches.distance)
        )
        batch_radii.append(radii)
    return Matches.joined(batch_matches), np.concatenate(batch_radii)


def _search(
    tree: BoxTree,
    queries: np.ndarray,
    k: int,
    radius: float,
    octant: Octant | None,
    ties: bool,
) -> tuple[Matches, np.ndarray]:
    n_items = len(tree.items)
    candidates = _root_matches(queries)
    radii = np.full(queries.shape[1], radius, dtype=float)
    for level in reversed(range(len(tree.levels))):
        candidates = _expand_children(tree, level, candidates, queries, octant).within(
            radii
        )
        if n_items < k:
            continue
        # Any k points give an upper bound on the k-th nearest distance. Probe from the middle of each box.
        middle, origins = (
            2 * candidates.item + 1
        ) * FANOUT**level // 2, queries.take(candidates.query, 1)
        probe_distances = [
            _distance_to_boxes(tree, 0, (middle + i) % n_items, origins, octant)
            for i in range(k)
        ]
        np.minimum.at(
            radii, candidates.query, np.fmin(np.max(probe_distances, axis=0), math.inf)
        )
        candidates = candidates.within(radii)

    matches = candidates.take(np.lexsort((candidates.distance, candidates.query)))
    rank = np.arange(len(matches.query)) - np.searchsorted(matches.query, matches.query)
    kth_matches = matches.take(rank == k - 1)
    radii[kth_matches.query] = kth_matches.distance
    return matches.within(radii) if ties else matches.take(rank < k), radii
