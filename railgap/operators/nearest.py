"""Exact nearest-neighbour joins that require neither a search radius nor a Cartesian product.

Spark has no spatial index, so each task runs the search in NumPy. Only coordinates are passed to
Python, and sites at the same position are deduplicated into one index entry.

* Up to ``spark.railgap.indexLimit`` distinct positions, the index is broadcast and the points are
  not shuffled.
* Above that limit, positions are partitioned into tiles around sampled pivots, which balances tile
  sizes at any density. A point's distance to the sample is an upper bound on its true distance, so
  it is routed to the tiles within that bound. Hot tiles, which receive many points, are salted.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgap.functions.geo import KM_PER_DEGREE
from railgap.functions.numbers import is_finite
from railgap.operators import box_tree
from railgap.operators.box_tree import BoxTree, Matches
from railgap.operators.ranking import first_per_group, top_per_group
from railgap.operators.skew import (
    Salting,
    repartition_for_compute,
    lookup_join,
    sliced_key,
)
from railgap.workspace import broadcast, materialize

# An index of this many positions takes about 17 MB in two dimensions and 24 MB in three.
INDEX_LIMIT = 250_000
INDEX_LIMIT_SETTING = "spark.railgap.indexLimit"
TILES_PER_INDEX = 5


@dataclass(frozen=True)
class SearchParams:
    """Parameters for a nearest-neighbour search.

    Attributes:
        k: number of nearest positions to return.
        radius: maximum search distance, inclusive.
        ties: whether to keep all positions tied with the k-th nearest.
        per_octant: whether to search each octant separately, excluding the point's own position.
        scale: length of one unit on each axis.
    """

    k: int = 1
    radius: float = math.inf
    ties: bool = False
    per_octant: bool = False
    scale: tuple[float, ...] = KM_PER_DEGREE

    @property
    def directions(self) -> Sequence[box_tree.Octant | None]:
        return box_tree.OCTANTS if self.per_octant else [None]

    def index(self, positions: np.ndarray) -> BoxTree:
        return box_tree.build(positions, positions, self.scale)

    def run(self, tree: BoxTree, queries: np.ndarray) -> tuple[Matches, np.ndarray]:
        """Return the matches sorted by query, along with the direction index of each match."""
        matches_by_direction = [
            box_tree.find_k_nearest(
                tree, queries, self.k, self.radius, octant, self.ties
            )[0]
            for octant in self.directions
        ]
        direction_ids = np.repeat(
            np.arange(len(matches_by_direction)),
            [len(m.query) for m in matches_by_direction],
        )
        merged = Matches.joined(matches_by_direction)
        order = np.argsort(merged.query, kind="stable")
        return merged.take(order), direction_ids[order]


def nearest_positions(
    points: DataFrame,
    sites: DataFrame,
    on: Mapping[str, str],
    distance_col: str,
    search: SearchParams = SearchParams(),
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join each point to the nearest distinct positions in ``sites``, with one row per match.

    ``on`` maps the point coordinate columns to the site coordinate columns, whose names must differ.
    Adds the site coordinates and ``distance_col``. Rows without finite coordinates are dropped, as
    are unmatched points unless ``how`` is "left".
    """
    index_limit = int(
        points.sparkSession.conf.get(INDEX_LIMIT_SETTING, str(INDEX_LIMIT))
    )
    points = points.filter(is_finite(*on))
    positions = sites.filter(is_finite(*on.values())).select(*on.values())
    collected_positions = positions.limit(index_limit + 1).toArrow()
    if collected_positions.num_rows > index_limit:
        positions = materialize(positions.distinct())
        collected_positions = positions.limit(index_limit + 1).toArrow()
    if collected_positions.num_rows <= index_limit:
        lookup_udf = _build_index_lookup(
            points.sparkSession, collected_positions, distance_col, search
        )
        return points.select(
            "*", (F.inline if how == "inner" else F.inline_outer)(lookup_udf(*on))
        )
    points = materialize(points)
    matches = _search_tiles(
        points.select(*on).distinct(), positions, distance_col, search, index_limit
    )
    return lookup_join(points, matches, list(on), how)


def nearest_distance(
    points: DataFrame,
    sites: DataFrame,
    on: Mapping[str, str],
    distance_col: str,
    search: SearchParams = SearchParams(),
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Add each point's distance to the nearest site as ``distance_col``."""
    return nearest_positions(points, sites, on, distance_col, search, how).drop(
        *on.values()
    )


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    on: Mapping[str, str],
    distance_col: str,
    tiebreak_cols: Sequence[str],
    k: int = 1,
    radius: float = math.inf,
) -> DataFrame:
    """Join each point to a set of candidate sites guaranteed to include its ``k`` nearest.

    Among sites at the same position, only the first ``k`` by ``tiebreak_cols`` can qualify, so only
    those are joined. The caller ranks the candidates by ``distance_col`` and ``tiebreak_cols``.
    """
    coord_cols = list(on.values())
    order_by = [F.asc_nulls_last(name) for name in tiebreak_cols]
    candidates = materialize(
        top_per_group(sites, coord_cols, order_by, k, "_turn").drop("_turn")
    )
    matches = nearest_positions(
        points, candidates, on, distance_col, SearchParams(k, radius, ties=True)
    )
    return lookup_join(matches, candidates, coord_cols)


def nearest_join(
    points: DataFrame,
    sites: DataFrame,
    on: Mapping[str, str],
    distance_col: str,
    point_key: str,
    site_key: str,
    radius: float = math.inf,
) -> DataFrame:
    """Return one row per ``point_key`` with its nearest site, breaking ties by lowest ``site_key``."""
    candidates = nearest_sites(
        points, sites, on, distance_col, [site_key], radius=radius
    )
    return first_per_group(candidates, [point_key], [distance_col, site_key])


def _to_coordinate_array(coords: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.array(
        [axis.to_numpy(zero_copy_only=False) for axis in coords], dtype=float
    )


def _to_list_array(
    query_indices: np.ndarray, values: pa.Array, num_queries: int
) -> pa.ListArray:
    """Group ``values`` into one list per query. ``query_indices`` must be sorted."""
    offsets = np.searchsorted(query_indices, np.arange(num_queries + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _distinct_positions(table: pa.Table) -> np.ndarray:
    """Return the distinct positions, sorted so that tie-breaking is independent of row order."""
    return np.ascontiguousarray(np.unique(_to_coordinate_array(table.columns), axis=1))


def _build_index_lookup(
    spark: SparkSession, sites: pa.Table, distance_col: str, search: SearchParams
) -> Callable[..., Column]:
    """Broadcast a spatial index of ``sites`` and return a UDF that lists each point's matches."""
    positions = _distinct_positions(sites)
    broadcast_index = broadcast(spark, (positions, tuple(search.index(positions))))
    fields = [*sites.column_names, distance_col]

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: double' for name in fields)}>>")
    def search_index(*coords: pa.Array) -> pa.Array:
        site_coords, tree = broadcast_index.value
        matches, _ = search.run(BoxTree(*tree), _to_coordinate_array(coords))
        rows = pa.StructArray.from_arrays(
            [*site_coords.take(matches.item, 1), matches.distance], fields
        )
        return _to_list_array(matches.query, rows, len(coords[0]))

    return search_index


def _search_tiles(
    queries: DataFrame,
    positions: DataFrame,
    distance_col: str,
    search: SearchParams,
    index_limit: int,
) -> DataFrame:
    """Match distinct query coordinates tile by tile when ``positions`` exceeds ``index_limit``."""
    query_cols = queries.columns
    site_cols = positions.columns
    num_positions = positions.count()
    sample = _shuffled_sample(positions, num_positions, index_limit)
    tile_size = math.ceil(index_limit / TILES_PER_INDEX)
    pivots = sample[:, : math.ceil(num_positions / tile_size)]
    tiles = materialize(_assign_tiles(positions, pivots, search))
    routed = materialize(
        _route_queries(
            repartition_for_compute(queries, *query_cols), tiles, sample, search
        )
    )
    salting = Salting.by_size(routed, ["_tile"], tile_size)
    fields = [*query_cols, *site_cols, distance_col]

    def search_tile(tile_queries: pa.Table, tile_sites: pa.Table) -> pa.Table:
        site_coords = _distinct_positions(tile_sites.select(site_cols))
        query_coords = _to_coordinate_array(tile_queries.select(query_cols).columns)
        matches, direction_ids = search.run(search.index(site_coords), query_coords)
        columns = [
            *query_coords.take(matches.query, 1),
            *site_coords.take(matches.item, 1),
            matches.distance,
        ]
        return pa.table([*columns, direction_ids], [*fields, "_direction"])

    grouped_queries, grouped_sites = (
        repartition_for_compute(
            side.withColumn("_task", sliced_key("_tile", "_slice")), "_task"
        ).groupBy("_task")
        for side in (
            salting.to_one_slice(routed, query_cols),
            salting.to_every_slice(tiles),
        )
    )
    schema = "".join(f"{name} double, " for name in fields) + "_direction long"
    tile_matches = grouped_queries.cogroup(grouped_sites).applyInArrow(
        search_tile, schema
    )
    order_by = [distance_col] if search.ties else [distance_col, *site_cols]
    rank = F.rank().over(
        Window.partitionBy(*query_cols, "_direction").orderBy(*order_by)
    )
    return (
        tile_matches.withColumn("_place", rank)
        .filter(F.col("_place") <= search.k)
        .select(*fields)
    )


def _shuffled_sample(
    positions: DataFrame, num_positions: int, sample_size: int
) -> np.ndarray:
    """Sample up to ``sample_size`` positions in a deterministic pseudorandom order."""
    hash_key = F.pmod(F.xxhash64(*positions.columns), F.lit(num_positions))
    sample = (
        positions.filter(hash_key < 2 * sample_size + 64)
        .orderBy(hash_key)
        .limit(sample_size)
    )
    return _to_coordinate_array(sample.toArrow().columns)


def _assign_tiles(
    positions: DataFrame, pivots: np.ndarray, search: SearchParams
) -> DataFrame:
    broadcast_index = broadcast(positions.sparkSession, tuple(search.index(pivots)))

    @F.arrow_udf("long")
    def find_nearest_pivot(*coords: pa.Array) -> pa.Array:
        return pa.array(
            box_tree.find_k_nearest(
                BoxTree(*broadcast_index.value), _to_coordinate_array(coords)
            )[0].item
        )

    return positions.withColumn("_tile", find_nearest_pivot(*positions.columns))


def _route_queries(
    queries: DataFrame, tiles: DataFrame, sample: np.ndarray, search: SearchParams
) -> DataFrame:
    """Return one row per query and candidate ``_tile``. The pivot count bounds the tile count."""
    site_cols = tiles.columns[:-1]
    tile_bounds = (
        tiles.groupBy("_tile")
        .agg(*map(F.min, site_cols), *map(F.max, site_cols))
        .toArrow()
    )
    bounds_tree = box_tree.build(
        *np.split(_to_coordinate_array(tile_bounds.columns[1:]), 2), search.scale
    )
    broadcast_indexes = broadcast(
        queries.sparkSession,
        (
            tile_bounds["_tile"].to_numpy(),
            tuple(bounds_tree),
            tuple(search.index(sample)),
        ),
    )

    @F.arrow_udf("array<long>")
    def find_candidate_tiles(*coords: pa.Array) -> pa.Array:
        tile_ids, tile_tree, sample_tree = broadcast_indexes.value
        query_coords = _to_coordinate_array(coords)
        encoded_pairs = []
        for octant in search.directions:
            _, distance_bounds = box_tree.find_k_nearest(
                BoxTree(*sample_tree), query_coords, search.k, search.radius, octant
            )
            matches = box_tree.within(
                BoxTree(*tile_tree), query_coords, distance_bounds, octant
            )
            encoded_pairs.append(matches.query * len(tile_ids) + matches.item)
        query_indices, tile_indices = np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(tile_ids)
        )
        return _to_list_array(
            query_indices, pa.array(tile_ids[tile_indices]), len(coords[0])
        )

    return queries.withColumn(
        "_tile", F.explode(find_candidate_tiles(*queries.columns))
    )
