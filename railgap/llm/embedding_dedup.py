"""Deduplicate embeddings with an exact cosine similarity join.

Vectors are rotated onto their principal axes and range-partitioned into equal-sized tiles along the
first axis. Only tiles close enough to contain a match are compared. Dot products are accumulated from
the leading axes onward. The remaining axes contribute at most the product of the residual norms
(Cauchy-Schwarz), so a pair is pruned once its upper bound falls below the threshold. Pairs are never
materialized as rows: each task returns counts and a spanning forest. The cost is quadratic in the
number of distinct vectors within the search radius of each other on the first axis.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgap.llm.arrays import (
    ArrowColumn,
    from_binary,
    counts_to_offsets,
    counts_to_row_indices,
    mix64,
    to_binary,
    union_edges,
)
from railgap.llm.tables import repartition_and_group, get_task_count, with_components
from railgap.operators.skew import lookup_join
from railgap.workspace import ScratchScope, materialize

TILE_ROWS = 8192
BLOCK_ROWS = 512
# Tolerance for rounding error, since the pruning bounds are computed in single precision.
SIMILARITY_MARGIN = 1e-3
LINKS_SCHEMA = "node long, root long, links long"


def deduplicate_embeddings(
    vectors: DataFrame, threshold: float = 0.9, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    ``n_links`` counts the other rows whose double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component; rows with that id are marked ``kept``.
    Vectors that are null, empty, zero, or contain a null or non-finite value never match, nor do
    vectors of different dimensions. Duplicate rows match each other. Rows with a null id are included,
    but ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    input_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    with ScratchScope() as scope:
        packed_df = materialize(
            input_df.mapInArrow(_pack_vectors, "vec_id long, vector binary")
        )
        grouped = packed_df.dropna(subset="vector").groupBy("vector")
        nodes = materialize(
            grouped.agg(
                F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
            ).withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "dims": F.expr("length(vector) div 8"),
                }
            )
        )
        num_tasks = get_task_count(vectors)
        link_dfs = [
            _compare_tiles(
                nodes.filter(F.col("dims") == dims),
                dims,
                _choose_tile_count(count, tile_rows, num_tasks),
                threshold,
            )
            for dims, count in nodes.groupBy("dims")
            .count()
            .filter("count > 1")
            .collect()
        ]
        links = materialize(
            functools.reduce(
                DataFrame.union,
                link_dfs or [packed_df.sparkSession.createDataFrame([], LINKS_SCHEMA)],
            )
        )
        edges = links.filter("node != root").selectExpr("node AS a", "root AS b")
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = with_components(nodes, edges, "first_id").join(
            degrees, "node", "left"
        )
        result_df = lookup_join(packed_df, components, ["vector"], "left").selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return scope.keep(
            result_df.withColumn("kept", F.expr("vec_id <=> component_id"))
        )


def _choose_tile_count(num_vectors: int, tile_rows: int, num_tasks: int) -> int:
    """Choose enough tiles to cap each at ``tile_rows``, or more if that gives every task a tile pair."""
    return max(
        -(-num_vectors // tile_rows),
        min(math.isqrt(2 * num_tasks), num_vectors // BLOCK_ROWS),
    )


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize vectors, scaling by a power of two to avoid norm overflow. Invalid vectors become null."""
    for batch in batches:
        sizes = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
        values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        row_idx = counts_to_row_indices(sizes)
        max_abs = np.zeros(len(batch))
        np.maximum.at(
            max_abs, row_idx, np.where(np.isnan(values), np.inf, np.abs(values))
        )
        packed = to_binary(
            np.ldexp(values, -np.frexp(max_abs)[1][row_idx]), counts_to_offsets(sizes)
        )
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": pc.if_else(is_valid, packed, None)}
        )


def _unpack_vectors(column: ArrowColumn, dims: int) -> tuple[np.ndarray, np.ndarray]:
    values = from_binary(column, np.float64)[0].reshape(-1, dims)
    return values, np.linalg.norm(values, axis=1)


def _compute_principal_axes(
    nodes: DataFrame, dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized vectors' energy fraction per axis, descending, and the axes as columns."""

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((dims, dims))
        for batch in batches:
            values, norms = _unpack_vectors(batch["vector"], dims)
            unit_vectors = values / norms[:, None]
            gram_matrix += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(gram_matrix.size), "moment": gram_matrix.ravel()}
        )

    moments = (
        nodes.select("vector")
        .mapInArrow(compute_second_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    eigenvalues, axes = np.linalg.eigh(
        moments.toArrow().sort_by("cell")[1].to_numpy().reshape(dims, dims)
    )
    return eigenvalues[::-1] / eigenvalues.sum(), np.ascontiguousarray(axes[:, ::-1])


def _compare_tiles(
    nodes: DataFrame, dims: int, num_tiles: int, threshold: float
) -> DataFrame:
    energy, axes = _compute_principal_axes(nodes, dims)
    # Dissimilar pairs can be pruned once the cumulative energy reaches a few times (1 - threshold).
    first_cutoff = int(np.searchsorted(np.cumsum(energy), 4 * (1 - threshold))) + 1
    cutoffs = sorted({min(dims, first_cutoff << step) for step in range(3)})
    radius = np.sqrt(2 - 2 * threshold) + SIMILARITY_MARGIN
    first_axis = axes[:, 0]

    def project_batches(
        batches: Iterator[pa.RecordBatch], boundaries: list[float]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, norms = _unpack_vectors(batch["vector"], dims)
            # Add jitter to avoid skewed tiles when many vectors tie on the first axis.
            jitter = mix64(batch["node"].to_numpy().view(np.uint64)) * (
                SIMILARITY_MARGIN / 2**65
            )
            projection = values @ first_axis / norms + jitter
            low, tile, high = (
                np.searchsorted(boundaries, projection + shift)
                for shift in (-radius, 0, radius)
            )
            yield pa.record_batch(
                [*batch.columns, projection, low, tile, high],
                [*batch.schema.names, "lead", "low", "tile", "high"],
            )

    def assign_tiles(boundaries: list[float]) -> DataFrame:
        schema = "node long, copies long, vector binary, lead double, low long, tile long, high long"
        return nodes.select("node", "copies", "vector").mapInArrow(
            lambda batches: project_batches(batches, boundaries), schema
        )

    def compare_group(tile_pair: tuple, table: pa.Table) -> pa.Table:
        return _compare_tile_pair(
            table.sort_by("tile"),
            tile_pair[0].as_py(),
            tile_pair[1].as_py(),
            axes,
            cutoffs,
            threshold,
        )

    probabilities = [tile / num_tiles for tile in range(1, num_tiles)]
    tiled_df = assign_tiles(
        assign_tiles([]).approxQuantile("lead", probabilities, 0.05 / num_tiles)
        if probabilities
        else []
    )
    replicated_df = tiled_df.withColumn(
        "other", F.explode(F.sequence("low", "high"))
    ).selectExpr(
        "least(tile, other) AS left",
        "greatest(tile, other) AS right",
        "tile",
        "node",
        "copies",
        "vector",
    )
    return repartition_and_group(replicated_df, "left", "right").applyInArrow(
        compare_group, LINKS_SCHEMA
    )


@dataclass
class _Rotated:
    """Vectors with their principal-axis coordinates split into pruning stages.

    Each stage holds the coordinates on its axes, followed by the residual norm over all later axes.
    """

    values: np.ndarray
    norms: np.ndarray
    stages: list[np.ndarray]

    @classmethod
    def of(
        cls, column: ArrowColumn, axes: np.ndarray, cutoffs: list[int]
    ) -> "_Rotated":
        values, norms = _unpack_vectors(column, len(axes))
        rotated = (values @ axes / norms[:, None]).astype(np.float32)
        stages = [
            np.column_stack(
                [rotated[:, start:stop], np.linalg.norm(rotated[:, stop:], axis=1)]
            )
            for start, stop in itertools.pairwise([0, *cutoffs])
        ]
        return cls(values, norms, stages)

    def links(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching pairs between two row blocks, pruning rows with no candidates at each stage."""
        partial_dot = None
        for stage in self.stages:
            upper_bound = stage[left] @ stage[right].T
            if partial_dot is not None:
                upper_bound += partial_dot
            elif left[0] == right[0]:
                np.fill_diagonal(upper_bound, -np.inf)
            rows = np.flatnonzero(
                upper_bound.max(axis=1) >= threshold - SIMILARITY_MARGIN
            )
            if not len(rows):
                return rows, rows
            columns = np.flatnonzero(
                upper_bound[rows].max(axis=0) >= threshold - SIMILARITY_MARGIN
            )
            left, right = left[rows], right[columns]
            partial_dot = upper_bound[np.ix_(rows, columns)] - np.outer(
                stage[left, -1], stage[right, -1]
            )
        cosines = (
            self.values[left]
            @ self.values[right].T
            / np.outer(self.norms[left], self.norms[right])
        )
        rows, columns = np.nonzero((cosines >= threshold) & (left[:, None] < right))
        return left[rows], right[columns]


def _compare_tile_pair(
    table: pa.Table,
    left_tile: int,
    right_tile: int,
    axes: np.ndarray,
    cutoffs: list[int],
    threshold: float,
) -> pa.Table:
    rotated = _Rotated.of(table["vector"], axes, cutoffs)
    nodes, row_counts, tile_ids = (
        table[name].to_numpy() for name in ("node", "copies", "tile")
    )
    roots = np.arange(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)

    def split_into_blocks(tile_id: int) -> list[np.ndarray]:
        rows = np.flatnonzero(tile_ids == tile_id)
        return [
            rows[start : start + BLOCK_ROWS]
            for start in range(0, len(rows), BLOCK_ROWS)
        ]

    for left_block, right_block in itertools.product(
        split_into_blocks(left_tile), split_into_blocks(right_tile)
    ):
        if left_block[0] <= right_block[0]:
            a, b = rotated.links(left_block, right_block, threshold)
            np.add.at(degrees, a, row_counts[b])
            np.add.at(degrees, b, row_counts[a])
            union_edges(roots, a, b)
    return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )
