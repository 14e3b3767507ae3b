"""Exact joins of points that lie within a fixed distance of each other."""

import itertools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgap.functions.geo import KM_PER_DEGREE, grid_cell, planar_distance_km
from railgap.functions.numbers import is_finite
from railgap.operators.skew import Salting, repartition_for_compute, sliced_key
from railgap.workspace import materialize

# Cells are slightly wider than the radius, so rounding never puts matching points two cells apart.
# The margin is sufficient up to MAX_CELL_INDEX; indices beyond it are clamped to the boundary cells.
MARGIN = 1e-6
MAX_CELL_INDEX = 1e9

HOT_CELL_THRESHOLD = 512
BUNDLES_PER_RADIUS = 16
BUNDLE_ROWS = 512
BLOCK_PAIRS = 1 << 13

_CELL_COLUMNS = ["_cell_x", "_cell_y"]
_NEIGHBOUR_CELLS_SQL = ", ".join(
    f"struct(_cell_x + {dx} AS _cell_x, _cell_y + {dy} AS _cell_y)"
    for dx, dy in itertools.product((-1, 0, 1), repeat=2)
)


def radius_join(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    distance_col: str,
    radius_km: float,
    inclusive: bool = False,
    hot_cell_threshold: int = HOT_CELL_THRESHOLD,
) -> DataFrame:
    """Return one row per pair of left and right rows that are less than ``radius_km`` apart.

    ``on`` maps the left longitude and latitude to the right ones; the sides must not share column
    names. Right rows are replicated to their 3x3 grid neighbourhood and joined on the cell, so pass
    the smaller side as ``right``. Cells with more than ``hot_cell_threshold`` rows are salted on both
    sides, and the pairs of salt buckets are distributed across tasks. Both sides are read more than once.
    """
    left_df, right_df = _add_salted_join_keys(
        left, right, on, radius_km, hot_cell_threshold
    )
    pairs = left_df.join(right_df.hint("merge"), _CELL_COLUMNS).select(
        *left.columns, *right.columns
    )
    return _filter_within_radius(pairs, on, distance_col, radius_km, inclusive)


def sum_within_radius(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    radius_km: float,
    weight: str,
    hot_cell_threshold: int = (HOT_CELL_THRESHOLD),
) -> DataFrame:
    """For each distinct ``left`` position, sum the value columns of right rows under ``radius_km`` away.

    ``weighted_km`` is the sum of their distances times ``weight``. This requires every pairwise
    distance, so each pair of salt buckets is processed as a blockwise distance matrix to avoid
    materializing the point pairs as rows.
    """
    value_cols = [name for name in right.columns if name not in on.values()]
    left_coords = list(on)
    right_coords = list(on.values())

    def aggregate_block(left_arrays: dict, right_arrays: dict) -> list[np.ndarray]:
        dx, dy = (
            (left_arrays[p][:, None] - right_arrays[q]) * km
            for p, q, km in zip(left_coords, right_coords, KM_PER_DEGREE)
        )
        km = np.sqrt(dy * dy + dx * dx)
        in_radius = km < radius_km
        sums = (
            np.broadcast_to(right_arrays[name], in_radius.shape).sum(
                axis=1, where=in_radius
            )
            for name in value_cols
        )
        return [
            *left_arrays.values(),
            *sums,
            np.where(in_radius, km, 0) @ right_arrays[weight],
        ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_sums = []
            for left_arrays, right_arrays in zip(
                _to_field_arrays(batch["_homes"]), _to_field_arrays(batch["_visits"])
            ):
                block_size = BLOCK_PAIRS // len(right_arrays[weight]) + 1
                for start in range(0, len(left_arrays[left_coords[0]]), block_size):
                    block_sums.append(
                        aggregate_block(
                            {
                                axis: left_arrays[axis][start : start + block_size]
                                for axis in left_coords
                            },
                            right_arrays,
                        )
                    )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*block_sums))),
                [*left_coords, *value_cols, "weighted_km"],
            )

    left_df, right_df = _add_salted_join_keys(
        left.select(*on), right, on, radius_km, hot_cell_threshold
    )
    left_df = left_df.groupBy(*_CELL_COLUMNS).agg(
        F.collect_set(F.struct(*on)).alias("_homes")
    )
    right_df = right_df.groupBy(*_CELL_COLUMNS).agg(
        F.collect_list(F.struct(*right.columns)).alias("_visits")
    )
    output_types = {
        **dict.fromkeys(on, "double"),
        **dict(right.select(*value_cols).dtypes),
        "weighted_km": "double",
    }
    partial_sums = left_df.join(right_df.hint("merge"), _CELL_COLUMNS).mapInArrow(
        aggregate_batches, ", ".join(map(" ".join, output_types.items()))
    )
    return partial_sums.groupBy(*on).agg(
        *(F.sum(name).alias(name) for name in (*value_cols, "weighted_km"))
    )


def _to_field_arrays(list_array: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    """Yield each list of structs as a mapping from field name to NumPy array."""
    columns = {
        field.name: list_array.values.field(field.name).to_numpy()
        for field in list_array.type.value_type
    }
    for start, stop in itertools.pairwise(list_array.offsets.to_pylist()):
        yield {name: column[start:stop] for name, column in columns.items()}


def _add_salted_join_keys(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    radius_km: float,
    hot_cell_threshold: int,
) -> tuple[DataFrame, DataFrame]:
    """Repartition both sides by salted cell keys that match each pair within the radius exactly once."""
    left_df = _with_cells(left, tuple(on), radius_km)
    right_df = _with_cells(right, tuple(on.values()), radius_km)
    right_df = right_df.select(
        *right.columns, F.expr(f"inline(array({_NEIGHBOUR_CELLS_SQL}))")
    )

    # Taking the square root on each side keeps the number of salt bucket pairs linear in the row count.
    num_buckets = F.sqrt(F.count("*") / hot_cell_threshold)
    left_salting = Salting(left_df, _CELL_COLUMNS, num_buckets)
    right_salting = Salting(right_df, _CELL_COLUMNS, num_buckets)
    left_df = right_salting.to_every_slice(
        left_salting.to_one_slice(left_df, left.columns, "_home"), "_visit"
    )
    right_df = left_salting.to_every_slice(
        right_salting.to_one_slice(right_df, right.columns, "_visit"), "_home"
    )

    join_keys = dict(
        zip(_CELL_COLUMNS, map(sliced_key, _CELL_COLUMNS, ("_home", "_visit")))
    )
    return repartition_for_compute(
        left_df.withColumns(join_keys), *_CELL_COLUMNS
    ), repartition_for_compute(right_df.withColumns(join_keys), *_CELL_COLUMNS)


def radius_join_summed(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    distance_col: str,
    radii_km: Sequence[float],
    inclusive: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a pre-aggregated :func:`radius_join` for callers that only sum right-side values per radius.

    Right rows are bundled by small grid cell. A bundle that crosses no radius boundary around a left
    point is returned as a single row of sums, which avoids joining dense clusters point by point.
    ``right`` must be unique on position and ``by``, whose columns are grouping keys and are not summed.
    """
    cell_size_km = min(radii_km) / BUNDLES_PER_RADIUS
    # Materialize because salts are hashed from order-dependent sums and lists that a retry could change.
    bundles = materialize(_build_bundles(right, tuple(on.values()), cell_size_km, by))
    candidates = radius_join(
        left, bundles, on, distance_col, max(radii_km) + cell_size_km
    )
    boundary_distance = F.array_min(
        F.array(*(F.abs(F.col(distance_col) - radius) for radius in radii_km))
    )
    crosses_boundary = boundary_distance <= F.col("_spread") + MARGIN
    right_rows = F.when(crosses_boundary, F.col("_members")).otherwise(
        F.array(F.struct(*right.columns))
    )
    pairs = candidates.select(*left.columns, F.inline(right_rows))
    return _filter_within_radius(pairs, on, distance_col, max(radii_km), inclusive)


def _with_cells(
    df: DataFrame, coord_cols: tuple[str, str], radius_km: float
) -> DataFrame:
    cell_indices = [
        F.greatest(F.least(index, F.lit(MAX_CELL_INDEX)), F.lit(-MAX_CELL_INDEX)).cast(
            "int"
        )
        for index in grid_cell(coord_cols, radius_km * (1 + MARGIN))
    ]
    return df.filter(is_finite(*coord_cols)).withColumns(
        dict(zip(_CELL_COLUMNS, cell_indices))
    )


def _build_bundles(
    df: DataFrame, coord_cols: tuple[str, str], cell_size_km: float, by: Sequence[str]
) -> DataFrame:
    """Aggregate rows into bundles with a centre, sums, ``_members`` and a bounding radius ``_spread``."""
    min_coords = tuple(map(F.min, coord_cols))
    max_coords = tuple(map(F.max, coord_cols))
    agg_exprs = {name: F.sum(name) for name in df.columns if name not in by}
    agg_exprs.update(
        zip(
            coord_cols,
            (low + (high - low) / 2 for low, high in zip(min_coords, max_coords)),
        )
    )
    cells_df = df.filter(is_finite(*coord_cols)).withColumns(
        dict(zip(_CELL_COLUMNS, grid_cell(coord_cols, cell_size_km)))
    )
    return (
        Salting.by_size(cells_df, [*by, *_CELL_COLUMNS], BUNDLE_ROWS)
        .to_one_slice(cells_df, coord_cols)
        .groupBy(*by, *_CELL_COLUMNS, "_slice")
        .agg(
            *(column.alias(name) for name, column in agg_exprs.items()),
            (planar_distance_km(min_coords, max_coords) / 2).alias("_spread"),
            F.collect_list(F.struct(*df.columns)).alias("_members"),
        )
        .drop(*_CELL_COLUMNS, "_slice")
    )


def _filter_within_radius(
    pairs: DataFrame,
    on: Mapping[str, str],
    distance_col: str,
    radius_km: float,
    inclusive: bool,
) -> DataFrame:
    distance_km = planar_distance_km(tuple(on), tuple(on.values()))
    return pairs.filter(
        distance_km <= radius_km if inclusive else distance_km < radius_km
    ).withColumn(distance_col, distance_km)
