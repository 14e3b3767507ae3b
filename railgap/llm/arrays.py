"""NumPy and Arrow helpers for executor-side processing.

A *ragged* array is a flat array with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def split_rows(
    sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split rows into chunks of ``max_size`` elements plus a remainder.

    Return each chunk's row index, offset within the row, and size.
    """
    chunk_counts = -(-sizes // max_size)
    rows = counts_to_row_indices(chunk_counts)
    starts = concat_ranges(0, chunk_counts) * max_size
    return rows, starts, np.minimum(sizes[rows] - starts, max_size)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_weight``. An oversized element gets its own slice."""
    prefix_sums, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``max_bytes`` in ``column``. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def to_contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_binary(
    column: ArrowColumn, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged array of ``dtype``. Nulls become empty rows."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = to_contiguous(column.cast(pa.large_binary()).fill_null(b""))
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def pack_by_target(records: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``(target, records)`` row per target to reduce per-row shuffle overhead."""
    order = np.argsort(targets)
    targets = targets[order].astype(np.int64)
    starts, counts = find_runs(targets)
    return pa.record_batch(
        {
            "target": targets[starts],
            "records": to_binary(records[order], counts_to_offsets(counts)),
        }
    )


PACKED_RECORDS_SCHEMA = "target long, records binary"


def sliding_uint64(data: np.ndarray, dtype: str = "<u8", beyond: int = 0) -> np.ndarray:
    """Read the 8-byte window at each position as an integer, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, dtype, padded, strides=(1,))


def union_edges(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge edges ``a``-``b`` into a union-find forest in place. ``parent`` maps each node to its root."""
    while len(a):
        a, b = parent[a], parent[b]
        roots_differ = a != b
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent[:] = grandparent
