"""Content-defined anchors for grouping identical substrings without pairwise comparison.

The *anchor* of a byte window is its minimizer: the smallest hash of the n-grams it contains.
Identical windows have the same anchor, and adjacent windows usually do too.
"""

from typing import NamedTuple

import numpy as np

from railgap.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    run_start_mask,
    split_rows,
    sliding_uint64,
)

# Windows are hashed in chunks that fit in the CPU cache.
CHUNK_SIZE = 1 << 15


class Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``recurring`` flags runs in which the anchor repeats."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    recurring: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        return Runs(*(column[indexer] for column in self))


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Runs:
    """Group the windows within each text of a ragged array into runs of at most ``window_size`` windows.

    Only periodic text produces longer runs. Splitting them yields mostly identical runs, which are
    cheap to process.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - window_size + 1, 0)] = True
    chunks = [
        Runs(*(np.empty(0, dtype) for dtype in (np.uint64, np.int64, np.int64, bool)))
    ]
    for chunk_start in range(0, len(data) - window_size + 1, CHUNK_SIZE):
        hashes, anchors = _compute_hashes_and_minima(
            data[chunk_start : chunk_start + CHUNK_SIZE + window_size - 1], window_size
        )
        is_run_start = (
            run_start_mask(anchors)
            | is_boundary[chunk_start : chunk_start + len(anchors)]
        )
        starts = np.flatnonzero(is_run_start)
        repeat_positions = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
        )
        recurring = np.zeros(len(starts), bool)
        recurring[np.searchsorted(starts, repeat_positions, "right") - 1] = True
        chunks.append(
            Runs(
                anchors[starts],
                chunk_start + starts,
                np.diff(starts, append=len(anchors)),
                recurring,
            )
        )
    runs = Runs(*map(np.concatenate, zip(*chunks)))
    runs = runs.take(
        runs.start + window_size
        <= offsets[np.searchsorted(offsets, runs.start, "right")]
    )
    run_idx, split_offsets, window_counts = split_rows(runs.windows, window_size)
    return Runs(
        runs.anchor[run_idx],
        runs.start[run_idx] + split_offsets,
        window_counts,
        runs.recurring[run_idx],
    )


def _compute_hashes_and_minima(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the n-gram hashes and their sliding-window minima.

    N-grams of up to a third of the window size rarely match by chance but still produce long runs.
    """
    hashes = sliding_uint64(data)[:-7] * GOLDEN_GAMMA
    ngram_size = 8
    while 2 * ngram_size <= window_size // 3:
        combined = hashes[:-ngram_size] >> 29
        combined ^= hashes[:-ngram_size]
        combined *= MIX_MULTIPLIERS[0]
        combined += hashes[ngram_size:]
        hashes, ngram_size = combined, 2 * ngram_size
    minima = hashes
    span, num_ngrams = 1, window_size - ngram_size + 1
    while span < num_ngrams:
        step = min(span, num_ngrams - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return hashes, minima
