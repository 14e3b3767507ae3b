"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only a sample of about one in seven suffixes is ranked in advance. For any two positions there is a
shift below ``PERIOD`` that maps both into the sample, so suffixes that share their first ``PERIOD``
bytes can be ordered by comparing two ranks, however long their common prefix is. The suffix array is
produced one bucket at a time and is never fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from railgap.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    slice_by_weight,
    counts_to_offsets,
)

# A difference cover: every residue modulo the period is the difference of two of its elements.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SUFFIXES = 1 << 16


def _build_shift_table() -> np.ndarray:
    """Return, for each pair of positions modulo the period, the smallest shift that maps both into the cover."""
    in_cover = np.isin(
        np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
    )
    return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)


class _PartialSuffixOrder:
    """Partially sorted suffixes, grouped by equal keys. ``first`` marks the start of each group."""

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray):
        key_order = np.argsort(keys)
        self.suffixes = suffixes[key_order]
        self.first = run_start_mask(keys[key_order])
        self.tied = np.flatnonzero(_is_tied(self.first))

    def refine(self, keys: np.ndarray) -> None:
        """Break ties within each group using ``keys``, which holds one sort key per index in ``tied``."""
        is_group_start = self.first[self.tied]
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(keys) + 1, bool)
        needs_split[group_ids[run_start_mask(keys) & ~is_group_start]] = True
        active_idx = np.flatnonzero(needs_split[group_ids])
        keys = keys[active_idx]
        positions = self.tied[active_idx]
        key_order = np.argsort(keys)
        order = key_order[
            np.sort(group_ids[active_idx][key_order] << 32 | np.arange(len(keys)))
            & 0xFFFFFFFF
        ]
        self.suffixes[positions] = self.suffixes[positions[order]]
        self.first[positions] |= run_start_mask(keys[order])
        self.tied = self.tied[_is_tied(self.first[self.tied])]


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))


class SuffixSorter:
    """Sorts any subset of the suffixes of the byte array ``data``."""

    def __init__(self, data: np.ndarray):
        self._words = sliding_uint64(data, beyond=PERIOD)
        sample = np.add.outer(np.arange(0, len(data), PERIOD), DIFFERENCE_COVER).ravel()
        order = self._by_first_period(sample[sample < len(data)])
        # Ranks decrease past the end of the data, so a suffix sorts before any longer suffix it is a prefix of.
        self._ranks = np.arange(len(data) - 1, -PERIOD - 1, -1, dtype=np.int32)
        active_idx = np.arange(len(order.suffixes))
        depth = PERIOD
        while len(active_idx):
            self._ranks[order.suffixes[active_idx]] = np.maximum.accumulate(
                active_idx * order.first[active_idx]
            )
            active_idx = order.tied
            order.refine(self._ranks[order.suffixes[active_idx] + depth])
            depth *= 2

    def buckets(
        self, suffixes: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the sorted suffixes in buckets of about ``size``, range-partitioned by their first two bytes."""
        prefixes = self._words[suffixes].astype(np.uint16).byteswap()
        suffixes = suffixes[np.argsort(prefixes, kind="stable")]
        counts = np.bincount(prefixes)
        offsets = counts_to_offsets(counts)
        shift_table = _build_shift_table()
        rng = np.random.default_rng(0)
        for prefix_range in slice_by_weight(counts, size):
            order = self._by_first_period(
                suffixes[offsets[prefix_range.start] : offsets[prefix_range.stop]]
            )
            while len(order.tied):
                # The shift depends on the pair being compared, so run one quicksort step across all groups.
                tied_suffixes = order.suffixes[order.tied]
                group_starts = np.flatnonzero(order.first[order.tied])
                group_sizes = np.diff(group_starts, append=len(tied_suffixes))
                pivots = np.repeat(
                    tied_suffixes[group_starts + rng.integers(group_sizes)], group_sizes
                )
                shift = shift_table[tied_suffixes % PERIOD, pivots % PERIOD]
                order.refine(
                    np.sign(
                        self._ranks[tied_suffixes + shift] - self._ranks[pivots + shift]
                    )
                )
            yield order.suffixes

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of the suffix pairs that share their first ``length`` bytes (``length >= 8``)."""
        match_idx = np.flatnonzero(
            self._words[left + length - 8] == self._words[right + length - 8]
        )
        for depth in range(0, length - 8, 8):
            match_idx = match_idx[
                self._words[left[match_idx] + depth]
                == self._words[right[match_idx] + depth]
            ]
        return match_idx

    def _by_first_period(self, suffixes: np.ndarray) -> _PartialSuffixOrder:
        order = _PartialSuffixOrder(suffixes, self._words[suffixes].byteswap())
        for depth in range(8, PERIOD, 8):
            order.refine(self._words[order.suffixes[order.tied] + depth].byteswap())
        return order
