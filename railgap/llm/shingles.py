"""Word shingle sets as sorted hash arrays, and size and overlap bounds for a Jaccard threshold."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from railgap.llm.arrays import (
    run_start_mask,
    from_binary,
    counts_to_offsets,
    concat_ranges,
    mix64,
)
from railgap.llm.words import hash_words, is_white_space, lower_ascii

# A token packs a one-byte frequency level (high bits) and a shingle hash (low bits). The sign bit stays clear.
HASH_BITS = 55
NUM_COUNTERS = 1 << 20


class Threshold(NamedTuple):
    """A Jaccard similarity threshold as an exact fraction. Sizes may be scalars, arrays or Spark columns."""

    top: int
    bottom: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def reached(self, overlap, size, other_size):
        return self.bottom * overlap >= self.top * (size + other_size - overlap)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set, which is also the minimum overlap of any match."""
        return -(-self.top * size // self.bottom)

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        return (self.top + self.bottom) * overlap // self.top - size

    def overlap_needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return -(-self.top * (size + other_size) // (self.top + self.bottom))

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length within which matching sets must share a token, under any global ordering."""
        return size - self.smallest_partner(size) + 1


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a ragged array.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    data, offsets = from_binary(texts)
    word_hashes, word_starts = hash_words(
        lower_ascii(data), offsets, ~is_white_space(data)
    )
    counts = np.diff(np.searchsorted(word_starts, offsets))
    padded_offsets = counts_to_offsets(counts + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = word_hashes
    multipliers = mix64(np.arange(shingle_size, dtype=np.uint64)) | 1
    window_hashes = sum(
        padded[i : i - shingle_size] * multiplier
        for i, multiplier in enumerate(multipliers)
    )

    counts = np.maximum(counts - shingle_size + 1, counts > 0)
    shingles = mix64(window_hashes[concat_ranges(padded_offsets[:-1], counts)]) >> (
        64 - HASH_BITS
    )
    offsets = counts_to_offsets(counts)
    is_first = run_start_mask(_sort_rows(shingles, offsets))
    is_first[offsets[:-1][counts > 0]] = True
    unique_idx = np.flatnonzero(is_first)
    return shingles[unique_idx].view(np.int64), np.searchsorted(unique_idx, offsets)


def quantize_frequencies(counters: np.ndarray) -> np.ndarray:
    """Quantize each counter to one byte on a log scale, after subtracting the median as a noise floor."""
    excess = np.maximum(counters - np.median(counters), 0)
    return np.minimum(6 * np.log2(1 + excess), 255).astype(np.uint8)


def sort_by_rarity(
    shingles: np.ndarray, offsets: np.ndarray, frequency_levels: np.ndarray
) -> np.ndarray:
    """Encode a ragged array of shingles as tokens and sort each set in ascending order, rarest first."""
    return _sort_rows(
        frequency_levels.take(shingles & (NUM_COUNTERS - 1)).astype(np.int64)
        << HASH_BITS
        | shingles,
        offsets,
    )


def _sort_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    return values
