"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

import numpy as np

from railgap.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    counts_to_offsets,
    concat_ranges,
    mix64,
)

WHITE_SPACE = r"\x20\x09-\x0D"
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + between(data, "A", "Z").view(np.uint8) * np.uint8(32)


def hash_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and start offset of each run of ``word_mask`` bytes. Runs never span texts."""
    is_start = word_mask.copy()
    is_end = word_mask.copy()
    is_start[1:] &= ~word_mask[:-1]
    is_end[:-1] &= ~word_mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(data))]
    is_start[boundaries], is_end[boundaries - 1] = (
        word_mask[boundaries],
        word_mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    lengths = np.flatnonzero(is_end) + 1 - starts

    windows = sliding_uint64(data)
    hashes = mix64(
        windows[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        windows[starts[word_idx] + chunk_offsets]
        & PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    prefix_sums = np.cumsum(
        mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA)
    )[counts_to_offsets(n_extra_chunks)[1:] - 1]
    hashes[long_words] += np.diff(prefix_sums, prepend=np.uint64(0))
    return hashes, starts
