"""A canonical, length-limited Huffman code for token ids.

Each document's codes are packed most significant bit first and padded to a byte boundary. A
*checkpoint* records the bit offset of every ``block_ids``-th id, so blocks decode independently.
Decoding is vectorized across all blocks in a batch, with one table lookup per id.
"""

from functools import cached_property

import numpy as np

from railgap.llm.arrays import split_rows, counts_to_offsets, find_runs

# A code must fit in a single byte-aligned 32-bit read.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be from 1 to {MAX_CODE_BITS}, and enough for {len(used_ids)} ids"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths. Codes are ordered by length, then by id."""

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = lengths.astype(np.int64)
        self.block_ids = block_ids
        self.width = int(lengths.max(initial=1))
        self._ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        self._table_rows = 1 << (self.width - self.lengths[self._ids])
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        self._top_aligned[self._ids] = counts_to_offsets(self._table_rows)[:-1].view(
            np.uint64
        ) << (64 - self.width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each ``width``-bit pattern to ``id << 5 | length`` of its first code."""
        entries = np.repeat(self._ids << 5 | self.lengths[self._ids], self._table_rows)
        return np.pad(entries, (0, (1 << self.width) - len(entries))).astype(np.uint32)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[tuple, tuple]:
        """Encode ragged ``ids`` and return the payload bytes and checkpoints as two ragged arrays."""
        ids, sizes = ids.astype(np.intp), np.diff(offsets)
        bit_offsets = counts_to_offsets(self.lengths.take(ids))
        byte_offsets = counts_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        bit_positions = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - bit_offsets[offsets])[:-1], sizes
        )

        word_idx = bit_positions >> 5
        run_starts, run_lengths = find_runs(word_idx)
        code_cumsum = np.cumsum(
            self._top_aligned.take(ids) >> (bit_positions & 31).view(np.uint64)
        )
        packed = np.diff(
            code_cumsum[run_starts + run_lengths - 1], prepend=np.uint64(0)
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_idx[run_starts]] = packed >> 32
        words[word_idx[run_starts] + 1] |= packed.astype(np.uint32)

        rows, block_starts, _ = split_rows(sizes, self.block_ids)
        checkpoints = (
            bit_offsets[offsets[rows] + block_starts] - bit_offsets[offsets[rows]]
        )
        payload = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return (payload, byte_offsets), (
            checkpoints,
            counts_to_offsets(-(-sizes // self.block_ids)),
        )

    def decode(
        self, data: np.ndarray, bit_positions: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks of ``data`` that start at ``bit_positions`` and contain ``sizes`` ids."""
        max_size = int(sizes.max(initial=0))
        padded = np.concatenate([data, np.zeros(4 * max_size + 4, np.uint8)])
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        decoded = np.empty((max_size, len(sizes)), np.uint32)
        bit_positions = bit_positions.astype(np.int64)
        for entries in decoded:
            bits = lookahead.take(bit_positions >> 3) << (bit_positions & 7).astype(
                np.uint32
            )
            entries[:] = self._table.take(bits >> (32 - self.width))
            bit_positions += entries & 31
        return decoded.T[np.arange(max_size) < sizes[:, None]] >> 5
