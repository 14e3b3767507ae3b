"""Minimal perfect hashing of digests, using about three bits per key.

Keys are hashed into a bit array, and colliding keys fall through to the next, smaller level. A key's
slot is the rank of its bit (Limasset et al., "Fast and scalable minimal perfect hashing", 2017).
"""

from typing import NamedTuple

import numpy as np

from railgap.llm.arrays import counts_to_offsets, mix64

BITS_PER_KEY = 2


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        state = mix64(state) ^ word
    return (mix64(state) % np.uint64(size)).astype(np.int64)


class PerfectHash(NamedTuple):
    """Maps ``n`` distinct keys, each a row of unsigned 64-bit words, onto the slots ``0 .. n - 1``."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = 64 * -(-BITS_PER_KEY * len(keys) // 64)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            if not levels[-1].any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
            keys = keys[~levels[-1][positions]]
        packed = (np.packbits(level, bitorder="little").tobytes() for level in levels)
        return cls([len(level) for level in levels], b"".join(packed))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set gets an arbitrary slot or -1."""
        bits = np.frombuffer(self.bits, np.uint8)
        ranks = counts_to_offsets(np.bitwise_count(bits))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            byte, bit = np.divmod(
                level_offset + _hash_positions(keys[pending], level, size), 8
            )
            is_set = (bits[byte] >> bit) & 1 == 1
            slots[pending[is_set]] = (
                ranks[byte] + np.bitwise_count(bits[byte] & (1 << bit) - 1)
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots
