"""Minimal perfect hashing for 128-bit keys, using about three bits per key.

Each level is a bit array. Collision-free keys set their bit, and colliding keys move to the next
level. A key's slot is its rank, the number of set bits before its own (Limasset et al., 2017).
"""

from collections.abc import Sequence

import numpy as np

from starsift.llm.batches import lengths_to_offsets, splitmix64

BITS_PER_KEY_AND_LEVEL = 2

_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)], np.uint8)


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = splitmix64(splitmix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps n keys, each a row of two uint64 values, to unique slots in 0 .. n - 1."""

    def __init__(self, level_sizes: Sequence[int], bits: bytes):
        self.level_sizes = list(level_sizes)
        self.bits = bits
        self._bytes = np.frombuffer(bits, np.uint8)
        self._set_before = lengths_to_offsets(_POPCOUNT_TABLE[self._bytes])

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash for ``keys``, which must be distinct."""
        sizes, bits = [], b""
        while len(keys):
            size = 8 * (BITS_PER_KEY_AND_LEVEL * len(keys) // 8 + 1)
            positions = _hash_positions(keys, len(sizes), size)
            collision_free = np.bincount(positions, minlength=size) == 1
            sizes.append(size)
            bits += np.packbits(collision_free, bitorder="little").tobytes()
            keys = keys[~collision_free[positions]]
        return cls(sizes, bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending, level_start = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            byte, bit = np.divmod(
                level_start + _hash_positions(keys[pending], level, size), 8
            )
            is_set = (self._bytes[byte] >> bit) & 1 == 1
            rank = (
                self._set_before[byte]
                + _POPCOUNT_TABLE[self._bytes[byte] & ((1 << bit) - 1)]
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return slots
