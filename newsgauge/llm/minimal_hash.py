"""A minimal perfect hash over 128-bit keys, built and probed with array operations.

Keys are hashed into the slots of a level; those alone in their slot are placed,
the others go on to the next level.  A key's index is the number of placed slots
before its own.  Unknown keys may get an index too, so callers compare a
fingerprint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLOTS_PER_KEY = 1.6
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _M1
    values = (values ^ (values >> np.uint64(27))) * _M2
    return values ^ (values >> np.uint64(31))


def _slots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return (mixed(mixed(high + seed) ^ low) % np.uint64(size)).astype(np.int64)


@dataclass
class MinimalHash:
    """Bits of each level, packed, with the number of slots per level."""

    sizes: list[int]
    bits: list[bytes]

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> MinimalHash:
        """Place distinct keys, given as two arrays of 64-bit halves."""
        sizes, bits = [], []
        while len(high):
            size = int(len(high) * SLOTS_PER_KEY) + 8
            slots = _slots(high, low, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            bits.append(np.packbits(alone).tobytes())
            left = ~alone[slots]
            high, low = high[left], low[left]
        return cls(sizes, bits)

    def lookup(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Index of every key, -1 for keys that no level holds."""
        found = np.full(len(high), -1, dtype=np.int64)
        left, before = np.arange(len(high)), 0
        for level, (size, packed) in enumerate(zip(self.sizes, self.bits, strict=True)):
            placed = np.unpackbits(np.frombuffer(packed, np.uint8), count=size)
            rank = np.cumsum(placed, dtype=np.int64)
            slots = _slots(high[left], low[left], level, size)
            here = placed[slots] == 1
            found[left[here]] = before + rank[slots[here]] - 1
            left, before = left[~here], before + int(rank[-1])
        return found
