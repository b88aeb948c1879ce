"""Minimal perfect hashing of a fixed set of 128-bit keys, vectorized with NumPy."""

from __future__ import annotations

import numpy as np

#: Slots per key on each level; more slots mean fewer levels.
SPREAD = 1.5


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A slot in [0, size) for each key, different on every level."""
    h = keys[:, 0] ^ (keys[:, 1] * np.uint64(2 * level + 1))
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (h ^ (h >> np.uint64(29))) % np.uint64(size)


class PerfectHash:
    """Gives n distinct keys the numbers 0 to n - 1 in about three bits a key.

    On each level every key left picks a slot.  A key alone in its slot stays there and is numbered by
    the occupied slots before it; the others go on to the next level.
    """

    def __init__(self, levels: list[bytes], sizes: list[int]) -> None:
        self.levels, self.sizes = levels, sizes
        self.bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(levels, sizes)]
        before = np.cumsum([0, *(int(b.sum()) for b in self.bits)])
        self.ranks = [np.cumsum(b, dtype=np.int64) - 1 + n for b, n in zip(self.bits, before)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct rows of two unsigned 64-bit numbers."""
        levels, sizes = [], []
        while len(keys):
            size = int(len(keys) * SPREAD) + 1
            slots = _slots(keys, len(levels), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            sizes.append(size)
            keys = keys[~alone[slots]]
        return cls(levels, sizes)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys outside the set."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.bits, self.ranks)):
            slots = _slots(keys[left], level, len(bits)).astype(np.int64)
            here = bits[slots] == 1
            found[left[here]] = ranks[slots[here]]
            left = left[~here]
        return found
