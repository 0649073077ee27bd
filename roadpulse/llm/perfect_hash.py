"""A minimal perfect hash function over one bucket of digests (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array. Those without a collision set their bit, and the rest retry at the next, smaller
level. A key's slot is the number of set bits before its own, so n keys fill slots 0 to n - 1 at about 3.3 bits each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roadpulse.llm.arrays import lengths_to_offsets, splitmix64_mix

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Concatenated per-level bit arrays of the given ``widths``. Keys are the rows of an unsigned integer matrix."""

    widths: Sequence[int]
    bits: bytes

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            width = _BITS_PER_KEY * len(keys)
            positions = _hash_to_position(keys, len(levels), width)
            levels.append(np.bincount(positions, minlength=width) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels)).tobytes() if levels else b"",
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set gets -1 or another key's slot."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = lengths_to_offsets(bits)
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, width) in enumerate(
            zip(lengths_to_offsets(self.widths), self.widths)
        ):
            positions = start + _hash_to_position(keys[pending], level, width)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending = pending[~found]
        return slots


def _hash_to_position(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    hashes = splitmix64_mix(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        hashes = splitmix64_mix(hashes ^ word)
    return (hashes % np.uint64(width)).astype(np.int64)
