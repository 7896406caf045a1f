"""A minimal perfect hash over SHA-256 digests, implemented as a cascade of bitmaps (Limasset et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.words import mix

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct digests to slots 0 to n - 1, using about 3.3 bits per digest.

    Each level hashes the remaining digests into a bitmap and sets the bits hit by exactly one
    digest; colliding digests move to the next level. A digest's slot is the number of set bits
    before its own. Digests are rows of four 64-bit words.
    """

    levels: list[bytes]

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        levels = []
        while len(digests):
            num_bits = 64 * (_BITS_PER_KEY * len(digests) // 64 + 1)
            positions = _hash_positions(digests, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique).tobytes())
            digests = digests[~is_unique[positions]]
        return cls(levels)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot. A digest outside the original key set gets -1 or another digest's slot."""
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        slot_offset = 0
        for level, bitmap in enumerate(self.levels):
            bits = np.unpackbits(np.frombuffer(bitmap, np.uint8))
            ranks = np.cumsum(bits, dtype=np.int64)
            positions = _hash_positions(digests[pending], level, len(bits))
            is_hit = bits[positions] == 1
            slots[pending[is_hit]] = slot_offset + ranks[positions[is_hit]] - 1
            pending = pending[~is_hit]
            slot_offset = slot_offset + ranks[-1]
        return slots


def _hash_positions(digests: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    state = np.full(len(digests), level, np.uint64)
    for word in digests.T:
        state = mix(state + word)
    return (state % np.uint64(num_bits)).astype(np.int64)
