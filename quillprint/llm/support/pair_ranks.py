"""Vectorized lookup of BPE merge ranks for symbol pairs."""

import numpy as np

NO_MERGE = np.iinfo(np.int32).max

_EMPTY_SLOT = -1
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairRankTable:
    """Linear-probing hash table with a load factor of at most 0.5. Symbols are int64 and >= 0."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        keys = left << 32 | right
        self.bits = len(keys).bit_length() + 1
        home_slots = self._homes(keys)
        indices = np.arange(len(keys))
        order = np.argsort(home_slots, kind="stable")
        # Insert keys in home slot order. On a collision, use the slot after the previous key's.
        slots = np.maximum.accumulate(home_slots[order] - indices) + indices
        size = slots.max(initial=1 << self.bits) + 2
        self.keys = np.full(size, _EMPTY_SLOT)
        self.ranks = np.full(size, NO_MERGE, np.int32)
        self.keys[slots], self.ranks[slots] = keys[order], ranks[order]

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE`` if it is not in the table."""
        keys = left << 32 | right
        slots = self._homes(keys)
        collisions = np.flatnonzero(self._holds_another(slots, keys))
        while len(collisions):
            slots[collisions] += 1
            collisions = collisions[
                self._holds_another(slots[collisions], keys[collisions])
            ]
        return self.ranks[slots].astype(np.int64)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def _holds_another(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self.keys[slots]
        return (stored_keys != keys) & (stored_keys != _EMPTY_SLOT)
