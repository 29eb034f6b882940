"""A minimal perfect hash over a fixed set of byte strings, built with hash-and-displace."""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quillprint.llm.support.arrays import extend_hash, lengths_to_offsets

MISSING = -1

_KEYS_PER_BUCKET = 2
_PROBE_BATCH_SIZE = 64


class PerfectHash:
    """Maps n keys to exactly n slots without collisions, so a lookup takes a single probe.

    Keys are hashed into small buckets. In descending order of size, each bucket is assigned the
    first displacement that maps all of its keys to free slots. Single-key buckets store one of the
    remaining slots directly.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_strings(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("There must be keys, and they must have distinct hashes.")
        self.keys = pa.array(keys, pa.binary())
        self.displacements = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int64)

        buckets = self._buckets(hashes)
        sizes = np.bincount(buckets, minlength=len(self.displacements))
        grouped_hashes = hashes[np.argsort(buckets)]
        offsets = lengths_to_offsets(sizes)
        is_free = np.ones(len(keys), bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            bucket_hashes = grouped_hashes[offsets[bucket] : offsets[bucket + 1]]
            self.displacements[bucket] = self._place(bucket_hashes, is_free)
        self.displacements[sizes == 1] = ~np.flatnonzero(is_free)
        self.key_in_slot = np.argsort(self.slots(keys))

    def slots(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each string. Strings that are not keys map to an arbitrary slot."""
        hashes = _hash_strings(strings)
        displacements = self.displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def find(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return each string's index in ``keys``, or ``MISSING`` if it is not a key."""
        candidates = self.key_in_slot[self.slots(strings)]
        is_key = pc.equal(self.keys.take(candidates), pa.array(strings, pa.binary()))
        return np.where(is_key.to_numpy(zero_copy_only=False), candidates, MISSING)

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        for batch_start in itertools.count(0, _PROBE_BATCH_SIZE):
            candidates = np.arange(batch_start, batch_start + _PROBE_BATCH_SIZE)[
                :, None
            ]
            slots = np.sort(
                self._displaced(np.tile(hashes, (len(candidates), 1)), candidates)
            )
            is_valid = is_free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(
                axis=1
            )
            if is_valid.any():
                is_free[slots[is_valid.argmax()]] = False
                return batch_start + is_valid.argmax()

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self.displacements))).view(np.int64)

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        rehashed = extend_hash(hashes, displacements.view(np.uint64))
        return (rehashed % np.uint64(len(self.keys))).view(np.int64)


def _hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))
