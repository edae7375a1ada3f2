"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.strings import GOLDEN_GAMMA, hash_strings, mix64


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1, so each lookup needs a single probe.

    Keys are hashed into n buckets. A bucket with multiple keys stores a displacement that maps all
    of them to free slots. A single-key bucket stores the bitwise complement of a remaining slot.
    """

    def __init__(self, keys: pa.Array) -> None:
        if not len(keys) or len(keys.unique()) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._size = len(keys)
        for self._seed in count():
            hashes = hash_strings(keys, self._seed)
            if len(np.unique(hashes)) == self._size:
                break
        self._keys = keys.cast(pa.large_binary())
        self._displacements = self._displace(hashes)
        self._key_at = np.argsort(self.slots(keys))

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string. Unknown strings map to an arbitrary slot."""
        hashes = hash_strings(strings, self._seed)
        displacements = self._displacements[hashes % self._size]
        return np.where(
            displacements < 0, ~displacements, self._land(hashes, displacements)
        )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string in the keys, or -1 if it is not found."""
        key_indices = self._key_at[self.slots(strings)]
        is_key = pc.equal(self._keys.take(key_indices), strings.cast(pa.large_binary()))
        return np.where(is_key.to_numpy(zero_copy_only=False), key_indices, -1)

    def _land(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        displaced_hashes = mix64(
            hashes + displacements.astype(np.uint64) * GOLDEN_GAMMA
        )
        return (displaced_hashes % self._size).astype(np.int64)

    def _displace(self, hashes: np.ndarray) -> np.ndarray:
        """Find each bucket's displacement, largest buckets first, batching those of equal size."""
        hashes = hashes[np.argsort(hashes % self._size)]
        bucket_sizes = np.bincount(
            (hashes % self._size).astype(np.int64), minlength=self._size
        )
        bucket_offsets = np.cumsum(bucket_sizes) - bucket_sizes
        displacements = np.zeros(self._size, np.int32)
        is_occupied = np.zeros(self._size, bool)
        for size in range(bucket_sizes.max(), 1, -1):
            pending_buckets = np.flatnonzero(bucket_sizes == size)
            while len(pending_buckets):
                displacements[pending_buckets] += 1
                bucket_hashes = hashes[
                    bucket_offsets[pending_buckets, None] + np.arange(size)
                ]
                slots = self._land(bucket_hashes, displacements[pending_buckets, None])
                keys_per_slot = (
                    np.bincount(slots.ravel(), minlength=self._size) + is_occupied
                )
                is_collision_free = (keys_per_slot[slots] == 1).all(axis=1)
                is_occupied[slots[is_collision_free]] = True
                pending_buckets = pending_buckets[~is_collision_free]
        displacements[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
        return displacements
