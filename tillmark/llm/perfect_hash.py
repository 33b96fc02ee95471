"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., ESA 2009)."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillmark.llm.hashing import GOLDEN_GAMMA, mix64


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


class PerfectHash:
    """Map `n` distinct keys to slots 0 through `n - 1`, with no gaps and no probing.

    Each key is hashed to a bucket. A multi-key bucket stores a displacement that maps all of its keys to free slots.
    A single-key bucket stores one of the remaining slots directly, encoded as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        hashes = _hashes(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._displacements = np.zeros(len(keys), np.int64)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets, minlength=len(keys))[buckets]
        occupied = np.zeros(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == size)
            self._place(
                hashes[key_indices[np.argsort(buckets[key_indices])]].reshape(-1, size),
                occupied,
            )
        self._displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
        self._indexes = np.argsort(self.slots(keys))
        self._keys = pa.array(keys, pa.large_binary()).take(self._indexes)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._displacements)).astype(np.intp)

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return self._buckets(
            mix64(hashes + displacements.astype(np.uint64) * GOLDEN_GAMMA)
        )

    def _place(self, pending_hashes: np.ndarray, occupied: np.ndarray) -> None:
        """Try successive displacements until all buckets of one size are placed. The first key wins slot collisions."""
        for displacement in count():
            if not len(pending_hashes):
                return
            slots = self._displaced(pending_hashes, np.array([displacement]))
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            can_place = (
                is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            occupied[slots[can_place]] = True
            self._displacements[self._buckets(pending_hashes[can_place, 0])] = (
                displacement
            )
            pending_hashes = pending_hashes[~can_place]

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot."""
        hashes = _hashes(keys)
        displacements = self._displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def indexes(self, strings: list[bytes]) -> np.ndarray:
        """Return each string's index in the original key list, or -1 if it is not a key."""
        slots = self.slots(strings)
        is_key = pc.equal(self._keys.take(slots), pa.array(strings, pa.large_binary()))
        return np.where(is_key.to_numpy(zero_copy_only=False), self._indexes[slots], -1)
