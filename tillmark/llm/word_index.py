"""Exact index lookup in a fixed vocabulary. Arrow's `index_in` would rehash the whole vocabulary for every slice."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm import ragged
from tillmark.llm.hashing import mix64

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordIndex:
    """A hash table of distinct `words`, one per slot. The few that collide fall back to an Arrow lookup."""

    def __init__(self, words: pa.Array):
        self._words = words.cast(pa.large_binary())
        self._table = np.full(8 << len(words).bit_length(), -1, np.int32)
        slots = self._slots(words)
        indices = np.arange(len(words))
        self._table[slots] = indices
        self._crowded_out = np.flatnonzero(self._table[slots] != indices)

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Hash each word to a slot using its length and its first and last eight bytes."""
        data, offsets = ragged.from_binary(words)
        uint64_windows = np.ndarray(
            len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
        )
        lengths = np.diff(offsets)
        num_bytes = np.minimum(lengths, 8)
        prefix = uint64_windows[offsets[:-1]] & _LOW_BYTE_MASKS[num_bytes]
        suffix = uint64_windows[offsets[1:] - num_bytes] & _LOW_BYTE_MASKS[num_bytes]
        return (
            mix64(mix64(prefix) + suffix + lengths.astype(np.uint64))
            & (len(self._table) - 1)
        ).astype(np.intp)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is absent."""
        words = words.cast(pa.large_binary())
        indices = self._table[self._slots(words)]
        hits = np.flatnonzero(indices >= 0)
        collisions = hits[
            pc.not_equal(self._words.take(indices[hits]), words.take(hits)).to_numpy(
                zero_copy_only=False
            )
        ]
        overflow_indices = pc.index_in(
            words.take(collisions), value_set=self._words.take(self._crowded_out)
        )
        indices[collisions] = np.append(self._crowded_out, -1)[
            overflow_indices.fill_null(-1).to_numpy()
        ]
        return indices
