"""Sparse suffix sorting with hash-based comparisons, and detection of long repeats from the sorted order.

Two suffixes are compared by binary searching for their longest common prefix (LCP) over polynomial prefix hashes,
then comparing the next byte. The sort is a bottom-up merge sort that vectorizes each step's comparisons with numpy.
Correctness never depends on a hash alone: the final order and every reported match are verified against the bytes,
and a collision triggers a retry with another hash base.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillmark.llm.hashing import PrefixHashes, random_uint64s


class HashCollision(Exception):
    """Raised when two different strings have the same hash."""


class Suffixes:
    """The strings `data[start:start + length]`, addressed by index."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self._starts = starts
        self._lengths = lengths
        self._longest = int(lengths.max())
        self._data = np.concatenate([data, np.zeros(self._longest + 1, np.uint8)])
        self._hashes = PrefixHashes(data, base)

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length, computed from hashes and not yet verified."""
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(self._longest.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            is_equal = self._hashes.of(
                left_starts, left_starts + candidate
            ) == self._hashes.of(right_starts, right_starts + candidate)
            lcp = np.where(is_equal, candidate, lcp)
        return lcp

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> None:
        """Raise `HashCollision` unless the first `lcp` bytes of each pair are equal."""
        windows = sliding_window_view(self._data, self._longest + 1)
        mismatches = windows[self._starts[left]] != windows[self._starts[right]]
        mismatches[:, -1] = True
        if (mismatches.argmax(axis=1) < lcp).any():
            raise HashCollision

    def _compare(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return negative, zero or positive where the left suffix is less than, equal to or greater than the right."""

        def get_next_byte(suffixes: np.ndarray) -> np.ndarray:
            return np.where(
                lcp < self._lengths[suffixes],
                self._data[self._starts[suffixes] + lcp],
                np.int16(-1),
            )

        return get_next_byte(left) - get_next_byte(right)

    def sort(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort each bucket. Return the order and each suffix's LCP with its predecessor (-1 at a bucket's start)."""
        sizes = np.diff(offsets)
        bucket_start = np.repeat(offsets[:-1], sizes)
        bucket_end = np.repeat(offsets[1:], sizes)
        order = np.arange(offsets[-1])
        for level in range(int(sizes.max() - 1).bit_length()):
            order = self._merge_runs(order, bucket_start, bucket_end, 1 << level)
        non_first = np.flatnonzero(np.arange(len(order)) > bucket_start)
        lcp = np.full(len(order), -1)
        lcp[non_first] = self.extension(order[non_first - 1], order[non_first])
        self.verify(order[non_first - 1], order[non_first], lcp[non_first])
        if (
            self._compare(order[non_first - 1], order[non_first], lcp[non_first]) > 0
        ).any() or (np.bincount(order) != 1).any():
            raise HashCollision
        return order, lcp

    def _merge_runs(
        self,
        order: np.ndarray,
        bucket_start: np.ndarray,
        bucket_end: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Merge adjacent sorted runs by binary searching for each suffix's insertion point in the other run."""
        positions = np.flatnonzero(bucket_end - bucket_start > width)
        run, rank = np.divmod(positions - bucket_start[positions], width)
        is_second = run % 2
        pair_start = positions - rank - is_second * width
        other_start = np.minimum(
            pair_start + (1 - is_second) * width, bucket_end[positions]
        )
        low = other_start.copy()
        high = np.minimum(other_start + width, bucket_end[positions])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            other = order[middle]
            current = order[positions[active]]
            precedes = (
                self._compare(other, current, self.extension(other, current))
                < is_second[active]
            )
            low[active[precedes]] = middle[precedes] + 1
            high[active[~precedes]] = middle[~precedes]
        merged = order.copy()
        merged[pair_start + rank + low - other_start] = order[positions]
        return merged


def _iter_trie_levels(
    order: np.ndarray, lcp: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Traverse the trie of sorted strings top-down, yielding each level's strings, branch node ids and node depths."""
    while True:
        is_group_start = lcp < 0
        has_siblings = ~(is_group_start & np.append(is_group_start[1:], True))
        order = order[has_siblings]
        lcp = lcp[has_siblings]
        is_group_start = is_group_start[has_siblings]
        if not len(order):
            return
        node_ids = np.cumsum(is_group_start) - 1
        depth = np.minimum.reduceat(
            np.where(is_group_start, lcp.max(), lcp), np.flatnonzero(is_group_start)
        )[node_ids]
        yield order, node_ids, depth
        lcp = np.where(lcp == depth, -1, lcp)


def find_repeats_around_anchors(
    data: np.ndarray,
    bounds: np.ndarray,
    anchor_offsets: np.ndarray,
    bucket_offsets: np.ndarray,
    min_bytes: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeats of at least `min_bytes` extend before and after each fragment's anchor, or 0 if none.

    Fragment `i` is `data[bounds[i]:bounds[i + 1]]`, with its anchor at `anchor_offsets[i]`. It is compared with the
    other fragments in its bucket, aligned on their anchors. Sorting the reversed text before the anchors finds where
    a match can start. Among fragments that match back to that point, those adjacent in suffix order have the longest
    forward match.
    """
    anchors = bounds[:-1] + anchor_offsets
    for base in bases or (int(random_uint64s(1, seed)[0]) | 1 for seed in count()):
        forward = Suffixes(data, anchors, bounds[1:] - anchors, base)
        backward = Suffixes(data[::-1], len(data) - anchors, anchor_offsets, base)
        try:
            return _compute_repeat_extents(forward, backward, bucket_offsets, min_bytes)
        except HashCollision:
            continue
    raise HashCollision


def _compute_repeat_extents(
    forward: Suffixes, backward: Suffixes, bucket_offsets: np.ndarray, min_bytes: int
):
    rank = np.argsort(forward.sort(bucket_offsets)[0])
    before, after = np.zeros((2, len(rank)), np.int64)
    for members, node_ids, depth in _iter_trie_levels(*backward.sort(bucket_offsets)):
        members = members[np.lexsort((rank[members], node_ids))]
        pairs = np.flatnonzero(node_ids[1:] == node_ids[:-1])
        forward_lcp = forward.extension(members[pairs], members[pairs + 1])
        is_long_enough = depth[pairs] + forward_lcp >= min_bytes
        pairs = pairs[is_long_enough]
        forward_lcp = forward_lcp[is_long_enough]
        forward.verify(members[pairs], members[pairs + 1], forward_lcp)
        for side in (members[pairs], members[pairs + 1]):
            before[side] = np.maximum(before[side], depth[pairs])
            after[side] = np.maximum(after[side], forward_lcp)
    return before, after
