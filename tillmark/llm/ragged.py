"""Utilities for ragged arrays stored as flat values and offsets: segment `i` is `values[offsets[i]:offsets[i + 1]]`."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    totals[nonempty_indices] = np.add.reduceat(
        values, offsets[nonempty_indices], dtype=totals.dtype
    )
    return totals


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_lists(values, offsets: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(offsets, values)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and its offsets. Nulls are not supported."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array in which each element holds the raw bytes of one segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
