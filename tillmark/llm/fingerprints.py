"""Document fingerprints from content-defined chunks, with normalised chunking (Xia et al., USENIX ATC 2016).

A gear hash of the last 32 bytes determines chunk boundaries, so an edit only changes nearby chunks, however far it
shifts the remaining text. A stricter threshold before the target size and a looser one after it keep sizes uniform.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from xxhash import xxh3_64_intdigest

from tillmark.llm import ragged
from tillmark.llm.batches import computed
from tillmark.llm.hashing import GOLDEN_GAMMA, random_uint64s
from tillmark.llm.texts import text_of

# A fingerprint is an array of these records, one per distinct chunk, sorted by digest.
CHUNK_DTYPE = np.dtype([("digest", ">u8"), ("length", ">u2")])

_WINDOW_BYTES = 32
GEAR_TABLE = (random_uint64s(256, 3) >> 32).astype(np.uint32)
# The boundary probability is divided by this factor before the target size and multiplied by it afterwards.
_NORMALIZATION_LEVEL = 2


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum (`least`), target (`usual`) and maximum (`most`) chunk sizes in UTF-8 bytes.

    The defaults are tuned for prose, where a single shared sentence should be detectable.
    """

    least: int = 12
    usual: int = 48
    most: int = 256

    def __post_init__(self) -> None:
        if (
            not 1 <= self.least <= self.usual <= self.most < 1 << 16
            or self.usual <= _NORMALIZATION_LEVEL
        ):
            raise ValueError(
                "chunk sizes must rise from least to usual (3 or more) to most (below 65,536)"
            )

    def chunks(self, texts: list[bytes]) -> Iterator[list[bytes]]:
        """Yield the chunks of each text, in order."""
        padding = bytes(_WINDOW_BYTES)
        data = padding + padding.join(texts)
        hashes = GEAR_TABLE[np.frombuffer(data, np.uint8)]
        for level in range(_WINDOW_BYTES.bit_length() - 1):
            hashes[1 << level :] += hashes[: -(1 << level)] << (1 << level)
        base_threshold = (1 << 32) // self.usual
        find_strict = (hashes < base_threshold // _NORMALIZATION_LEVEL).tobytes().find
        find_loose = (hashes < base_threshold * _NORMALIZATION_LEVEL).tobytes().find
        min_size = self.least
        target_size = self.usual
        max_size = self.most
        end = 0
        for text in texts:
            start = end + _WINDOW_BYTES
            end, chunks = start + len(text), []
            while start < end:
                boundary = find_strict(1, start + min_size - 1, start + target_size) + 1
                boundary = min(
                    boundary
                    or find_loose(1, start + target_size, start + max_size) + 1
                    or start + max_size,
                    end,
                )
                chunks.append(data[start:boundary])
                start = boundary
            yield chunks


def fingerprint(
    text: Column | str, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return the full text's distinct chunk digests and lengths as binary. Null or empty text gives an empty value.

    Identical texts have identical fingerprints, regardless of the other rows in the batch.
    """
    return computed(partial(_compute_digest_sets, chunking), "binary", text_of(text))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the length-weighted fraction (0 to 1) of the `query` fingerprint's chunks that are also in `reference`.

    Null fingerprints are treated as empty. An empty `query` scores 1 if `reference` is also empty, and 0 otherwise.
    """
    return computed(
        _compute_containment,
        "double",
        *(coalesce(column, lit(b"")) for column in (query, reference))
    )


def compare_texts(
    text: Column | str,
    *others: Column | str,
    chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Compute a struct of all texts' `fingerprints` and the `containments` of `text` in `others`, in one pass."""

    def compare_batch(*texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        query, *references = (
            _compute_digest_sets(chunking, column) for column in texts
        )
        return _zip_columns([query, *references]), _zip_columns(
            [pa.array(_compute_containment(query, ref)) for ref in references]
        )

    return computed(
        compare_batch,
        "fingerprints array<binary>, containments array<double>",
        *map(text_of, (text, *others))
    )


def _zip_columns(columns: list[pa.Array]) -> pa.Array:
    num_rows = len(columns[0])
    row_major_indices = (
        np.arange(len(columns) * num_rows).reshape(len(columns), num_rows).T.ravel()
    )
    return ragged.to_lists(
        pa.concat_arrays(columns).take(row_major_indices),
        np.arange(num_rows + 1) * len(columns),
    )


def _compute_digest_sets(chunking: ChunkingConfig, texts: pa.Array) -> pa.Array:
    chunk_sets = [
        set(chunks)
        for chunks in chunking.chunks(texts.cast(pa.large_binary()).to_pylist())
    ]
    chunks = [chunk for chunk_set in chunk_sets for chunk in chunk_set]
    digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(chunks))
    offsets = ragged.lengths_to_offsets(list(map(len, chunk_sets)))
    order = np.concatenate(
        [
            start + digests[start:end].argsort()
            for start, end in pairwise(offsets.tolist())
        ]
    )
    records = np.empty(len(chunks), CHUNK_DTYPE)
    records["digest"], records["length"] = (
        digests[order],
        np.fromiter(map(len, chunks), int, len(chunks))[order],
    )
    return ragged.to_binary(records, offsets)


def _compute_containment(parts: pa.Array, wholes: pa.Array) -> np.ndarray:
    def decode_fingerprints(
        fingerprints: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = ragged.from_binary(fingerprints)
        records = data.view(CHUNK_DTYPE)
        offsets = offsets // CHUNK_DTYPE.itemsize
        row_scoped_keys = (
            records["digest"]
            + ragged.segment_ids(offsets).astype(np.uint64) * GOLDEN_GAMMA
        )
        return row_scoped_keys, records["length"].astype(np.int64), offsets

    (query_keys, lengths, offsets), (ref_keys, _, ref_offsets) = decode_fingerprints(
        parts
    ), decode_fingerprints(wholes)
    shared_bytes = ragged.segment_sums(
        lengths * np.isin(query_keys, ref_keys, assume_unique=True), offsets
    )
    total_bytes = ragged.segment_sums(lengths, offsets)
    return np.where(
        total_bytes > 0,
        shared_bytes / np.maximum(total_bytes, 1),
        np.diff(ref_offsets) == 0,
    )
