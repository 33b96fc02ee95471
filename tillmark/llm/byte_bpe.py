"""Byte-level BPE encoding and decoding with a published rank file.

Text is split into pre-tokens, which are encoded in two stages. A minimal perfect hash looks up exact vocabulary
matches. The rest are merged from their bytes, lowest rank first, using a heap over a linked list, which takes
O(n log n) time even for a multi-megabyte pre-token. Each task caches the result for each distinct word.
"""

import os
from array import array
from base64 import b64decode
from collections.abc import Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillmark.llm import ragged
from tillmark.llm.batches import computed
from tillmark.llm.perfect_hash import PerfectHash
from tillmark.llm.texts import SPACE, text_of

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used with the published rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_SLICE_BYTES = 1 << 21
# Limits for the per-task token ID cache: number of words, and word length in bytes.
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries without the regex. Return the words and per-text word offsets.

    No regex match spans an ASCII letter followed by an ASCII non-letter, or a visible character followed by a space.
    """
    data, offsets = ragged.from_binary(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data - np.uint8(ord("!")) < 94
    # Characters from U+00C0 to U+07FF take two bytes in UTF-8, and none of them is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (
        data[1:] < 0x80
    ) | is_visible[:-1] & (data[1:] == SPACE)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_binary(data, boundaries), np.searchsorted(boundaries, offsets)


class ByteBpe:
    """A byte-level BPE tokenizer that uses ranks as token IDs. Ranks must be contiguous from 0 and cover all bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "ranks must run from 0 without gaps, and include all 256 single bytes"
            )
        self._ranks = dict(ranks)
        self._whole = PerfectHash(tokens)
        self._tokens = pa.array(tokens, pa.large_binary())

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> "ByteBpe":
        """Load a file with one base64 token and its rank per line, by default from the `TOKENIZER_DIR` directory.

        The file is only needed on the driver.
        """
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs. Null or empty text gives an empty array; special tokens are treated as text."""
        return computed(
            partial(self._encode, known={}),
            "array<int>",
            text_of(text),
            slice_bytes=_SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to binary. A null array is treated as empty; a null or unknown ID makes the result null."""
        return computed(
            self._decode,
            "binary",
            coalesce(ids, F.array().cast("array<int>")),
            slice_bytes=_SLICE_BYTES,
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of token `ids` and `decoded` bytes."""
        encode = partial(self._encode, known={})

        def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
            ids = encode(texts)
            return ids, self._decode(ids)

        return computed(
            encode_and_decode,
            "ids array<int>, decoded binary",
            text_of(text),
            slice_bytes=_SLICE_BYTES,
        )

    def _encode(self, texts: pa.Array, known: dict[bytes, bytes]) -> pa.Array:
        """Encode a batch of texts, using `known` as the per-task cache of packed token IDs by word."""
        words, word_offsets = _words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new_words = [word for word in distinct_words if word not in known]
        known.update(zip(new_words, self._resolve(new_words), strict=True))
        data, byte_offsets = ragged.from_binary(
            pa.array([known[word] for word in distinct_words], pa.large_binary())
        )
        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        for word in (
            new_words
            if len(known) > _WORD_CACHE_SIZE
            else [w for w in new_words if len(w) > _MAX_CACHED_WORD_LENGTH]
        ):
            del known[word]
        ids_by_word = ragged.to_lists(data.view(np.int32), byte_offsets // 4).take(
            dict_encoded.indices
        )
        return ragged.to_lists(
            ids_by_word.values, ids_by_word.offsets.take(word_offsets)
        )

    def _resolve(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed token IDs, applying BPE merges to pre-tokens that are not in the vocabulary."""
        pieces_by_word = [_SPLIT_REGEX.findall(word.decode()) for word in words]
        pieces = [
            piece.encode() for word_pieces in pieces_by_word for piece in word_pieces
        ]
        piece_ranks = zip(pieces, self._whole.indexes(pieces).tolist())
        packed_ids = (
            array("i", self._merge(piece) if rank < 0 else [rank])
            for piece, rank in piece_ranks
        )
        return [
            b"".join(islice(packed_ids, len(word_pieces)))
            for word_pieces in pieces_by_word
        ]

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges. Parts are indexed by start offset; a heap entry is stale if its pair's end has changed."""
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(piece[pos : pos + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            right_start = next_start[start]
            if not right_start or next_start[right_start] != end:
                continue
            next_start[start], next_start[right_start], prev_start[end] = end, 0, start
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))
        return [
            get_rank(piece[start:end])
            for start, end in enumerate(next_start[:size])
            if end
        ]

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._tokens))
        data, byte_offsets = ragged.from_binary(
            self._tokens.take(np.where(is_unknown, 0, ids))
        )
        row_indices = pa.array(
            np.arange(len(id_lists)), mask=ragged.segment_sums(is_unknown, offsets) > 0
        )
        return ragged.to_binary(data, byte_offsets[offsets]).take(row_indices)
