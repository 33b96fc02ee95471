"""Text normalization, hashing and tokenization helpers shared by the operators."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, sha2, substring, unhex

from tillmark.llm import ragged
from tillmark.llm.hashing import PrefixHashes, mix64

SPACE = ord(" ")


def text_of(column: Column | str) -> Column:
    """Sanitize a text column for the operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_hash_key(column: Column | str) -> Column:
    """Return the first 128 bits of a text's SHA-256. This key deduplicates texts without a unique or non-null id."""
    return unhex(substring(sha2(text_of(column), 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def normalize_code_points(
    texts: pa.Array, keep: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points, with those failing `keep` replaced by spaces, and the text offsets."""
    data, _ = ragged.from_binary(texts)
    code_points = np.frombuffer(
        str(data, "utf-8").encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    translation_table = np.zeros(len(counts), np.uint32)
    translation_table[distinct_code_points] = [
        ord(char.lower()[0]) if keep(char) else SPACE
        for char in map(chr, distinct_code_points)
    ]
    return translation_table[code_points], ragged.lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def find_word_boundaries(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word starts, word ends and the index of each text's first word. Words never cross text boundaries."""
    word_after = np.append(in_word, False)
    word_before = np.insert(in_word, 0, False)
    is_boundary = word_after != word_before
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & word_after)
    return (
        starts,
        np.flatnonzero(is_boundary & word_before),
        np.searchsorted(starts, offsets),
    )


def tokenize_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the tokens and the index of each text's first token."""
    data, offsets = ragged.from_binary(pc.ascii_lower(texts))
    in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends, token_offsets = find_word_boundaries(in_word, offsets)
    return (
        ragged.to_binary(data[in_word], ragged.lengths_to_offsets(ends - starts)),
        token_offsets,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = ragged.from_binary(strings)
    return mix64(PrefixHashes(data).of(offsets[:-1], offsets[1:]))
