"""Shingle sets and their MinHash sketches, for one slice of texts at a time."""

from dataclasses import dataclass
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa

from tillmark.llm import ragged
from tillmark.llm.hashing import PrefixHashes, mix64, random_uint64s
from tillmark.llm.texts import tokenize_on_whitespace, hash_strings


@dataclass(frozen=True)
class MinHashConfig:
    """What counts as a near duplicate, and how hard to look for one.

    With the defaults, a pair right at the threshold shares no band once in 50,000 times, and one with a similarity
    of 0.8 once in eight million times.
    """

    shingle_words: int = 5
    min_similarity_pct: int = 75
    bands: int = 40
    rows_per_band: int = 5

    @property
    def hashes(self) -> int:
        return self.bands * self.rows_per_band

    def similar(self, overlap, size, other_size):
        """The exact Jaccard test for two sets with `overlap` members in common; takes numbers, arrays or columns."""
        return overlap * 100 >= (size + other_size - overlap) * self.min_similarity_pct

    def plausible(self, signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether signatures agree in as many places as a pair at the threshold would, less five deviations."""
        share = self.min_similarity_pct / 100
        return (signatures == others).sum(axis=-1) >= self.hashes * share - 5 * sqrt(
            self.hashes * share * (1 - share)
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        return ragged.from_binary(signatures)[0].reshape(-1, self.hashes)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sorted, distinct 64-bit hashes of each text's shingles. A text that is too short is one shingle."""
        words, first_words = tokenize_on_whitespace(texts)
        lengths = np.diff(first_words)
        widths = np.clip(lengths, 1, self.shingle_words)
        counts = lengths - widths + 1
        starts = ragged.concat_ranges(first_words[:-1], counts)
        shingles = mix64(
            PrefixHashes(hash_strings(words)).of(
                starts, starts + np.repeat(widths, counts)
            )
        )
        offsets = ragged.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct = shingles != np.roll(shingles, 1)
        distinct[offsets[:-1][counts > 0]] = True
        return shingles[distinct], ragged.lengths_to_offsets(
            ragged.segment_sums(distinct, offsets)
        )

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Each text's set size, signature (one byte of every minimum) and bucket in every band.

        The hash functions are `a * x + b` modulo 2^64 with odd `a`, whose high bits form a universal family.
        """
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        filled = np.flatnonzero(sizes)
        starts = offsets[filled]
        minima = np.zeros((len(sizes), self.hashes), np.uint64)
        hashed = np.empty_like(shingles)
        for index, (factor, shift) in enumerate(
            zip(random_uint64s(self.hashes, 1) | 1, random_uint64s(self.hashes, 2))
        ):
            np.multiply(shingles, factor, out=hashed)
            hashed += shift
            minima[filled, index] = np.minimum.reduceat(hashed, starts)
        minima = mix64(minima)
        buckets = (
            minima.reshape(len(sizes), self.bands, self.rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )
        rows = np.arange(len(sizes) + 1)
        signatures = ragged.to_binary(
            minima.astype(np.uint8).ravel(), rows * self.hashes
        )
        return sizes, signatures, ragged.to_lists(buckets.ravel(), rows * self.bands)
