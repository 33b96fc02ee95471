"""A blocked Bloom filter built with Spark and probed with numpy. Each value sets four bits of one 64-bit word."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from tillmark.llm.batches import map_slices
from tillmark.llm.hashing import mix64

# The filter uses one word per value, capped at 32 MB. Beyond that, the false positive rate rises instead.
_MAX_WORDS = 1 << 22


def _compute_probes(
    values: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(values.view(np.uint64))
    bitmasks = np.zeros_like(hashes)
    for shift in (0, 6, 12, 18):
        bitmasks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * num_words >> 32).astype(np.int64), bitmasks.view(np.int64)


def build_bloom_filter(values_df: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a DataFrame with a single column of non-null longs."""
    num_words = min(max(1, values_df.count()), _MAX_WORDS)

    def compute_slice_probes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _compute_probes(column.to_numpy(), num_words)

    word_masks = (
        map_slices(values_df, compute_slice_probes, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    table = np.zeros(num_words, np.int64)
    table[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return values_df.sparkSession.sparkContext.broadcast(table)


def might_contain(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Test each value for membership in the filter. False positives are possible; false negatives are not."""
    word_indices, bitmasks = _compute_probes(values, len(table))
    return table[word_indices] & bitmasks == bitmasks
