"""Train a hashed maximum-entropy language model on a full corpus and score documents with it.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Each word uses its add-one
smoothed unigram probability as its bias. The context weights apply to *leaves*: a frequent word has a dedicated
leaf, and the remaining words share leaves based on a hash of their prefix and suffix. As a result,

    P(word | history) = P(class | history) * P(leaf | class, history) * P(word | leaf)

sums to one over the full vocabulary plus one unknown word, even though the weight table has a fixed size.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Only a bounded head (the most frequent words) is
broadcast; exact counts for the tail words are looked up with a join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    struct,
)

from tillmark.llm import ragged
from tillmark.llm.batches import Columns, computed, map_slices, map_partitions
from tillmark.llm.hashing import mix64
from tillmark.llm.maxent import FAN_OUT, NUM_LEAVES, MaxEnt, Templates, gradient_step
from tillmark.llm.texts import tokenize_on_whitespace, text_of
from tillmark.llm.word_index import WordIndex
from tillmark.operators.lineage import spill

# Bigram, trigram and 1-skip bigram features.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,))
HEAD_WORDS = 1 << 18

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
_UNKNOWN_LEAF = NUM_LEAVES - 1
_DEDICATED_LEAVES = NUM_LEAVES // 2
_MAX_HEAD_WORD_LENGTH = 64
# Larger slices contain more repeated words, and each distinct word is counted or looked up only once per slice.
_SLICE_BYTES = 1 << 22
# Each task emits a gradient as large as the weight table, so it should aggregate at least this many tokens.
_TOKENS_PER_GRADIENT = 5_000_000
_GRADIENT_BLOCK_SIZE = 1 << 12


@dataclass(frozen=True)
class Vocabulary:
    """The `count` of each training `word`, the corpus totals, and a broadcast of the most frequent words."""

    counts: DataFrame
    tokens: int
    distinct: int
    head: Broadcast

    @property
    def smoothed_tokens(self) -> int:
        return self.tokens + self.distinct + 1


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    templates: Templates
    prior: np.ndarray
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    templates: Templates = FEATURE_TEMPLATES,
    feature_rows: int = 1 << 16,
    steps: int = 4,
    head_words: int = HEAD_WORDS,
) -> LanguageModel:
    """Train for one epoch over all tokens, using `steps` synchronous gradient updates.

    Rows are assigned to steps by a hash of their text, and each step's gradient is a sum over its tasks, so the model
    is independent of partitioning and retries, up to rounding. A null text is treated as empty and yields only an end
    token. Duplicate rows are all counted. With empty input, every word is unknown and has probability one.
    """
    texts_df = docs.select(text_of(text_column).alias("text"))
    vocabulary = _build_vocabulary(texts_df, head_words)
    prior = _compute_leaf_prior(vocabulary)
    head = vocabulary.head

    def encode_leaves(texts: pa.Array) -> pa.Array:
        words, token_ids, offsets = _tokenize(texts)
        return ragged.to_binary(
            _assign_leaves(words, _ranks(words, head))[token_ids], offsets
        )

    leaves = computed(
        encode_leaves, "binary", col("text"), slice_bytes=_SLICE_BYTES
    ).alias("leaves")
    encoded_df = spill(
        texts_df.select(leaves, pmod(F.hash("text"), lit(steps)).alias("step")),
        partition_by=["step"],
    )
    num_tasks = max(1, ceil(vocabulary.tokens / steps / _TOKENS_PER_GRADIENT))
    weights, curvature = np.zeros((2, feature_rows, FAN_OUT), np.float32)
    for step in range(steps):
        batch_df = (
            encoded_df.filter(col("step") == step).select("leaves").coalesce(num_tasks)
        )
        gradient_step(
            weights,
            curvature,
            _aggregate_gradient_counts(batch_df, templates, prior, weights),
            templates,
        )
    return LanguageModel(vocabulary, templates, prior, weights)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return the `keep` columns, `n_tokens`, `n_known` and two log10 probabilities of the full text for each row.

    `base_score` comes from the add-one unigram model and `score` from the maximum-entropy model. A null text is
    treated as empty and scored as a single end token. Duplicate rows and null ids are scored like any other row.
    """
    head = model.vocabulary.head
    templates = model.templates
    prior = model.prior
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def look_up_tokens(texts: pa.Array) -> tuple:
        words, token_ids, offsets = _tokenize(texts)
        ranks = _ranks(words, head)
        log_counts = np.append(np.log10(head.value[1] + 1), 0)[ranks]
        rare_indices = np.flatnonzero((ranks < 0)[token_ids])
        rare_offsets = np.searchsorted(rare_indices, offsets)
        positions = rare_indices - np.repeat(offsets[:-1], np.diff(rare_offsets))
        rare_words = pa.StructArray.from_arrays(
            [words.take(token_ids[rare_indices]), pa.array(positions)],
            ["word", "place"],
        )
        leaves = ragged.to_binary(_assign_leaves(words, ranks)[token_ids], offsets)
        return (
            leaves,
            ragged.segment_sums(log_counts[token_ids], offsets),
            ragged.to_lists(rare_words, rare_offsets),
        )

    def compute_log_gain(encoded: pa.Array, unknown_positions: pa.Array) -> np.ndarray:
        leaves, offsets = _decode(encoded)
        positions, position_offsets = ragged.from_lists(unknown_positions)
        leaves[positions + offsets[ragged.segment_ids(position_offsets)]] = (
            _UNKNOWN_LEAF
        )
        return ragged.segment_sums(
            MaxEnt(templates, prior, broadcast_weights.value).log_gains(
                leaves, offsets
            ),
            offsets,
        ) / log(10)

    schema = (
        "leaves binary, head_sum double, rare array<struct<word: binary, place: int>>"
    )
    lookup_result = computed(
        look_up_tokens, schema, text_of(text_column), slice_bytes=_SLICE_BYTES
    )
    encoded_df = docs.select(struct(*keep).alias("kept"), inline(array(lookup_result)))
    encoded_df = spill(encoded_df.withColumn("row", monotonically_increasing_id()))
    rare_counts_df = encoded_df.select("row", inline("rare")).join(
        model.vocabulary.counts, "word", "left"
    )
    tail_stats_df = rare_counts_df.groupBy("row").agg(
        expr("sum(log10(count + 1)) AS tail_sum"),
        expr("collect_list(if(count IS NULL, place, NULL)) AS unknown"),
    )
    unknown_positions = coalesce("unknown", array().cast("array<int>"))
    n_tokens = expr("octet_length(leaves) div 2")
    base_score = expr("head_sum + coalesce(tail_sum, 0)") - n_tokens * log10(
        model.vocabulary.smoothed_tokens
    )
    score_columns = {
        "n_tokens": n_tokens,
        "n_known": n_tokens - size(unknown_positions),
        "base_score": base_score,
        "score": base_score
        + computed(compute_log_gain, "double", col("leaves"), unknown_positions),
    }
    passthrough_columns = {
        name: col("kept")[name] for name in keep if name.lower() not in score_columns
    }
    return encoded_df.join(tail_stats_df, "row", "left").select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | score_columns).items()
        )
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a slice's distinct words (end token last), each token's index into them, and per-text token offsets."""
    words, word_offsets = tokenize_on_whitespace(texts)
    encoded = words.dictionary_encode()
    token_ids = np.insert(
        encoded.indices.to_numpy(), word_offsets[1:], len(encoded.dictionary)
    )
    distinct_words = pa.concat_arrays(
        [encoded.dictionary, pa.array([_END_TOKEN], words.type)]
    )
    return distinct_words, token_ids, word_offsets + np.arange(len(word_offsets))


def _ranks(words: pa.Array, head: Broadcast) -> np.ndarray:
    """Return each word's rank in the vocabulary head, or -1 if it is not in the head."""
    return head.value[2].places(words)


def _assign_leaves(words: pa.Array, ranks: np.ndarray) -> np.ndarray:
    """Map words to leaves: frequent words by rank, others by hashing the prefix (class) and suffix (slot)."""
    data, offsets = ragged.from_binary(words)
    data = np.append(data, np.uint8(0))
    first = offsets[:-1]
    last = np.maximum(offsets[1:] - 1, offsets[:-1])
    has_second_byte = last > first
    is_nonempty = np.diff(offsets) > 0

    def hash_byte_pair(outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return mix64((data[outer].astype(np.uint64) << 8 | data[inner]) * is_nonempty)

    shared_leaves = (
        hash_byte_pair(first, first + has_second_byte) * FAN_OUT
        + hash_byte_pair(last, last - has_second_byte) % FAN_OUT
    ) % (NUM_LEAVES - _DEDICATED_LEAVES)
    shared_leaves = np.minimum(
        _DEDICATED_LEAVES + shared_leaves.astype(np.int64), _UNKNOWN_LEAF - 1
    )
    return np.where(
        (ranks >= 0) & (ranks < _DEDICATED_LEAVES), ranks, shared_leaves
    ).astype(np.uint16)


def _decode(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.from_binary(encoded)
    return data.copy().view(np.uint16), offsets // 2


def _build_vocabulary(texts_df: DataFrame, head_words: int) -> Vocabulary:
    def count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words, token_ids, _ = _tokenize(texts)
        return words, np.bincount(token_ids)

    partial_counts_df = map_slices(
        texts_df, count_words, "word binary, count long", _SLICE_BYTES
    )
    counts_df = spill(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )

    # Use a log-frequency histogram (at most 256 levels) to find how many complete levels fit in the head.
    level = floor(log2("count") * 4).alias("level")
    histogram = (
        counts_df.groupBy(level)
        .agg(count("*").alias("words"), F.sum("count").alias("tokens"))
        .collect()
    )
    histogram.sort(reverse=True)
    head_levels = [
        row.level
        for row, cumulative_words in zip(
            histogram, np.cumsum([row.words for row in histogram])
        )
        if cumulative_words <= head_words
    ]
    head_table = counts_df.filter(
        level.isin(head_levels) & (octet_length("word") <= _MAX_HEAD_WORD_LENGTH)
    ).toArrow()
    head_table = head_table.sort_by([("count", "descending"), ("word", "ascending")])
    ranked_words = head_table["word"].combine_chunks().cast(pa.large_binary())
    head_lookup = ranked_words, head_table["count"].to_numpy(), WordIndex(ranked_words)
    num_tokens = sum(row.tokens for row in histogram)
    num_distinct = sum(row.words for row in histogram)
    return Vocabulary(
        counts_df,
        num_tokens,
        num_distinct,
        texts_df.sparkSession.sparkContext.broadcast(head_lookup),
    )


def _compute_leaf_prior(vocabulary: Vocabulary) -> np.ndarray:
    """Return each leaf's prior: the sum of the add-one unigram probabilities of its words."""
    head = vocabulary.head

    def sum_leaf_mass(
        words: pa.Array, counts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(NUM_LEAVES), np.bincount(
            _assign_leaves(words, _ranks(words, head)),
            counts.to_numpy() + 1,
            NUM_LEAVES,
        )

    leaf_mass_df = (
        map_slices(
            vocabulary.counts, sum_leaf_mass, "leaf long, mass double", _SLICE_BYTES
        )
        .groupBy("leaf")
        .sum("mass")
    )
    prior = np.zeros(NUM_LEAVES)
    for leaf, mass in leaf_mass_df.collect():
        prior[leaf] = mass
    prior[_UNKNOWN_LEAF] = 1
    return prior / vocabulary.smoothed_tokens


def _aggregate_gradient_counts(
    batch_df: DataFrame, templates: Templates, prior: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a batch's observed and expected counts. Per-task counts are shuffled by block and summed."""
    shape = (2, *weights.shape)
    broadcast_weights = batch_df.sparkSession.sparkContext.broadcast(weights)

    def compute_partial_counts(slices: Iterator[Columns]) -> Iterator[tuple]:
        model = MaxEnt(templates, prior, broadcast_weights.value)
        counts = np.zeros(shape, np.float32)
        for (encoded,) in slices:
            model.add_counts(*_decode(encoded), *counts)
        if counts.any():
            starts = np.arange(0, counts.size, _GRADIENT_BLOCK_SIZE)
            yield starts, ragged.to_binary(
                counts.ravel(), np.append(starts, counts.size)
            )

    def sum_blocks(slices: Iterator[Columns]) -> Iterator[tuple]:
        totals = {}
        for starts, blocks in slices:
            for start, block in zip(starts.to_pylist(), blocks.to_pylist()):
                totals[start] = totals.get(start, np.float64(0)) + np.frombuffer(
                    block, np.float32
                )
        yield list(totals), [
            total.astype(np.float32).tobytes() for total in totals.values()
        ]

    schema = "start long, block binary"
    block_totals = map_partitions(
        map_partitions(batch_df, compute_partial_counts, schema).repartition("start"),
        sum_blocks,
        schema,
    ).toArrow()
    broadcast_weights.unpersist()
    counts = np.zeros(shape, np.float32)
    for start, block in zip(*(column.to_pylist() for column in block_totals.columns)):
        counts.ravel()[start : start + _GRADIENT_BLOCK_SIZE] = np.frombuffer(
            block, np.float32
        )
    return counts
