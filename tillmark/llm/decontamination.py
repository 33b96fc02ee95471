"""Detect benchmark contamination in training documents, including edited or paraphrased copies.

Benchmark items are split into overlapping segments, whose rare word n-grams become *seeds*. Documents are split into
passages, which are joined to the segments on those seeds. Each candidate pair is scored by Smith-Waterman alignment.

Rarity is a seed's probability of occurring by chance, estimated from the corpus frequencies of its words. Using the
seed's own frequency would hide the items that leaked most often. A size-bounded Bloom filter of the seeds drops
clean passages before the shuffle. It is only a prefilter and never affects results, so the benchmark can be any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from tillmark.llm import ragged
from tillmark.llm.alignment import MATCH_SCORE, compute_local_alignments
from tillmark.llm.batches import (
    Columns,
    map_partitions,
    find_run_offsets,
    with_computed_columns,
)
from tillmark.llm.bloom import build_bloom_filter, might_contain
from tillmark.llm.groups import with_group_totals
from tillmark.llm.hashing import GOLDEN_GAMMA, PrefixHashes, mix64
from tillmark.llm.texts import (
    SPACE,
    normalize_code_points,
    text_hash_key,
    text_of,
    unique_column_name,
    find_word_boundaries,
)
from tillmark.operators.joins import LookupTable, lookup
from tillmark.operators.lineage import spill

_SEGMENT_WORDS = 64
_PASSAGE_STRIDE = 128
# Context on each side of a passage's seeds: enough for a full segment plus half as many inserted words.
_MARGIN_WORDS = _SEGMENT_WORDS * 3 // 2
# Sentinel word id under which each task reports its total word count.
_TOTAL_WORDS_KEY = -1
# Segments that share a seed are salted into bundles of roughly this size.
_SEGMENTS_PER_BUNDLE = 256


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for selecting seed n-grams and classifying alignments as leaks.

    An n-gram is a seed if its surprisal is at least `min_seed_bits` bits, however many segments contain it. Each
    segment also keeps its `min_seeds` rarest and `min_seeds` least shared n-grams, so that text it shares with other
    segments doesn't leave its unique text without a seed.

    A matching word scores 2, and a substitution, insertion or deletion scores -1. An alignment is a leak if it reaches
    both `min_similarity` of the segment's maximum score and `min_score` (or is an exact match), or if it reaches
    `sure_score` (13 consecutive words by default).
    """

    seed_words: int = 3
    min_seed_bits: float = 20.0
    min_seeds: int = 4
    min_similarity: float = 0.4
    min_score: int = 14
    sure_score: int = 26

    def met_by(self, score: Column, max_score: Column) -> Column:
        is_similar = (score >= max_score * self.min_similarity) & (
            score >= least(max_score, lit(self.min_score))
        )
        return is_similar | (score >= self.sure_score)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that leaked into it.

    Each row has the document id, `item_id`, and the best alignment's `score`, `similarity` (fraction of the maximum
    score), `start_word` and `end_word` (zero-based, end exclusive; ties go to the earliest). Words are lowercased
    runs of letters and digits. Texts are searched in full, without truncation.

    A text or item that is null or shorter than a seed matches nothing, and the result is empty if either input is.
    Duplicate rows are reported once, null ids are preserved, and other columns are ignored.
    """
    grouped_leaks = _leaks(
        docs, benchmark, criteria, col(id_column), text_column
    ).groupBy("id", "key", "item_id")
    best_df = grouped_leaks.agg(
        expr("max_by(struct(score, similarity, start_word, end_word), merit) AS best")
    )
    return best_df.select(col("id").alias(id_column), "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_leaks` would report, preserving all columns. No id column is required."""
    key_column = unique_column_name(docs, "_key")
    flag_column = unique_column_name(docs, "_leaks")
    leaks_df = _leaks(docs, benchmark, criteria, lit(0), text_column)
    contaminated_keys_df = spill(
        leaks_df.select(
            col("key").alias(key_column), lit(True).alias(flag_column)
        ).distinct()
    )
    flagged_df = lookup(
        docs.withColumn(key_column, text_hash_key(text_column)),
        LookupTable(contaminated_keys_df, [key_column]),
    )
    return flagged_df.filter(isnull(flag_column)).drop(key_column, flag_column)


def _leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria,
    doc_id: Column,
    text_column: str,
) -> DataFrame:
    """Return all alignments that meet the criteria. Segments shared by several items are aligned only once."""
    texts = docs.select(doc_id.alias("id"), text_of(text_column).alias("text"))
    segments_df = _segment_benchmark(benchmark, criteria)
    unique_segments_df = spill(
        segments_df.selectExpr(
            "segment", "words AS item_words", "seeds"
        ).dropDuplicates(["segment"])
    )
    seeds_df = spill(_select_rare_seeds(unique_segments_df, texts, criteria))
    extract_passages = partial(
        _extract_passages,
        criteria.seed_words,
        build_bloom_filter(seeds_df.select("seed")),
    )
    schema = "passages array<struct<first_word: long, words: array<int>, seeds: array<long>>>"
    passages = spill(
        with_computed_columns(texts, extract_passages, schema, col("text"))
        .filter("size(passages) > 0")
        .withColumn("key", text_hash_key("text"))
        .select("id", "key", inline("passages"))
        .withColumn("passage", monotonically_increasing_id())
    )
    candidates_df = (
        _find_candidate_pairs(passages, seeds_df)
        .join(passages, "passage")
        .join(unique_segments_df.drop("seeds"), "segment")
    )
    aligned_df = with_computed_columns(
        candidates_df,
        _align,
        "score int, start long, end long",
        col("item_words"),
        col("words"),
    )
    max_score = size("item_words") * MATCH_SCORE
    leaks_df = aligned_df.filter(criteria.met_by(col("score"), max_score)).withColumn(
        "similarity", col("score") / max_score
    )
    return leaks_df.selectExpr(
        "id",
        "key",
        "segment",
        "score",
        "similarity",
        "first_word + start AS start_word",
        "first_word + end AS end_word",
        "struct(score, -start_word, similarity, -end_word) AS merit",
    ).join(segments_df.select("segment", "item_id").distinct(), "segment")


def _find_candidate_pairs(passages: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Return the distinct (passage, segment) pairs that share a seed.

    Seeds from text shared by many segments map to the same bundles, so a passage is paired with those segments once
    rather than once per seed. (passage, bundle) pairs are shuffled across all tasks before the bundles are exploded.
    """
    salt = pmod("segment", ceil(col("segments") / _SEGMENTS_PER_BUNDLE)).alias("salt")
    bundles_df = seeds_df.groupBy("seed", salt).agg(
        sort_array(collect_list("segment")).alias("members")
    )
    bundles_df = spill(
        bundles_df.select("seed", xxhash64("members").alias("bundle"), "members")
    )
    hits_df = passages.select("passage", explode("seeds").alias("seed")).join(
        bundles_df.drop("members"), "seed"
    )
    members_lookup = LookupTable(
        spill(bundles_df.drop("seed").dropDuplicates(["bundle"])), ["bundle"]
    )
    passage_bundles_df = lookup(
        hits_df.select("passage", "bundle").distinct(), members_lookup
    )
    return passage_bundles_df.select(
        "passage", explode("members").alias("segment")
    ).distinct()


def _segment_benchmark(benchmark: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Split each item into segments with 50% overlap, each with its `words` and its n-gram hashes (`seeds`)."""

    def split_into_segments(texts: pa.Array) -> tuple[pa.Array]:
        words, offsets = _hash_words(texts)
        lengths = np.diff(offsets)
        stride = _SEGMENT_WORDS // 2
        sizes = np.minimum(lengths, _SEGMENT_WORDS)
        counts = np.where(
            lengths >= criteria.seed_words, 1 - (sizes - lengths) // stride, 0
        )
        item_idx = ragged.segment_ids(ragged.lengths_to_offsets(counts))
        starts = offsets[item_idx] + np.minimum(
            ragged.concat_ranges(0, counts) * stride, (lengths - sizes)[item_idx]
        )
        fields = {
            "words": _extract_subsequences(words, starts, sizes[item_idx]),
            "seeds": _extract_subsequences(
                _hash_ngrams(words, criteria.seed_words),
                starts,
                sizes[item_idx] - criteria.seed_words + 1,
            ),
        }
        return (
            ragged.to_lists(
                pa.StructArray.from_arrays(fields.values(), fields),
                ragged.lengths_to_offsets(counts),
            ),
        )

    schema = "segments array<struct<words: array<int>, seeds: array<long>>>"
    items = with_computed_columns(
        benchmark.select("item_id", "text"),
        split_into_segments,
        schema,
        text_of("text"),
    )
    return spill(
        items.select("item_id", inline("segments")).withColumn(
            "segment", xxhash64("words")
        )
    )


def _select_rare_seeds(
    segments_df: DataFrame, texts: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    positions_df = segments_df.select(
        "segment", posexplode(arrays_zip("item_words", "seeds")).alias("place", "at")
    )
    positions_df = positions_df.selectExpr(
        "segment", "place", "bigint(at.item_words) AS word", "at.seeds AS seed"
    )
    count_words = partial(_count_words, build_bloom_filter(positions_df.select("word")))
    partial_counts_df = map_partitions(
        texts.select("text"), count_words, "word long, count long"
    )
    word_counts_df = spill(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total_words = (
        word_counts_df.filter(col("word") == _TOTAL_WORDS_KEY)
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )

    surprisal = log2((total_words + 1) / (coalesce("count", lit(0)) + 1))
    ngram_window = (
        Window.partitionBy("segment")
        .orderBy("place")
        .rowsBetween(0, criteria.seed_words - 1)
    )
    seeds_df = spill(
        positions_df.join(word_counts_df, "word", "left")
        .select("segment", "seed", F.sum(surprisal).over(ngram_window).alias("bits"))
        .filter("seed IS NOT NULL")
        .dropDuplicates(["segment", "seed"])
    )
    is_rare = col("bits") >= criteria.min_seed_bits
    rarest_first = Window.partitionBy("segment").orderBy(desc("bits"), "seed")
    least_shared_first = Window.partitionBy("segment").orderBy(
        "segments", desc("bits"), "seed"
    )
    seed_stats_df = with_group_totals(seeds_df, "seed", "count(*) AS segments")
    ranked_df = seed_stats_df.withColumn(
        "rank",
        least(row_number().over(rarest_first), row_number().over(least_shared_first)),
    )
    return ranked_df.filter(is_rare | (col("rank") <= criteria.min_seeds)).select(
        "seed", "segment", "segments"
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 31-bit hash of every word and the offset of each text's first word."""
    code_points, offsets = normalize_code_points(texts, str.isalnum)
    starts, ends, word_offsets = find_word_boundaries(code_points != SPACE, offsets)
    return (mix64(PrefixHashes(code_points).of(starts, ends)) >> 33).astype(
        np.int32
    ), word_offsets


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` words starting at each position."""
    hashes = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for index in range(length):
        hashes = hashes * GOLDEN_GAMMA + words[index : index + len(hashes)].astype(
            np.uint64
        )
    return hashes.view(np.int64)


def _extract_subsequences(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return ragged.to_lists(
        values[ragged.concat_ranges(starts, lengths)],
        ragged.lengths_to_offsets(lengths),
    )


def _count_words(wanted: Broadcast, parts: Iterator[Columns]) -> Iterator[tuple]:
    for (texts,) in parts:
        words = _hash_words(texts)[0].astype(np.int64)
        unique_words, counts = np.unique(
            words[might_contain(wanted.value, words)], return_counts=True
        )
        yield np.append(unique_words, _TOTAL_WORDS_KEY), np.append(counts, len(words))


def _extract_passages(
    seed_words: int, wanted: Broadcast, texts: pa.Array
) -> tuple[pa.Array]:
    """Extract one passage from each text for every stride of words with a hit in the `wanted` Bloom filter."""
    words, offsets = _hash_words(texts)
    ngrams = _hash_ngrams(words, seed_words)
    hits = np.flatnonzero(might_contain(wanted.value, ngrams))
    text_idx = np.searchsorted(offsets, hits, "right") - 1
    in_bounds = hits + seed_words <= offsets[text_idx + 1]
    hits = hits[in_bounds]
    text_idx = text_idx[in_bounds]
    run_offsets = find_run_offsets(hits - (hits - offsets[text_idx]) % _PASSAGE_STRIDE)
    text_idx = text_idx[run_offsets[:-1]]
    starts = np.maximum(hits[run_offsets[:-1]] - _MARGIN_WORDS, offsets[text_idx])
    ends = np.minimum(hits[run_offsets[1:] - 1] + _MARGIN_WORDS, offsets[text_idx + 1])
    fields = {
        "first_word": pa.array(starts - offsets[text_idx]),
        "words": _extract_subsequences(words, starts, ends - starts),
        "seeds": ragged.to_lists(ngrams[hits], run_offsets),
    }
    passages = pa.StructArray.from_arrays(fields.values(), fields)
    return (
        ragged.to_lists(passages, np.searchsorted(text_idx, np.arange(len(offsets)))),
    )


def _align(
    items: pa.Array, passages: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return compute_local_alignments(
        ragged.from_lists(items), ragged.from_lists(passages)
    )
