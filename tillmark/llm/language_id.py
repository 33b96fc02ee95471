"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Spherical k-means fits a
few centroids per language to cover its different scripts and registers. A text that is much further from its nearest
centroid than is typical for its length is rejected as noise or as a language absent from the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    inline,
    isnotnull,
    row_number,
    xxhash64,
)

from tillmark.llm import ragged
from tillmark.llm.batches import (
    Columns,
    computed,
    map_partitions,
    find_run_offsets,
    with_computed_columns,
)
from tillmark.llm.hashing import GOLDEN_GAMMA
from tillmark.llm.texts import SPACE, normalize_code_points, text_of
from tillmark.operators.lineage import spill

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(GOLDEN_GAMMA >> 32)
_KMEANS_ITERATIONS = 10
_MAX_MODEL_BYTES = 1 << 29


@dataclass(frozen=True)
class LanguageCentroids:
    """A fitted language identification model, with one column of `centroids` per entry of `languages`.

    A text of `n` letters has an expected cosine similarity of `sqrt(n / (n + half_length))` to its nearest centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    half_lengths: np.ndarray


def fit_language_centroids(
    labelled_df: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
) -> LanguageCentroids:
    """Fit a model on the rows with a language label and at least one letter. With no such rows, the model is empty.

    Document frequencies are counted over all those rows. Each language is then clustered in its own task, on at most
    `sample_per_language` of its distinct texts. Sampling is hash-based, so the model doesn't depend on row order.
    """
    train_df = labelled_df.select(
        col(language_column).cast("string").alias("lang"),
        text_of(text_column).alias("text"),
    )
    train_df = train_df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    lang_counts_df = spill(
        train_df.groupBy("lang").agg(
            F.count("*").alias("docs"), approx_count_distinct("text").alias("texts")
        )
    )
    num_languages, num_docs = lang_counts_df.selectExpr(
        "count(*)", "coalesce(sum(docs), 0)"
    ).first()
    if num_languages * centroids_per_language * _NUM_FEATURES * 4 > _MAX_MODEL_BYTES:
        raise ValueError(
            f"{language_column} has {num_languages} values, whose centroids are too large to broadcast"
        )

    doc_freqs = np.zeros(_NUM_FEATURES)
    partial_counts_df = map_partitions(
        train_df.select("text"), _count_document_frequencies, "feature int, docs long"
    )
    for feature, count in partial_counts_df.groupBy("feature").sum("docs").collect():
        doc_freqs[feature] = count
    idf = (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)

    def vectorize(texts: pa.Array) -> tuple:
        features, weights, offsets, letter_counts = _compute_tfidf_vectors(texts, idf)
        return (
            ragged.to_lists(features, offsets),
            ragged.to_lists(weights, offsets),
            letter_counts,
        )

    def fit_clusters(sample: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(sample.sort_by("draw"), centroids_per_language)

    vector = computed(
        vectorize,
        "features array<int>, weights array<float>, letters long",
        col("text"),
    )
    clusters = (
        _sample_by_language(train_df, lang_counts_df, sample_per_language)
        .select("lang", "draw", inline(array(vector)))
        .groupBy("lang")
        .applyInArrow(
            fit_clusters,
            "lang string, number long, half_length double, centroid array<float>",
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return LanguageCentroids(
        idf,
        centroids.T.copy(),
        clusters["lang"].to_numpy(),
        clusters["half_length"].to_numpy(),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageCentroids,
    text_column: str = "text",
    tolerance: float = 0.4,
) -> DataFrame:
    """Add `lang_pred` (the nearest centroid's language), `score` (its cosine similarity) and a `rejected` flag.

    A text is rejected if its score is at most `tolerance` times the expected score for its length. Texts that are null
    or have no letters are labelled `und`, score 0 and are rejected, as are all texts if the model is empty. Ties go
    to the language that sorts first. Only the text column is read, without truncation, and each row is classified
    independently, including duplicates. Existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def classify(texts: pa.Array) -> tuple:
        local_model = LanguageCentroids(**broadcast_model.value)
        if not len(local_model.languages):
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        features, weights, offsets, letter_counts = _compute_tfidf_vectors(
            texts, local_model.idf
        )
        similarities = _compute_cosine_similarities(
            features, weights, offsets, local_model.centroids
        )
        nearest = similarities.argmax(axis=1)
        score = np.clip(similarities.max(axis=1), 0, 1).astype(np.float64)
        expected_score = np.sqrt(
            letter_counts / (letter_counts + local_model.half_lengths[nearest])
        )
        return (
            np.where(letter_counts > 0, local_model.languages[nearest], UNDETERMINED),
            score,
            score <= tolerance * expected_score,
        )

    return with_computed_columns(
        docs,
        classify,
        "lang_pred string, score double, rejected boolean",
        text_of(text_column),
    )


def _count_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram features, their counts, the per-text offsets and the letter counts.

    Non-letters are treated as spaces, and texts are padded with a space. N-grams contain spaces only at their ends.
    """
    code_points, offsets = normalize_code_points(texts, str.isalpha)
    letter_counts = ragged.segment_sums(code_points != SPACE, offsets)
    code_points = np.insert(code_points, offsets, SPACE)
    is_letter = code_points != SPACE
    text_ids = np.arange(
        len(texts), dtype=np.min_scalar_type(len(texts) << _FEATURE_BITS)
    )
    key_prefixes = np.repeat(text_ids << _FEATURE_BITS, np.diff(offsets) + 1)
    keys = []
    hashes = np.zeros(len(code_points), np.uint32)
    interior_mask = np.ones(len(code_points), bool)
    for last_idx in range(_MAX_NGRAM_LENGTH):
        size = max(0, min(len(code_points) - last_idx, len(key_prefixes)))
        hashes = (
            hashes[:size] + code_points[last_idx : last_idx + size]
        ) * _HASH_MULTIPLIER
        if last_idx >= 2:
            interior_mask = (
                interior_mask[:size] & is_letter[last_idx - 1 : last_idx - 1 + size]
            )
        is_valid = (
            interior_mask
            if last_idx >= 2
            else is_letter[:size] | is_letter[last_idx : last_idx + size]
        )
        keys.append((key_prefixes[:size] | hashes >> (32 - _FEATURE_BITS))[is_valid])
    keys = np.sort(np.concatenate(keys))
    run_offsets = find_run_offsets(keys)
    unique_keys = keys[run_offsets[:-1]]
    feature_offsets = np.searchsorted(
        unique_keys >> _FEATURE_BITS, np.arange(len(texts) + 1)
    )
    return (
        (unique_keys % _NUM_FEATURES).astype(np.intp),
        np.diff(run_offsets),
        feature_offsets,
        letter_counts,
    )


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compute sparse, L2-normalised TF-IDF vectors. Sublinear term frequency keeps repeated lines from dominating."""
    features, counts, offsets, letter_counts = _count_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    weights /= np.repeat(
        np.sqrt(ragged.segment_sums(weights * weights, offsets)).astype(np.float32),
        np.diff(offsets),
    )
    return features, weights, offsets, letter_counts


def _compute_cosine_similarities(
    features: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    centroids: np.ndarray,
) -> np.ndarray:
    return np.array(
        [
            weights[start:end] @ centroids.take(features[start:end], axis=0)
            for start, end in pairwise(offsets.tolist())
        ]
    )


def _count_document_frequencies(parts: Iterator[Columns]) -> Iterator[tuple]:
    doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
    for (texts,) in parts:
        doc_freqs += np.bincount(_count_ngrams(texts)[0], minlength=_NUM_FEATURES)
    observed_features = np.flatnonzero(doc_freqs)
    yield observed_features, doc_freqs[observed_features]


def _sample_by_language(
    df: DataFrame, lang_counts_df: DataFrame, sample_size: int
) -> DataFrame:
    """Sample the `sample_size` distinct texts with the smallest hash (`draw`) in each language.

    A prefilter limits the shuffle to a small multiple of the sample size.
    """
    hashed_df = df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5).join(
        broadcast(lang_counts_df), "lang"
    )
    candidates_df = hashed_df.filter(
        col("draw") * col("texts") <= 2 * sample_size
    ).dropDuplicates(["lang", "draw"])
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates_df.withColumn("place", rank).filter(col("place") <= sample_size)


def _fit_spherical_kmeans(sample: pa.Table, num_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's vectors, initialising the clusters by text length."""
    features, offsets = ragged.from_lists(sample["features"].combine_chunks())
    weights, _ = ragged.from_lists(sample["weights"].combine_chunks())
    letter_counts = sample["letters"].to_numpy()
    text_ids = ragged.segment_ids(offsets)
    assignments = (
        np.argsort(np.argsort(letter_counts, kind="stable"))
        * num_clusters
        // len(letter_counts)
    )
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.bincount(
            assignments[text_ids] * _NUM_FEATURES + features,
            weights,
            num_clusters * _NUM_FEATURES,
        )
        cluster_sums = cluster_sums.reshape(num_clusters, _NUM_FEATURES)[
            np.unique(assignments)
        ].astype(np.float32)
        centroids = cluster_sums / np.maximum(
            np.linalg.norm(cluster_sums, axis=1, keepdims=True), 1e-9
        )
        similarities = _compute_cosine_similarities(
            features, weights, offsets, centroids.T.copy()
        )
        assignments = similarities.argmax(axis=1)

    # Use leave-one-out similarity to the mean, since a centroid is biased towards the texts it was fitted on.
    vector_sum = cluster_sums.sum(axis=0, dtype=np.float64)
    dot_products = ragged.segment_sums(weights * vector_sum[features], offsets)
    leave_one_out_scores = (dot_products - 1) / np.sqrt(
        np.maximum(vector_sum @ vector_sum - 2 * dot_products + 1, 1e-3)
    )
    half_length = (
        np.median(
            letter_counts * (np.clip(leave_one_out_scores, 0.05, 0.999) ** -2 - 1)
        )
        + 1
    )
    return pa.table(
        {
            "lang": [sample["lang"][0].as_py()] * len(centroids),
            "number": np.arange(len(centroids)),
            "half_length": np.full(len(centroids), half_length),
            "centroid": pa.array(list(centroids), pa.list_(pa.float32())),
        }
    )
