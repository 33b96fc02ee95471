import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import documents, with_conflicting_columns, words
from tillmark.llm.language_model import (
    FEATURE_TEMPLATES,
    score_documents,
    train_language_model,
)
from tillmark.llm.maxent import FAN_OUT, NUM_LEAVES, MaxEnt

VOCABULARY = sorted(set(words(random.Random(1), 900)))


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


def generate_markov_text(rng: random.Random, length: int) -> str:
    """Generate text from a Markov chain that usually cycles through the first 40 vocabulary words in order."""
    index, tokens = rng.randrange(40), []
    for _ in range(length):
        tokens.append(VOCABULARY[index])
        index = (
            (index + 1) % 40 if rng.random() < 0.85 else rng.randrange(len(VOCABULARY))
        )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(2)
    return [
        *(generate_markov_text(rng, 80) for _ in range(200)),
        None,
        "",
        "ÄB Ab\tab\x0bAB\u00a0x",
        "x" * 100,
        "x" * 100,
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(
        documents(spark, enumerate(training)), feature_rows=1 << 12, head_words=100
    )


def test_base_scores_match_reference_unigram_model_on_edge_cases(
    spark, training, model
):
    counts = Counter(token for text in training for token in reference_tokenize(text))
    total_tokens = sum(counts.values())
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "never seen äb ÄB AB"),
        (None, training[0]),
        (5, "x" * 100),
    ]
    rows += [
        (6, training[1]),
        (6, training[1]),
        (7, generate_markov_text(random.Random(3), 140_000)),
    ]
    scored_rows = score_documents(
        with_conflicting_columns(documents(spark, rows)), model, keep=["doc_id", "row"]
    ).collect()

    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (
        total_tokens,
        len(counts),
    )
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        tokens = reference_tokenize(dict(rows)[row.doc_id])
        assert (row.n_tokens, row.n_known, row.row) == (
            len(tokens),
            sum(token in counts for token in tokens),
            "extra",
        )
        expected = sum(
            math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(expected, rel=1e-9)
        assert -math.inf < row.score < 0


def test_context_improves_score_for_held_out_text_but_not_shuffled_text(spark, model):
    rng = random.Random(4)
    text = generate_markov_text(rng, 2000)
    shuffled_text = " ".join(rng.sample(text.split(), 2000))
    original_row, shuffled_row = (
        score_documents(documents(spark, [(1, text), (2, shuffled_text)]), model)
        .sort("doc_id")
        .collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.score > 0.7 * original_row.base_score
    assert shuffled_row.score < shuffled_row.base_score


def test_training_does_not_depend_on_partitioning(spark, training, model):
    docs = documents(spark, reversed(list(enumerate(training))), partitions=5)
    retrained_model = train_language_model(docs, feature_rows=1 << 12, head_words=100)
    np.testing.assert_allclose(retrained_model.weights, model.weights, atol=1e-3)


def test_next_leaf_probabilities_sum_to_one(model):
    sequences = np.stack(
        [np.full(NUM_LEAVES, 3), np.full(NUM_LEAVES, 4), np.arange(NUM_LEAVES)], axis=1
    ).astype(np.uint16)
    log_gains = MaxEnt(model.templates, model.prior, model.weights).log_gains(
        sequences.ravel(), np.arange(NUM_LEAVES + 1) * 3
    )
    assert model.prior.sum() == pytest.approx(1)
    assert (np.exp(log_gains[2::3]) * model.prior).sum() == pytest.approx(1, rel=1e-4)


def test_log_likelihood_gradient_from_counts_matches_finite_difference():
    rng = np.random.default_rng(5)
    prior = rng.dirichlet(np.ones(NUM_LEAVES))
    weights = rng.normal(0, 0.3, (16, FAN_OUT)).astype(np.float32)
    leaves = rng.integers(0, NUM_LEAVES, 60).astype(np.uint16)
    offsets = np.array([0, 25, 60])
    observed, expected = np.zeros((2, *weights.shape), np.float32)
    MaxEnt(FEATURE_TEMPLATES, prior, weights).add_counts(
        leaves, offsets, observed, expected
    )
    delta = rng.normal(0, 0.01, weights.shape).astype(np.float32)
    gain_plus, gain_minus = (
        MaxEnt(FEATURE_TEMPLATES, prior, weights + step)
        .log_gains(leaves, offsets)
        .sum()
        for step in (delta, -delta)
    )
    assert (gain_plus - gain_minus) / 2 == pytest.approx(
        ((observed - expected) * delta).sum(), rel=0.01
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    untrained_model = train_language_model(empty_df, feature_rows=64, steps=1)
    assert score_documents(empty_df, untrained_model).count() == 0
    row = score_documents(documents(spark, [(1, "two words")]), untrained_model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (
        3,
        0,
        0,
        pytest.approx(0, abs=1e-5),
    )
