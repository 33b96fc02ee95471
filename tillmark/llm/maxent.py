"""NumPy routines for a hashed maximum-entropy model with a class-factored softmax, operating on sparse batches.

The model predicts a *leaf* in two levels: first its class, then its slot within that class. Each context feature is
hashed to one row of a weight table, and that row is added to the logits. Each token therefore reads only a few rows
and normalises over `2 * FAN_OUT` logits, regardless of vocabulary size.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from tillmark.llm import ragged
from tillmark.llm.hashing import GOLDEN_GAMMA, mix64

FAN_OUT = 32
NUM_LEAVES = FAN_OUT * FAN_OUT

_TOKENS_PER_BATCH = 1 << 11
_ROW_DTYPE = np.dtype((np.void, FAN_OUT * np.float32().itemsize))
_PAIRS_PER_ROW = FAN_OUT // 2
_PAIR_INDICES = np.tile(np.arange(_PAIRS_PER_ROW), _TOKENS_PER_BATCH)
# Pseudo-count, in tokens, added to each weight's curvature so that rare features cannot cause large updates.
_PRIOR_CURVATURE = 12.0
# Cap on the total contribution of a token's features to a logit, which keeps exp() well within float32 range.
_MAX_SCORE = 30.0

Templates = Sequence[Sequence[int]]


class MaxEnt:
    """Maximum-entropy model over leaves. Each template lists a feature's lags: (1, 2) is a trigram, (2,) a skip bigram.

    The bias terms come from the leaf `prior`, so all-zero `weights` predict the prior.
    """

    def __init__(self, templates: Templates, prior: np.ndarray, weights: np.ndarray):
        self._templates = templates
        self._weights = weights
        self._log_prior = np.log(np.maximum(prior, np.finfo(np.float32).tiny))
        prior_by_class = np.exp(self._log_prior).reshape(FAN_OUT, FAN_OUT)
        self._class_bias = np.tile(
            np.log(prior_by_class.sum(axis=1)).astype(np.float32),
            (_TOKENS_PER_BATCH, 1),
        )
        self._slot_bias = np.log(
            prior_by_class / prior_by_class.sum(axis=1, keepdims=True)
        ).astype(np.float32)

    def log_gains(self, leaves: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ln(P(leaf | context) / prior(leaf)) for each token."""
        gains = -self._log_prior[leaves]
        for token_slice, _, targets, logits in self._scores(leaves, offsets):
            gains[token_slice] += logits[np.arange(len(targets)), targets] - np.log(
                np.einsum("ij->i", np.exp(logits))
            )
        return gains

    def add_counts(
        self,
        leaves: np.ndarray,
        offsets: np.ndarray,
        observed: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Accumulate each weight's observed and expected counts in place. Their difference is the gradient."""
        first_positions = np.empty(len(expected), np.int16)
        for _, features, targets, logits in self._scores(leaves, offsets):
            np.add.at(
                observed.ravel(), (features * FAN_OUT + targets).ravel(), np.float32(1)
            )
            probabilities = np.exp(logits, out=logits)
            probabilities /= np.einsum("ij->i", probabilities)[:, None]
            for row_indices in features:
                _scatter_add_rows(expected, row_indices, probabilities, first_positions)

    def _scores(self, leaves: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield the token slice, weight row indices, targets and logits for each batch and softmax level."""
        history = {
            lag: _lag_leaves(leaves, offsets, lag)
            for lag in set().union(*self._templates)
        }
        for start in range(0, len(leaves), _TOKENS_PER_BATCH):
            token_slice = slice(start, min(start + _TOKENS_PER_BATCH, len(leaves)))
            contexts = self._contexts(history, token_slice)
            classes = (leaves[token_slice] // FAN_OUT).astype(np.intp)
            slots = leaves[token_slice] - classes * FAN_OUT
            levels = [
                (contexts, classes, self._class_bias[: len(classes)]),
                (
                    contexts + (classes + 1).astype(np.uint64),
                    slots,
                    self._slot_bias.take(classes, axis=0),
                ),
            ]
            for keys, targets, bias in levels:
                features = (
                    (keys * GOLDEN_GAMMA >> 32) * len(self._weights) >> 32
                ).astype(np.intp)
                logits = bias if len(features) else bias.copy()
                for row_indices in features:
                    weights = self._weights.take(row_indices, axis=0)
                    logits = np.add(logits, weights, out=weights)
                yield token_slice, features, targets, logits

    def _contexts(
        self, history: Mapping[int, np.ndarray], token_slice: slice
    ) -> np.ndarray:
        """Return a context hash for each template and token."""
        contexts = np.empty(
            (len(self._templates), token_slice.stop - token_slice.start), np.uint64
        )
        for index, (context, template) in enumerate(zip(contexts, self._templates)):
            context.fill(index + 1)
            for lag in template:
                context *= NUM_LEAVES + 1
                context += history[lag][token_slice]
        return mix64(contexts)


def _lag_leaves(leaves: np.ndarray, offsets: np.ndarray, lag: int) -> np.ndarray:
    """Return the leaf `lag` positions before each token, padding with `NUM_LEAVES` before the start of a text."""
    lagged = np.roll(leaves.astype(np.uint16), lag)
    lagged[ragged.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))] = (
        NUM_LEAVES
    )
    return lagged


def _scatter_add_rows(
    totals: np.ndarray,
    row_indices: np.ndarray,
    values: np.ndarray,
    first_positions: np.ndarray,
) -> None:
    """Equivalent to `np.add.at(totals, row_indices, values)`, with the same summation order.

    `first_positions` is a scratch buffer with one entry per row of `totals`. Scatter-add is the bottleneck, so the
    first occurrence of each index is added as a whole row. Only repeated indices use scatter-add, with the floats
    viewed as complex numbers so that two are added at a time.
    """
    positions = np.arange(len(row_indices), dtype=first_positions.dtype)
    first_positions[row_indices] = len(row_indices)
    np.minimum.at(first_positions, row_indices, positions)
    is_first = first_positions.take(row_indices) == positions
    first_occurrences = is_first.nonzero()[0]
    repeats = (~is_first).nonzero()[0]
    distinct_rows = row_indices.take(first_occurrences)
    row_sums = totals.take(distinct_rows, axis=0)
    row_sums += values.take(first_occurrences, axis=0)
    totals.view(_ROW_DTYPE).put(distinct_rows, row_sums.view(_ROW_DTYPE))
    pair_indices = (row_indices.take(repeats) * _PAIRS_PER_ROW).repeat(_PAIRS_PER_ROW)
    pair_indices += _PAIR_INDICES[: len(pair_indices)]
    np.add.at(
        totals.view(np.complex64).ravel(),
        pair_indices,
        values.take(repeats, axis=0).view(np.complex64).ravel(),
    )


def gradient_step(
    weights: np.ndarray, curvature: np.ndarray, counts: np.ndarray, templates: Templates
) -> None:
    """Apply one gradient ascent step in place, dividing each weight's update by its accumulated curvature.

    A token's features are correlated, so the step is also divided by the square root of the number of templates.
    """
    observed, expected = counts
    curvature += (observed + expected) / 2
    weights += (
        (observed - expected)
        / (curvature + _PRIOR_CURVATURE)
        / np.float32(len(templates) ** 0.5)
    )
    np.clip(
        weights, -_MAX_SCORE / len(templates), _MAX_SCORE / len(templates), out=weights
    )
