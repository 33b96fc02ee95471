"""Vectorized Smith-Waterman local alignment for batches of short word sequence pairs."""

import numpy as np

from tillmark.llm import ragged

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

# Each cell packs the alignment's start position in the passage into these low bits, and its score into the high bits.
_START_BITS = 16


def _pad_sequences(values: np.ndarray, offsets: np.ndarray, filler: int) -> np.ndarray:
    lengths = np.diff(offsets)
    padded = np.full((len(lengths), lengths.max()), filler, np.int32)
    padded[ragged.segment_ids(offsets), ragged.concat_ranges(0, lengths)] = values
    return padded


def compute_local_alignments(
    items: tuple[np.ndarray, np.ndarray], passages: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best alignment score and that alignment's start and end positions in the passage.

    Both arguments are tuples of non-negative word IDs and offsets; sequences must be shorter than 2^14 words. The
    scoring matrices of all pairs are filled together, row by row. With a linear gap penalty, a cell's dependency on
    its left neighbour reduces to a cumulative maximum.
    """
    item_words = _pad_sequences(*items, filler=-1)
    passage_words = _pad_sequences(*passages, filler=-2)
    num_pairs, width = passage_words.shape
    match, mismatch, gap = (
        np.int32(score << _START_BITS)
        for score in (MATCH_SCORE, MISMATCH_SCORE, GAP_SCORE)
    )
    initial_row = np.arange(width + 1, dtype=np.int32)
    gap_penalties = initial_row * gap
    row = np.tile(initial_row, (num_pairs, 1))
    best = row.copy()
    for word in item_words.T:
        diagonal = row[:, :-1] + np.where(
            passage_words == word[:, None], match, mismatch
        )
        row = np.maximum(row + gap, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    ends = (best >> _START_BITS).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(num_pairs), ends], 1 << _START_BITS)
    return scores, starts, ends
