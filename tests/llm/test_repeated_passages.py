import random
from collections import Counter
from itertools import groupby, permutations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tillmark.llm import ragged
from tillmark.llm.hashing import GOLDEN_GAMMA
from tillmark.llm.repeated_passages import remove_repeated_passages
from tillmark.llm.suffix_sort import (
    HashCollision,
    Suffixes,
    find_repeats_around_anchors,
)

BYTE_STRINGS = st.text("ab\0", max_size=12).map(str.encode)


def pack_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(strings), np.uint8), ragged.lengths_to_offsets(
        list(map(len, strings))
    )


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[offset : offset + min_bytes])
        for text in texts
        for offset in range(len(text) - min_bytes + 1)
    )
    docs_df = with_conflicting_columns(documents(spark, rows, partitions=3))
    cleaned_df = remove_repeated_passages(docs_df, min_bytes, **options)
    assert cleaned_df.columns == [*docs_df.columns, "removed_spans", "kept_bytes"]
    results = cleaned_df.collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    for row in results:
        text = (row.text or "").encode()
        removed_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - min_bytes + 1):
            if window_counts[hash(text[offset : offset + min_bytes])] > 1:
                removed_mask[offset : offset + min_bytes] = True
        assert row.kept_bytes == np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        span_lengths = [
            len(list(run)) for is_removed, run in groupby(removed_mask) if is_removed
        ]
        assert [end - start for start, end in row.removed_spans] == span_lengths


@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=11), min_size=1, max_size=3)
)
def test_sorts_suffixes_within_each_bucket(buckets):
    strings = [string for bucket in buckets for string in bucket]
    data, offsets = pack_strings(strings)
    suffixes = Suffixes(data, offsets[:-1], np.diff(offsets), GOLDEN_GAMMA)
    order, lcp_lengths = suffixes.sort(
        ragged.lengths_to_offsets(list(map(len, buckets)))
    )
    assert [strings[index] for index in order] == [
        string for bucket in buckets for string in sorted(bucket)
    ]
    for rank in np.flatnonzero(lcp_lengths >= 0):
        assert lcp_lengths[rank] == len(
            commonprefix([strings[order[rank - 1]], strings[order[rank]]])
        )


@given(
    st.lists(st.tuples(BYTE_STRINGS, BYTE_STRINGS), min_size=1, max_size=9),
    st.integers(1, 6),
)
def test_match_lengths_equal_pairwise_comparison(fragments, min_bytes):
    expected = np.zeros((2, len(fragments)), int)
    for (index, (prefix, suffix)), (_, (other_prefix, other_suffix)) in permutations(
        enumerate(fragments), 2
    ):
        match_lengths = len(commonprefix([prefix[::-1], other_prefix[::-1]])), len(
            commonprefix([suffix, other_suffix])
        )
        if sum(match_lengths) >= min_bytes:
            expected[:, index] = np.maximum(expected[:, index], match_lengths)
    prefix_lengths = np.array([len(prefix) for prefix, _ in fragments])
    bucket_offsets = np.array([0, len(fragments)])
    actual = find_repeats_around_anchors(
        *pack_strings([prefix + suffix for prefix, suffix in fragments]),
        prefix_lengths,
        bucket_offsets,
        min_bytes,
    )
    np.testing.assert_array_equal(actual, expected)


def test_detects_hash_collision_and_retries_with_next_base():
    """With a hash base of 1, all anagrams collide."""
    args = (*pack_strings([b"xabc", b"xcba"]), np.array([0, 0]), np.array([0, 2]), 4)
    with pytest.raises(HashCollision):
        find_repeats_around_anchors(*args, bases=[1])
    assert not np.any(find_repeats_around_anchors(*args, bases=[1, GOLDEN_GAMMA]))


def test_handles_length_threshold_and_edge_case_rows(spark):
    rng = random.Random(1)
    at_threshold = generate_text(rng, 90)[:400]
    below_threshold = generate_text(rng, 90)[:399]
    repeated_text = generate_text(rng, 100)
    duplicate_text = generate_text(rng, 70)
    split_text = generate_text(rng, 100)
    rows = [
        *(
            (
                doc_id,
                f"{generate_text(rng, 80)}{doc_id}{at_threshold}{doc_id}{below_threshold}{doc_id}",
            )
            for doc_id in range(3)
        ),
        (3, f"{repeated_text} and {repeated_text}"),
        (4, "é" * 200),
        (5, "ü" * 201),
        (6, f"{generate_text(rng, 30_000)}!{at_threshold}"),
        *[(7, duplicate_text)] * 2,
        *[(8, "a short copy")] * 2,
        (9, split_text),
        (10, split_text[:350]),
        (11, split_text[350:]),
        (12, "la " * 30_000),
        (None, f"é{at_threshold}"),
        (13, None),
        (13, ""),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_finds_all_repeats_in_skewed_buckets(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(2)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(25)))

    rows = [
        (doc_id, f"{generate_noise()}a common passage{generate_noise()}")
        for doc_id in range(400)
    ]
    assert_matches_brute_force(spark, rows, 26, bucket_rows=6)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
