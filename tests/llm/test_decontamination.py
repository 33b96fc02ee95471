import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm import ragged
from tillmark.llm.alignment import compute_local_alignments
from tillmark.llm.decontamination import drop_contaminated, find_leaks

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def smith_waterman_score(item: list, passage: list) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1][j - 1] + (2 if item_word == passage_word else -1)
            scores[i][j] = max(0, diagonal, scores[i - 1][j] - 1, scores[i][j - 1] - 1)
    return max(map(max, scores))


def create_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_alignments_match_reference_smith_waterman(pairs):
    ragged_arrays = [
        (
            np.concatenate(sequences),
            ragged.lengths_to_offsets(list(map(len, sequences))),
        )
        for sequences in zip(*pairs)
    ]
    for (item, passage), score, start, end in zip(
        pairs, *compute_local_alignments(*ragged_arrays)
    ):
        assert (
            score
            == smith_waterman_score(item, passage)
            == smith_waterman_score(item, passage[start:end])
        )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    boilerplate = "which of the following is true"
    items = {
        1: generate_text(rng, 40),
        2: generate_text(rng, 30),
        3: generate_text(rng, 500),
        4: None,
        5: "",
        6: "too short",
    }
    items |= {
        item_id: f"{boilerplate} {generate_text(rng, 25)}" for item_id in range(10, 40)
    }
    item2_words = items[2].split()
    rows = [
        (1, f"{generate_text(rng, 100)} {items[1]} {generate_text(rng, 50)}"),
        (2, f"{generate_text(rng, 120)} {replace_random_words(rng, items[1], 10)}"),
        (
            3,
            " ".join(
                [
                    *item2_words[:8],
                    "“well”,",
                    "then",
                    *item2_words[8:20],
                    *item2_words[23:],
                ]
            ).upper(),
        ),
        (4, f"{generate_text(rng, 80_000)} {' '.join(items[3].split()[301:330])}"),
        (5, " ".join(rng.sample(items[1].split(), 40))),
        (
            6,
            f"{generate_text(rng, 30)} {' '.join(item2_words[:5])} {boilerplate} {generate_text(rng, 30)} too short",
        ),
        (7, None),
        (8, ""),
        (None, items[12]),
        *[(9, items[2])] * 2,
        *(
            (doc_id, f"{generate_text(rng, 20)} {items[11]}")
            for doc_id in range(100, 300)
        ),
        *((doc_id, generate_text(rng, 100)) for doc_id in range(300, 600)),
    ]
    return items, rows


def test_find_leaks_flags_only_contaminated_documents(spark, planted):
    items, rows = planted
    benchmark_df = with_conflicting_columns(
        create_benchmark_df(spark, [*items.items(), (1, items[1])])
    )
    leak_rows = find_leaks(
        with_conflicting_columns(documents(spark, rows)), benchmark_df
    ).collect()
    leaks = {(row.doc_id, row.item_id): row for row in leak_rows}
    hot_item_pairs = {(doc_id, 11) for doc_id in range(100, 300)}
    assert len(leak_rows) == len(leaks) and leaks.keys() == {
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 3),
        (9, 2),
        (None, 12),
        *hot_item_pairs,
    }
    assert leaks[1, 1][2:] == (80, 1.0, 100, 140)
    assert leaks[2, 1].score == smith_waterman_score(
        items[1].split(), rows[1][1].split()
    )
    assert leaks[3, 2].score == 27 * 2 - 2 - 3
    assert (leaks[4, 3].start_word, leaks[4, 3].end_word) == (80_000, 80_029)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark, planted):
    items, rows = planted
    docs = with_conflicting_columns(documents(spark, [*rows, rows[-1]]))
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, items.items()))
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        5,
        6,
        7,
        8,
        *range(300, 600),
        599,
    ]


@pytest.mark.parametrize("questions", [17, 600])
def test_detects_passage_shared_by_many_items(spark, questions):
    # A synthetic reading-comprehension passage shared by many questions.
    rng = random.Random(2)
    passage = generate_text(rng, 50)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (item_id, f"{passage} {generate_text(rng, 10)}")
            for item_id in range(questions)
        ],
    )
    rows = [
        (1, f"{generate_text(rng, 30)} {passage}"),
        *((doc_id, generate_text(rng, 100)) for doc_id in range(2, 100)),
    ]
    docs = documents(spark, rows)
    leak_rows = sorted(map(tuple, find_leaks(docs, benchmark_df).collect()))
    assert leak_rows == [
        (1, item_id, 100, 100 / 120, 30, 80) for item_id in range(questions)
    ]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, benchmark_df).collect()
    ) == [*range(2, 100)]


def test_common_word_question_keeps_seeds_when_passage_is_shared(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 40)
    question = generate_text(rng, 14)
    items = [
        (0, f"{passage} {question}"),
        *((item_id, f"{passage} {generate_text(rng, 14)}") for item_id in range(1, 20)),
    ]
    leak_rows = find_leaks(
        documents(spark, [(1, question)]), create_benchmark_df(spark, items)
    ).collect()
    assert [row[:3] for row in leak_rows] == [(1, 0, 28)]


def test_handles_empty_input(spark):
    assert (
        find_leaks(
            documents(spark, []), create_benchmark_df(spark, [(1, "one small item")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "one small text")]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
