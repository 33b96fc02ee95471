import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tillmark.llm.language_id import fit_language_centroids, identify_language
from tillmark.llm.reports import language_predictions, read_table
from tillmark.operators.frames import create_local_dataframe

# Synthetic languages. "cc" is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ba ke mi lo tu ra".split()),
    ("bb", "sch ung ke lo ein ßt".split()),
    ("cc", "zo vi qua ry xe lo".split()),
    ("cc", "да не ко ли мо ру".split()),
]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, rng.randint(10, 200), syllables))
        for lang, syllables in LANGUAGE_SYLLABLES
        for _ in range(60)
    ]
    edge_case_rows = [(None, "αβγ δεζ"), ("dd", None), ("dd", "123"), *[rows[0]] * 100]
    return create_local_dataframe(
        spark, rows + edge_case_rows, "lang string, text string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_centroids(
        with_conflicting_columns(labelled), sample_per_language=40
    )


def test_held_out_accuracy_on_sample_dataset(spark, delivered):
    predictions_df = language_predictions(spark, delivered).join(
        read_table(spark, delivered, "documents"), "doc_id"
    )
    metrics = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(int(rejected))")
        .first()
    )
    assert metrics[0] > 0.97 and metrics[1] < 0.05


def test_identifies_every_script_of_a_language_even_in_short_texts(spark, model):
    rng = random.Random(2)
    cases = [
        (lang, generate_text(rng, length, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES
        for length in (4, 30, 3000)
    ]
    predictions = identify_language(
        create_local_dataframe(spark, cases, "lang string, text string"), model
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0 < row.score <= 1 for row in predictions)


def test_handles_edge_cases_and_rejects_unknown_languages(spark, model):
    rng = random.Random(3)
    long_text = (
        "1 " * 400_000 + generate_text(rng, 50, LANGUAGE_SYLLABLES[1][1]).upper()
    )
    unknown_lang_texts = [
        generate_text(rng, 80, "αβ γδ εζ ηθ".split()),
        generate_text(rng, 80, "wh of pp dj".split()),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ٣"),
        (4, unknown_lang_texts[0]),
        (5, unknown_lang_texts[1]),
        (6, long_text),
        (6, long_text),
    ]
    predictions_df = identify_language(
        with_conflicting_columns(documents(spark, rows)), model
    ).sort("doc_id")
    results = [
        tuple(row)
        for row in predictions_df.select("lang_pred", "score", "rejected").collect()
    ]
    assert results[:3] == [("und", 0.0, True)] * 3
    assert all(
        lang in ("aa", "bb", "cc") and rejected for lang, _, rejected in results[3:5]
    )
    assert results[5] == results[6] and results[5][::2] == ("bb", False)


def test_score_does_not_depend_on_adjacent_rows(spark, model):
    texts = [("bake milo",), ("x",), ("bake milo",), ("",), ("bake milo",)]
    scores = [
        row.score
        for row in identify_language(
            create_local_dataframe(spark, texts, "text string"), model
        ).collect()
    ]
    assert scores[0] == scores[2] == scores[4]


def test_model_does_not_depend_on_partitioning(labelled, model):
    refitted_model = fit_language_centroids(
        labelled.repartition(4), sample_per_language=40
    )
    assert set(model.languages) == {"aa", "bb", "cc"}
    np.testing.assert_array_equal(refitted_model.centroids, model.centroids)


def test_ties_break_alphabetically_even_when_all_texts_are_duplicates(spark):
    duplicates_df = create_local_dataframe(
        spark,
        [("zz", "same text"), ("yy", "same text")] * 500,
        "lang string, text string",
    )
    predictions_df = identify_language(
        duplicates_df, fit_language_centroids(duplicates_df, sample_per_language=2)
    )
    assert {(row.lang_pred, row.rejected) for row in predictions_df.collect()} == {
        ("yy", False)
    }


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, []).withColumn("lang", lit("aa"))
    assert identify_language(empty_df, model).collect() == []
    assert (
        identify_language(
            documents(spark, [(1, "text")]), fit_language_centroids(empty_df)
        )
        .first()
        .lang_pred
        == "und"
    )
