import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tillmark.operators.frames import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, rows, benchmark_items) -> str:
    documents = [
        (doc_id, text, lang, None, len(text) if text else None)
        for doc_id, text, lang in rows
    ]
    with_conflicting_columns(
        create_local_dataframe(spark, documents, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_dataframe(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the stages in sequence and return the input DataFrame followed by each stage's output."""
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 30)
    original_text = generate_text(rng, 200)
    # The email address is synthetic.
    pii_text = f"{generate_text(rng, 60)} jo [at] example [dot] com"
    rows = [
        (1, None, None),
        (2, "", "aa"),
        (3, generate_text(rng, 90, "αβ γδ εζ".split()), None),
    ]
    rows += [
        (4, original_text, "aa"),
        (4, original_text, "aa"),
        (5, replace_random_words(rng, original_text, 2), "aa"),
    ]
    rows += [
        (
            6,
            f"{generate_text(rng, 50)} {replace_random_words(rng, benchmark_item, 3)}",
            "aa",
        ),
        (7, pii_text, None),
    ]
    rows += [(None, generate_text(rng, 80_000), "aa")]
    rows += [
        (doc_id, generate_text(rng, rng.randint(5, 150)), "aa")
        for doc_id in range(10, 60)
    ]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, [benchmark_item, None]
    )
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{corpus_dir}/{name}"))
    return stage_dfs


def test_each_stage_drops_only_expected_documents(outputs):
    clean_ids = list(range(10, 60))
    assert [
        sorted(row.doc_id or 0 for row in df.select("doc_id").collect())
        for df in outputs[1:]
    ] == [
        [0, 4, 4, 5, 6, 7, *clean_ids],
        [0, 4, 6, 7, *clean_ids],
        *[[0, 4, 7, *clean_ids]] * 3,
    ]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_tokens_decode_to_redacted_text(outputs, bpe):
    redacted_row = outputs[-2].filter("doc_id = 7").first()
    assert redacted_row.text.endswith(" <EMAIL>") and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert (
        outputs[-1].filter("doc_id = 7").select(bpe.decode("token_ids")).first()[0]
        == redacted_row.text.encode()
    )
    assert outputs[-1].filter("NOT round_trips").count() == 0


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
