import random
from statistics import mean, pstdev

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import generate_text, with_conflicting_columns
from tillmark.llm.fingerprints import (
    GEAR_TABLE,
    ChunkingConfig,
    compare_texts,
    containment,
    fingerprint,
)
from tillmark.operators.frames import create_local_dataframe


def reference_chunks(text: bytes, config: ChunkingConfig) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(bytes(32) + text, -31):
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**32
        threshold = (
            2**32 // config.usual // 2
            if end - start <= config.usual
            else 2**32 // config.usual * 2
        )
        must_cut = end > start and end in (start + config.most, len(text))
        if must_cut or (end - start >= config.least and rolling_hash < threshold):
            chunks.append(text[start:end])
            start = end
    return chunks


@given(
    st.lists(st.binary(max_size=400), min_size=1, max_size=4),
    st.sampled_from([ChunkingConfig(), ChunkingConfig(2, 8, 12)]),
)
def test_batched_chunks_match_reference_rolling_hash(texts, config):
    assert list(config.chunks(texts)) == [
        reference_chunks(text, config) for text in texts
    ]


def test_chunk_sizes_have_expected_mean_and_low_variance():
    (chunks,) = ChunkingConfig().chunks(
        [generate_text(random.Random(1), 20_000).encode()]
    )
    sizes = list(map(len, chunks))
    assert 40 < mean(sizes) < 65 and pstdev(sizes) < 0.6 * mean(sizes)


def test_containment_handles_shifted_text_and_edge_cases(spark):
    rng = random.Random(2)
    text = generate_text(rng, 600)
    other_text = generate_text(rng, 600)
    long_text = generate_text(rng, 200_000)
    cases = {
        "same": (text, text, 1, 1),
        "shifted": (text, "é" + text, 0.95, 1),
        "inside": (text, f"{other_text} {text} {other_text}", 0.92, 1),
        "around": (f"{text} {other_text}", text, 0.45, 0.55),
        "unrelated": (text, other_text, 0, 0),
        "long": (long_text[-5000:], long_text, 0.95, 1),
        "periodic": ("ab " * 5000, "ab " * 5000, 1, 1),
        "both empty": (None, "", 1, 1),
        "empty part": ("", text, 0, 0),
        "empty whole": (text, None, 0, 0),
    }
    pairs = [(name, *case[:2]) for name, case in cases.items()]
    df = with_conflicting_columns(
        create_local_dataframe(spark, pairs * 2, "name string, a string, b string")
    )
    fingerprint_cols = [fingerprint("a"), fingerprint("b")]
    results = df.select(
        "name",
        *fingerprint_cols,
        containment(*fingerprint_cols),
        compare_texts("a", "b", "a"),
    ).collect()
    assert results[: len(cases)] == results[len(cases) :]
    for name, fingerprint_a, fingerprint_b, score, single_pass_result in results:
        assert single_pass_result == (
            [fingerprint_a, fingerprint_b, fingerprint_a],
            [score, 1],
        )
        text_a, text_b, min_score, max_score = cases[name]
        chunks_a, chunks_b = map(
            set,
            ChunkingConfig().chunks([(text_a or "").encode(), (text_b or "").encode()]),
        )
        assert min_score <= score <= max_score, name
        assert not chunks_a or score == pytest.approx(
            sum(map(len, chunks_a & chunks_b)) / sum(map(len, chunks_a))
        )
    assert df.limit(0).select(fingerprint("a")).collect() == []
    assert df.select(containment(lit(None), lit(None))).first()[0] == 1
