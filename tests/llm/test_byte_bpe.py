import os
import random
from base64 import b64decode
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tillmark.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, ByteBpe
from tillmark.llm.perfect_hash import PerfectHash
from tillmark.operators.frames import create_local_dataframe

TEXT_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\u00a0\u2003\u200b\0aeZ7٣½é漢🙂.'-@[`{×"]
TEXT_FRAGMENTS += ["'s", "'LL", " the", "ing", "<|endoftext|>", "e\u0301"]


@given(
    st.sets(st.binary(max_size=4), min_size=1, max_size=200).map(list),
    st.lists(st.binary(max_size=4)),
)
def test_hash_is_minimal_and_perfect(keys, other_keys):
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    lookup_keys = keys + other_keys
    assert table.indexes(lookup_keys).tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, bpe):
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    reference_encoding = tiktoken.Encoding(
        "published", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(2000)
    ]
    texts += [None, "", "twice", "twice", "a" * 20_001, " " * 999]
    texts += [generate_text(rng, 4000).replace(" ", ""), generate_text(rng, 400_000)]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    result = (
        docs.select("text", bpe.encode("text").alias("ids"))
        .select("*", bpe.decode("ids"))
        .toArrow()
    )
    assert len(result) == len(texts)
    for text, ids, decoded in zip(*(column.to_pylist() for column in result.columns)):
        assert ids == reference_encoding.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_handles_invalid_ids_nulls_and_empty_input(spark, bpe):
    ids_df = create_local_dataframe(
        spark,
        [(None,), ([],), ([64, 50_256],), ([-1],), ([None],), ([64, 65],)],
        "ids array<int>",
    )
    assert [row[0] for row in ids_df.select(bpe.decode("ids")).collect()] == [
        b"",
        b"",
        None,
        None,
        None,
        b"ab",
    ]
    assert documents(spark, [(1, None)]).select(bpe.encode("text")).first()[0] == []
    assert documents(spark, []).select(bpe.decode(bpe.encode("text"))).collect() == []


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError):
        ByteBpe({b"a": 0})
