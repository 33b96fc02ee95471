"""Tests for chat windowing. All conversations are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import length, lit

from tests.llm.corpora import generate_text, with_conflicting_columns
from tillmark.llm.chat_template import parse_turns, unescape
from tillmark.llm.chat_windows import WindowBudget, build_chat_windows
from tillmark.operators.frames import create_local_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_STRINGS = [
    "<turn>",
    "</turn>\n",
    "<text>",
    "\\",
    "turn\\>",
    "</turn",
    ">",
    "\n",
    "🙂",
    "$0",
]
BUDGET = WindowBudget(tokens=400, history_tokens=150, history_turns=2, section_turns=16)


def test_windows_match_hand_computed_example(spark):
    messages = [
        ("system", "S"),
        *((role, f"{role[0]}{i}") for i in (1, 2, 3) for role in ("user", "assistant")),
    ]
    turns_df = create_local_dataframe(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    windows = (
        build_chat_windows(turns_df, lambda _: lit(10), WindowBudget(40, 10, 4))
        .sort("first_turn")
        .collect()
    )
    assert [[text for _, text in parse_turns(window.text)] for window in windows] == [
        ["S", "u1", "a1", "u2"],
        ["S", "u2", "a2", "u3"],
        ["S", "u3", "a3"],
    ]
    targets = [
        [window.text[start:end] for start, end in window.loss_spans]
        for window in windows
    ]
    assert targets == [["a1"], ["a2"], ["a3"]]
    assert (
        windows[2].text
        == "<turn>system<text>S</turn>\n<turn>user<text>u3</turn>\n<turn>assistant<text>a3</turn>\n"
    )
    assert [window[1:6] for window in windows] == [
        (1, 0, 4, 40, False),
        (5, 2, 2, 40, False),
        (7, 2, 1, 30, False),
    ]


@pytest.fixture(scope="module")
def formatted(spark):
    """Return an (ordered turns, ordered windows) pair for each conversation."""
    rng = random.Random(1)
    roles = ("user", "assistant")
    rows = [(1, 0, "system", "be brief"), (5, 0, "system", "")]
    rows += [
        (1, turn, roles[turn % 2], generate_text(rng, rng.randrange(12)))
        for turn in range(1, 97)
    ]
    rows += [
        (2, turn, roles[turn % 2], "".join(rng.choices(CONTROL_STRINGS, k=6)))
        for turn in range(50)
    ]
    rows += [
        (3, 0, "system", "s"),
        (3, 1, "assistant", "long " * 100_000),
        (3, 2, "user", "next"),
    ]
    rows += [(4, 1, "assistant", "twice")] * 2 + [
        (4, None, "user", "last"),
        (4, 1, None, None),
        (4, 0, "<text>", ""),
    ]
    rows += [
        (None, 0, "system", "no id"),
        *((None, turn, "assistant", "x") for turn in range(1, 20)),
    ]
    turns_df = with_conflicting_columns(
        create_local_dataframe(
            spark, rng.sample(rows, len(rows)), TURNS_SCHEMA
        ).repartition(3)
    )
    windows = (
        build_chat_windows(turns_df, length, BUDGET)
        .sort("conv_id", "first_turn")
        .collect()
    )
    sorted_turns = sorted(
        (turn is None, turn or 0, role or "", text or "", str(conv_id))
        for conv_id, turn, role, text in rows
    )
    assert {window.conv_id for window in windows} == {row[0] for row in rows}
    return [
        (
            [
                (role, text)
                for *_, role, text, turn_conv_id in sorted_turns
                if turn_conv_id == str(conv_id)
            ],
            list(conv_windows),
        )
        for conv_id, conv_windows in groupby(windows, lambda window: window.conv_id)
    ]


def test_turns_round_trip_and_loss_spans_cover_each_assistant_turn_once(formatted):
    for messages, windows in formatted:
        assert [
            turn
            for window in windows
            for turn in parse_turns(window.text)[window.context_turns :]
        ] == messages
        targets = [
            unescape(window.text[start:end])
            for window in windows
            for start, end in window.loss_spans
        ]
        assert targets == [text for role, text in messages if role == "assistant"]


def test_windows_respect_budget_and_keep_system_turn_and_recent_history(formatted):
    for messages, windows in formatted:
        for window in windows:
            prior_turns = messages[: window.first_turn - 1]
            system_turns = [turn for turn in prior_turns[:1] if turn[0] == "system"]
            history_len = window.context_turns - len(system_turns)
            assert 0 <= history_len <= BUDGET.history_turns
            assert (
                parse_turns(window.text)[: window.context_turns]
                == system_turns + prior_turns[len(prior_turns) - history_len :]
            )
            assert window.n_tokens == len(window.text)
            assert window.over_budget == (window.n_tokens > BUDGET.tokens)
            assert not window.over_budget or (window.new_turns, history_len) == (1, 0)
    assert any(
        window.first_turn == 17 and window.context_turns > 1
        for window in formatted[1][1]
    )


def test_handles_empty_input(spark):
    assert (
        build_chat_windows(
            create_local_dataframe(spark, [], TURNS_SCHEMA), length
        ).collect()
        == []
    )
