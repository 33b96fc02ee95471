"""Split conversations into training windows that fit a token budget."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnull,
    monotonically_increasing_id,
    xxhash64,
)

from tillmark.llm.batches import map_groups
from tillmark.llm.chat_template import BODY, CLOSE, render_turn
from tillmark.llm.texts import text_of
from tillmark.operators.joins import null_safe_join
from tillmark.operators.lineage import spill
from tillmark.operators.ordering import with_running_total

SYSTEM, ASSISTANT = "system", "assistant"

_WINDOW_SCHEMA = (
    "first_turn long, context_turns int, new_turns int, n_tokens long, over_budget boolean, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits: `tokens` in total, including up to `history_tokens` and `history_turns` of repeated history.

    Conversations are split into sections of `section_turns` turns, and a window's new turns never cross a section
    boundary. This allows a conversation of any length to be processed in parallel across tasks.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    section_turns: int = 512

    def __post_init__(self) -> None:
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.section_turns
        ):
            raise ValueError(
                "tokens must be positive, and history neither negative nor as long as a section"
            )


def build_chat_windows(
    turns_df: DataFrame,
    count_tokens: Callable[[Column], Column],
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Build windows of complete turns from the `conv_id`, `turn`, `role` and `text` columns, ignoring any others.

    A window's `text` starts with `context_turns` turns repeated from earlier windows: the conversation's initial
    system turn, if any, and recent history. These are followed by `new_turns` turns, starting at position
    `first_turn` (1-based). `loss_spans` mark the text of each new assistant turn (in code points, end exclusive), so
    each is trained on exactly once. `count_tokens` returns the token count of one rendered turn.

    Turns are never truncated: if one doesn't fit alongside the system turn, its window is flagged `over_budget`. A
    null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Turns are ordered by
    `turn` (nulls last), then role and text; duplicate rows count as separate turns. Empty input yields no windows.
    """
    rendered = render_turn(text_of("role"), text_of("text")).alias("rendered")
    rendered_df = turns_df.select(
        "conv_id",
        "turn",
        text_of("role").alias("role"),
        text_of("text").alias("text"),
        rendered,
    )
    token_counts_df = spill(
        rendered_df.select(
            "*", count_tokens(col("rendered")).cast("long").alias("tokens")
        ).withColumn("row", monotonically_increasing_id())
    )
    numbered_df = with_running_total(
        token_counts_df,
        [asc_nulls_last("turn"), "role", "text", "row"],
        "tokens",
        within=["conv_id"],
    )
    numbered_df = spill(
        numbered_df.select(
            "conv_id", "position", "running", "tokens", "role", "rendered"
        )
    )
    return map_groups(
        _assign_sections(numbered_df, budget),
        xxhash64(isnull("conv_id"), "conv_id", "section"),
        partial(_split_sections_into_windows, budget),
        f"conv_id {turns_df.schema['conv_id'].dataType.simpleString()}, {_WINDOW_SCHEMA}",
    )


def _assign_sections(numbered_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to its section and replicate it to later sections that may need it as context."""
    section_size = budget.section_turns
    section_expr = f"(position - 1) div {section_size}"
    lookahead_expr = f"(position - 1 + {budget.history_turns}) div {section_size}"
    sectioned_df = numbered_df.withColumn(
        "section", expr(f"explode(sequence({section_expr}, {lookahead_expr}))")
    )
    later_sections_df = numbered_df.filter(
        f"position > 1 AND (position - 1) % {section_size} = 0"
    ).selectExpr("conv_id", f"{section_expr} AS section")
    system_turns_df = numbered_df.filter(
        (col("position") == 1) & (col("role") == SYSTEM)
    )
    return sectioned_df.unionByName(
        null_safe_join(system_turns_df, later_sections_df, ["conv_id"], "inner")
    )


def _split_sections_into_windows(
    budget: WindowBudget, offsets: np.ndarray, conv_ids: pa.Array, *columns: pa.Array
) -> tuple:
    positions, running_totals, token_counts, roles, rendered, sections = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    first_rows, windows = [], []
    for start, end in pairwise(offsets):
        rows = start + np.argsort(positions[start:end])
        system_rows = (
            rows[:1]
            if positions[rows[0]] == 1 and roles[rows[0]] == SYSTEM
            else rows[:0]
        )
        first_new = np.searchsorted(
            positions[rows], sections[start] * budget.section_turns + 1
        )
        spans = _spans(
            running_totals[rows],
            token_counts[rows],
            first_new,
            len(system_rows),
            budget,
        )
        for history_start, new_start, new_end in spans:
            context_rows = [
                *(system_rows if new_start else ()),
                *rows[history_start:new_start],
            ]
            new_rows = rows[new_start:new_end]
            total_tokens = int(token_counts[[*context_rows, *new_rows]].sum())
            text, loss_spans = _concat_turns(
                rendered[context_rows], rendered[new_rows], roles[new_rows]
            )
            first_rows.append(new_rows[0])
            windows.append(
                (
                    positions[new_rows[0]],
                    len(context_rows),
                    len(new_rows),
                    total_tokens,
                    total_tokens > budget.tokens,
                    text,
                    loss_spans,
                )
            )
    return conv_ids.take(pa.array(first_rows, pa.int64())), *(
        [window[field] for window in windows] for field in range(7)
    )


def _spans(
    running_totals: np.ndarray,
    token_counts: np.ndarray,
    new_start: int,
    num_system_turns: int,
    budget: WindowBudget,
) -> Iterator[tuple[int, int, int]]:
    """Yield the turn indices `(history_start, new_start, new_end)` for each window, with `new_end` exclusive.

    Both ends are found by binary search over the prefix sums. History is trimmed if needed to fit the first new turn.
    """
    token_offsets = running_totals - token_counts
    while new_start < len(token_counts):
        available_tokens = budget.tokens - (
            token_counts[:num_system_turns].sum() if new_start else 0
        )
        history_budget = max(
            0, min(budget.history_tokens, available_tokens - token_counts[new_start])
        )
        history_start = np.searchsorted(
            token_offsets, token_offsets[new_start] - history_budget
        )
        history_start = min(
            new_start,
            max(history_start, new_start - budget.history_turns, num_system_turns),
        )
        new_end = max(
            new_start + 1,
            np.searchsorted(
                running_totals, token_offsets[history_start] + available_tokens, "right"
            ),
        )
        yield history_start, new_start, new_end
        new_start = new_end


def _concat_turns(
    context_turns: np.ndarray, new_turns: np.ndarray, roles: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    offset = sum(map(len, context_turns))
    loss_spans = []
    for turn, role in zip(new_turns, roles):
        if role == ASSISTANT:
            loss_spans.append(
                (offset + turn.index(BODY) + len(BODY), offset + len(turn) - len(CLOSE))
            )
        offset += len(turn)
    return "".join([*context_turns, *new_turns]), loss_spans
