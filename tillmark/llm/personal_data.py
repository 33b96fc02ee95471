"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillmark.llm.batches import computed, with_computed_columns
from tillmark.llm.deobfuscation import OBFUSCATION_PREFILTER, NormalizedText
from tillmark.llm.texts import text_of

PII_KINDS = ("email", "ip", "card", "phone")

# Each pattern reads a character a bounded number of times, so catastrophic backtracking cannot hang a task.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_REGEX = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_REGEX = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN_REGEX = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_REGEX = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS_TABLE = str.maketrans("", "", "+ ().-")


class PiiSpan(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `pii_spans`: each match's `kind`, `start` and `end` (code points, end exclusive), sorted by kind and start.

    The raw text is searched first, then again after normalising homoglyphs, spelled-out digits and at/dot
    obfuscation. Matches from the second pass are flagged `disguised`; their offsets also refer to the original text.
    A null or empty text has no spans. Each row is searched in full and independently. An existing `pii_spans` column
    is replaced.
    """
    schema = "pii_spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    return with_computed_columns(
        docs, lambda texts: [_find_spans_in_batch(texts)], schema, text_of(text_column)
    )


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the spans detected by `find_personal_data` with tags such as `<EMAIL>`.

    Overlapping spans are merged under the first span's tag. All rows and other columns are preserved, and a null text
    stays null.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, _find_spans_in_batch(texts))
        ]

    redacted_text = computed(redact_batch, "string", text_of(text_column))
    return docs.withColumn(text_column, coalesce(redacted_text, text_column))


def _find_spans_in_batch(texts: pa.Array) -> list[list[PiiSpan]]:
    """Find each text's PII spans. Two regex prefilters let most texts skip normalisation and many skip the search."""
    prefilter_masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (OBFUSCATION_PREFILTER, "[0-9@]")
    )
    return [
        (
            find_pii_spans(text.as_py())
            if may_have_obfuscated_pii
            else list(_match_identifiers(text.as_py())) if may_have_plain_pii else []
        )
        for text, may_have_obfuscated_pii, may_have_plain_pii in zip(
            texts, *prefilter_masks
        )
    ]


def find_pii_spans(text: str) -> list[PiiSpan]:
    plain_spans = list(_match_identifiers(text))
    normalised = NormalizedText(text)
    if normalised.text == text:
        return plain_spans
    normalised_spans = _match_identifiers(normalised.text)
    obfuscated_spans = (
        PiiSpan(span.kind, *normalised.source_span(span.start, span.end), True)
        for span in normalised_spans
    )
    return sorted(
        [
            *plain_spans,
            *(span for span in obfuscated_spans if _is_new_span(span, plain_spans)),
        ],
        key=_span_sort_key,
    )


def _span_sort_key(span: PiiSpan) -> tuple[int, int, int]:
    return PII_KINDS.index(span.kind), span.start, span.end


def _is_new_span(span: PiiSpan, plain_spans: list[PiiSpan]) -> bool:
    """Check that `span` does not duplicate a plain match of the same kind.

    An email address may be partly obfuscated, so it counts as new if it extends a plain match. A valid plain number
    is never extended by the surrounding words.
    """
    index = bisect_left(
        plain_spans, (PII_KINDS.index(span.kind), span.end), key=_span_sort_key
    )
    previous_span = plain_spans[index - 1] if index else None
    if (
        previous_span is None
        or previous_span.kind != span.kind
        or previous_span.end <= span.start
    ):
        return True
    return span.kind == "email" and (
        span.start < previous_span.start or span.end > previous_span.end
    )


def _match_identifiers(text: str) -> Iterator[PiiSpan]:
    """Yield the leftmost non-overlapping matches of each kind. Matches that fail validation are dropped."""
    last_end = 0
    for match in _EMAIL_DOMAIN_REGEX.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, match.start()) + 1)
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            last_end = match.end()
            yield PiiSpan("email", start, last_end)
    for kind, pattern, is_valid in (
        ("ip", _IPV4_REGEX, _is_valid_ipv4),
        ("card", _DIGIT_RUN_REGEX, _is_valid_card),
        ("phone", _INTERNATIONAL_PHONE_REGEX, _is_valid_phone),
    ):
        yield from (
            PiiSpan(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_valid_ipv4(written: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in written.split("."))


def _is_valid_card(written: str) -> bool:
    digits = written.translate(_STRIP_SEPARATORS_TABLE)
    luhn_terms = (
        sum(divmod(int(digit) << (position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_valid_phone(written: str) -> bool:
    return 8 <= len(written.translate(_STRIP_SEPARATORS_TABLE)) <= 15


def _redact_spans(text: str, spans: list[PiiSpan]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += (text[cursor : span.start], f"<{span.kind.upper()}>")
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
