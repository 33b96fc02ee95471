"""Tests for PII detection and redaction. All addresses and numbers are fictitious."""

import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, with_conflicting_columns
from tillmark.llm.deobfuscation import OBFUSCATION_PREFILTER, NormalizedText
from tillmark.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)

OBFUSCATED_PII_CASES = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(AT)example(DOT)org"),
    ("email", "jo dot lee at mail dot example dot com"),
    ("email", "jo.lee at example.com"),
    ("email", "jo @ example . com"),
    ("email", "j\u043e@ex\u0430mple.c\u03bfm"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jo@exam\u200bple.com"),
    ("email", "\ufb01n{at}example.net"),
    ("email", "&#106;o&#x40;example&period;com"),
    ("email", "jo%40example%2Ecom"),
    ("email", "jo_at_mail_dot_example_dot_com"),
    ("email", "jo-AT-example-DOT-org"),
    ("email", "j o @ e x a m p l e . c o m"),
    ("email", "jo_at_example_dot_jp"),
    ("email", "jo_at_example_dot_museum"),
    ("email", "jo-at-example-dot-jp"),
    ("email", "jo@example dot ru"),
    ("email", "jo @example dot ru"),
    ("email", "jo @ example . travel"),
    ("email", "jo@example dot co dot jp"),
    ("email", "jo [at] mail.example dot ru"),
    ("email", "jo arroba example punto mx"),
    ("ip", "l92.O.2.1O"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "192 dot 0 dot 2 dot seven"),
    ("ip", "one nine two dot zero dot two dot one two"),
    ("ip", "١٩٢.٠.٢.٧"),
    ("card", "four one one one 1111 1111 one one one one"),
    ("card", "４１１１-１１１１-１１１１-１１１１"),
    ("card", "4lll 1111 I111 111l"),
    ("phone", "+1 555 O1O o123"),
    ("phone", "plus one triple five oh one double zero one two three"),
    ("phone", "plus one five five five zero one zero zero one two three"),
    ("phone", "+49 (drei null) 555 0100"),
]
NON_PII_TEXTS = [
    "look at example.com",
    "meet at the dot on the map",
    "one or two, un deux trois",
    "Он съел три яблока",
]
NON_PII_TEXTS += [
    "look-at-the-dot-plot",
    "I.O.l.o",
    "oh, a double six",
    "up 5%40 times",
    "&#0;&#55296;&#9999999;",
]
NON_PII_TEXTS += [
    "look at the dot plot",
    "look-at-the-dot-on-the-map",
    "thanks @jo.lee",
]
OBFUSCATION_FRAGMENTS = [
    *" .@(-1a)",
    "One",
    " six",
    " at ",
    " dot ",
    "plus ",
    "b.com",
    "org",
    "j_",
]
OBFUSCATION_FRAGMENTS += [
    *"Olé",
    "_at_b",
    "_dot_",
    "j @",
    " e x",
    "Double",
    " oh",
    "&#64;",
    "%4",
    "0",
]
PII_FRAGMENTS = [
    *"ab1 290.-+@_%()\n",
    "255",
    "256",
    "4111 1111 1111 1111",
    "x.org",
    "1.2.3.4",
    "+1 555",
]


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(int(digit) * 2) for digit in digits[-2::-2])
    return sum(map(int, digits[-1::-2] + doubled)) % 10 == 0


def reference_find_pii(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*PII_FRAGMENTS, " dot ", "[at]", "one ", "\u200b", "O", "%40"]
        ),
        max_size=25,
    ).map("".join)
)
def test_unobfuscated_spans_match_reference_regex_search(text):
    assert [
        span[:3] for span in find_pii_spans(text) if not span.disguised
    ] == reference_find_pii(text)


@pytest.mark.parametrize(("kind", "written"), OBFUSCATED_PII_CASES)
def test_obfuscated_pii_maps_to_source_offsets(kind, written):
    prefix = "🙂 \ufb03\u200b says (dot) so: "
    text = f"{prefix}{written}, bye"
    assert find_pii_spans(text) == [
        (kind, len(prefix), len(prefix) + len(written), True)
    ]
    assert pc.match_substring_regex(pa.array([written]), OBFUSCATION_PREFILTER)[
        0
    ].as_py()


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(OBFUSCATION_FRAGMENTS)))
def test_prefilter_matches_every_text_changed_by_normalization(fragments):
    text = "".join(fragments)
    assert (
        NormalizedText(text).text == text
        or pc.match_substring_regex(pa.array([text]), OBFUSCATION_PREFILTER)[0].as_py()
    )


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_is_not_flagged(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize("after", [" . Then", " point taken"])
@pytest.mark.parametrize(
    "address", ["jo@example.com", "jo@example.jp", "jo@example dot ru"]
)
def test_email_span_does_not_extend_into_next_sentence(address, after):
    assert [span[:3] for span in find_pii_spans(address + after)] == [
        ("email", 0, len(address))
    ]


def test_partially_obfuscated_email_returns_obfuscated_and_plain_spans():
    assert find_pii_spans("j\u043ehn@example.com") == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]
    assert find_pii_spans("+1 555 010 0123 one day") == [("phone", 0, 15, False)]


@given(
    st.lists(
        st.sampled_from(
            ["q", "z", " ", "\ufb01", "\u200b", " [at] ", "one two six ", "７"]
        ),
        max_size=20,
    )
)
def test_unchanged_characters_map_to_source_offsets(fragments):
    source = "".join(fragments)
    normalized = NormalizedText(source)
    source_spans = [
        normalized.source_span(*match.span())
        for match in re.finditer("[qz]", normalized.text)
    ]
    assert source_spans == [match.span() for match in re.finditer("[qz]", source)]


@pytest.mark.parametrize(
    "unit",
    "a|1|1.|a@|a.|+1|one |a dot |a at |( |a@a-|0|O|1l-|a |_at_a|a-dot-|&#1".split("|"),
)
def test_long_repetitive_input_runs_in_linear_time(unit):
    assert find_pii_spans(unit * 60_000 + ".1.1.1, jo@example.com")[0].kind == "email"


def test_detection_and_redaction_handle_edge_cases(spark):
    long_text = "é word " * 150_000 + "jo at example dot com"
    rows = [
        (1, None),
        (2, ""),
        (None, "at 192.0.2.7."),
        (3, long_text),
        (4, "clean"),
        (4, "clean"),
        (5, "é a@b.co"),
    ]
    docs = with_conflicting_columns(documents(spark, rows, partitions=1))
    spans_by_doc_id = {
        row.doc_id: row.pii_spans for row in find_personal_data(docs).collect()
    }
    assert {
        doc_id: list(map(tuple, spans))
        for doc_id, spans in spans_by_doc_id.items()
        if spans
    } == {
        None: [("ip", 3, 12, False)],
        3: [("email", 1_050_000, 1_050_021, True)],
        5: [("email", 2, 8, False)],
    }
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    text_suffixes = [
        row.text and row.text[-12:] for row in redacted_df.sort("doc_id").collect()
    ]
    assert text_suffixes == [
        "at <IP>.",
        None,
        "",
        "word <EMAIL>",
        "clean",
        "clean",
        "é <EMAIL>",
    ]
    assert (
        find_personal_data(docs.limit(0)).collect()
        == redact_personal_data(docs.limit(0)).collect()
        == []
    )
