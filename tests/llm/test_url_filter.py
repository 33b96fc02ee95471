"""Tests for URL filtering and canonicalization. All hostnames are synthetic."""

import posixpath
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns
from tillmark.llm.canonical_urls import canonical_url
from tillmark.llm.reports import CRAWL_RULES
from tillmark.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from tillmark.llm.wildcards import WildcardAutomaton
from tillmark.operators.frames import create_local_dataframe

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*b": "[^/]*b",
    "**b": ".*b",
    r"\*": r"\*",
}
GLOBS = st.tuples(
    st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=6),
    st.sampled_from(["", "*", "**"]),
)


@settings(max_examples=300)
@given(
    st.lists(GLOBS, max_size=40), st.lists(st.text("abé/*z", max_size=7), max_size=12)
)
def test_automaton_matches_equivalent_regexes(globs, strings):
    suffix_to_regex = {"": "", "*": "[^/]*", "**": ".*"}
    patterns = [
        "".join(map(GLOB_TO_REGEX.get, tokens)) + suffix_to_regex[suffix]
        for tokens, suffix in globs
    ]
    expected = [
        next(
            (
                index
                for index, pattern in enumerate(patterns)
                if re.fullmatch(pattern, string)
            ),
            -1,
        )
        for string in strings
    ]
    automaton = WildcardAutomaton(
        ["".join(tokens) + suffix for tokens, suffix in globs]
    )
    assert automaton.first_match(strings).tolist() == expected


def test_automaton_states_carry_across_bitset_words():
    globs = [f"*.site{site_id}.test/{'x' * 70}**" for site_id in range(300)]
    urls = [f"a.site{site_id}.test/{'x' * 70}/more" for site_id in range(301)]
    assert WildcardAutomaton(globs).first_match(urls).tolist() == [*range(300), -1]


def test_verdicts_for_edge_case_urls(spark):
    long_path = "/es/" + "x" * 20_000
    expected = {
        "https://WWW.Example.ORG/es/a?q=/#f": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            None,
            BLOCK,
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            None,
            BLOCK,
        ),
        "http://example.org/EN/15": ("example.org", "/EN/15", "org/", None, ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", None, ALLOW),
        "http://example.org?x=/es/": ("example.org", "", None, "org/", ALLOW),
        "http://example.org:80/es/": (
            "example.org:80",
            "/es/",
            None,
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/%65s/": ("example.org", "/%65s/", "org/", None, ALLOW),
        "http://example.net/a.com/de/": (
            "example.net",
            "/a.com/de/",
            None,
            None,
            ALLOW,
        ),
        "x://com/de/://É": ("com", "/de/://É", "com/de/", None, BLOCK),
        "http://É.casino-x.net#top": ("É.casino-x.net", "", None, "*casino*", BLOCK),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", None, ALLOW),
        "http://roads.net/casino": ("roads.net", "/casino", None, None, ALLOW),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            None,
            BLOCK,
        ),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, None, ALLOW)),
    }
    pages_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [(url, 0) for url in expected] * 2, "url string, Verdict int"
        )
    )
    verdicts_df = apply_url_rules(pages_df, CRAWL_RULES, as_written=True)
    verdicts_df = verdicts_df.select(
        "url", "host", "path", "rule", "fallback_rule", "verdict"
    )
    assert [tuple(row) for row in verdicts_df.collect()] == [
        (url, *verdict) for url, verdict in expected.items()
    ] * 2
    assert apply_url_rules(pages_df.limit(0), CRAWL_RULES).collect() == []


def test_tie_breaking_and_default_verdict(spark):
    pages_df = create_local_dataframe(
        spark, [("http://ab.test/",), ("http://cd.test/",)], "url string"
    )
    tied_rules = [UrlRule(ALLOW, "?b.test"), UrlRule(BLOCK, "a?.test")]
    assert [row.verdict for row in apply_url_rules(pages_df, tied_rules).collect()] == [
        BLOCK,
        ALLOW,
    ]
    assert [
        row.verdict
        for row in apply_url_rules(pages_df, [], [], default=BLOCK).collect()
    ] == [BLOCK, BLOCK]
    with pytest.raises(ValueError):
        UrlRule(BLOCK, "a.test/path")


def test_url_variants_cannot_bypass_rules(spark):
    hosts = [
        "example.org",
        "me:pw@EXAMPLE.org:8080",
        "example.org.",
        "ｅxample。org",
        "ex%61mple.org",
    ]
    paths = ["/es/a", "//es//a", "/fr/../es/./a", "/%65%73/a", "/../x/%2e%2E/es/a"]
    pages_df = create_local_dataframe(
        spark,
        [(f"https://{host}{path}?q#f",) for host in hosts for path in paths],
        "url string",
    )
    verdicts_df = apply_url_rules(pages_df, CRAWL_RULES).select(
        "canonical_url", "rule", "fallback_rule", "verdict"
    )
    assert (
        verdicts_df.collect()
        == [("example.org/es/a", "example.org/es/", None, BLOCK)] * 25
    )


@pytest.mark.parametrize(
    ("written", "canonical"),
    [
        (("", ""), ("", "")),
        (("[::1]:80", ""), ("[::1]", "/")),
        (("a.test", "/A%2fb%c3%a9%zz/.x/.."), ("a.test", "/A%2Fb%C3%A9%zz/")),
        (("a.test%2F.b.test", "/"), ("a.test%2f.b.test", "/")),
    ],
)
def test_canonicalization_preserves_significant_url_parts(written, canonical):
    assert canonical_url(*written) == canonical == canonical_url(*canonical)


@given(st.lists(st.sampled_from(["", ".", "..", "...", "a", ".b"]), max_size=8))
def test_dot_segment_resolution_matches_posix_normpath(segments):
    path = "/".join(["/top", *segments, "page"])
    assert canonical_url("a.test", path)[1] == posixpath.normpath(path)
