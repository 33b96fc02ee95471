"""Allow or block pages by matching glob rules against their canonical URL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract, translate

from tillmark.llm.batches import with_computed_columns
from tillmark.llm.canonical_urls import canonical_url
from tillmark.llm.texts import text_of
from tillmark.llm.wildcards import WildcardAutomaton

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or its subdomains whose path starts with `path`. Both may contain wildcards."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"{self!r} needs a verdict of allow or block, a host without / and a path from /"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def glob(self) -> str:
        """Return the glob for URLs formatted as `.host/path`.

        The leading dot lets one pattern match both a host and its subdomains, and the slash always delimits the host.
        """
        return f"*.{self.host}/{self.path}**"


# Host name patterns that indicate gambling, adult content, online pharmacies, spam or tracking.
BLOCKED_HOST_RULES = tuple(
    UrlRule(BLOCK, host)
    for host in (
        "*casino*",
        "*poker*",
        "*-bets.*",
        "*porn*",
        "xxx",
        "adult-*",
        "*-pills.*",
        "*viagra*",
        "spam-*",
        "ads.*",
        "ads-*",
        "adserver*",
    )
)


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path without query or fragment. Both are empty if `://` is missing."""
    host, path = (
        regexp_extract(text_of(url), _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    fallback: Sequence[UrlRule] = BLOCKED_HOST_RULES,
    default: str = ALLOW,
    url_column: str = "url",
    as_written: bool = False,
) -> DataFrame:
    """Add each URL's `host`, `path`, `canonical_url`, matching `rule` or `fallback_rule`, and `verdict`.

    Rules are matched against the canonical URL, so a port, an escape sequence or a `..` segment cannot bypass them.
    With `as_written`, a rule that matches the raw host and path takes precedence, and one that matches only the
    canonical URL is reported as a fallback.

    Within each list the longest rule wins; ties prefer block rules, then alphabetical order. If nothing matches, as
    for a null or malformed URL, both rule columns are null and the verdict is `default`. URLs of any length are
    scanned in full in a single pass, regardless of the number of rules. Rows are evaluated independently, and
    existing columns with the output names are replaced.
    """

    def sort_by_priority(url_rules: Sequence[UrlRule]) -> list[UrlRule]:
        return sorted(
            url_rules,
            key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule)),
        )

    ordered_rules = [*sort_by_priority(rules), *sort_by_priority(fallback)]
    automaton = WildcardAutomaton([rule.glob() for rule in ordered_rules])
    rule_names = np.array([*map(str, ordered_rules), None], object)
    verdicts = np.array([*(rule.verdict for rule in ordered_rules), default], object)
    is_primary_rule = np.arange(len(rule_names)) < len(rules)

    def match_rules(urls: Sequence[tuple[str, str]]) -> np.ndarray:
        return automaton.first_match([f".{host}/{path}" for host, path in urls])

    def classify_urls(hosts: pa.Array, paths: pa.Array) -> tuple:
        raw_urls = list(zip(hosts.to_pylist(), paths.to_pylist()))
        canonical_urls = [canonical_url(*url) for url in raw_urls]
        canonical_matches = match_rules(canonical_urls)
        matches = canonical_matches.copy()
        if as_written:
            noncanonical_rows = [
                row for row, url in enumerate(raw_urls) if url != canonical_urls[row]
            ]
            matches[noncanonical_rows] = match_rules(
                [raw_urls[row] for row in noncanonical_rows]
            )
        is_primary = is_primary_rule[matches]
        rule = np.where(is_primary, rule_names[matches], None)
        fallback_rule = np.where(is_primary, None, rule_names[canonical_matches])
        return (
            hosts,
            paths,
            list(map("".join, canonical_urls)),
            rule,
            fallback_rule,
            verdicts[np.where(is_primary, matches, canonical_matches)],
        )

    schema = "host string, path string, canonical_url string, rule string, fallback_rule string, verdict string"
    return with_computed_columns(
        pages, classify_urls, schema, *extract_host_and_path(url_column)
    )
