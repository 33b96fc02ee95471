"""URL canonicalization, which maps equivalent URLs to a single form (RFC 3986, section 6.2)."""

import re
import string
import unicodedata
from urllib.parse import unquote

_UNRESERVED_CHARS = frozenset(string.ascii_letters + string.digits + "-._~")
_PERCENT_ESCAPE_REGEX = re.compile("%[0-9A-Fa-f]{2}")
_PORT_REGEX = re.compile(r":[0-9]*+\Z")
_SIMPLE_HOST_REGEX = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)*+")
_NON_CANONICAL_PATH_REGEX = re.compile(r"%|/[/.]")


def canonical_url(host: str, path: str) -> tuple[str, str]:
    """Return the canonical host and path. An empty path becomes `/`, unless the host is also empty.

    The host is stripped of credentials, port and empty labels, percent-decoded, NFKC-normalized and lowercased. In
    the path, unreserved characters are decoded, repeated slashes are collapsed, and `.` and `..` are resolved.
    """
    if not _SIMPLE_HOST_REGEX.fullmatch(host):
        hostname = unicodedata.normalize(
            "NFKC", unquote(_PORT_REGEX.sub("", host.rpartition("@")[2]))
        )
        # Escape slashes produced by decoding or Unicode normalization so that they don't terminate the host.
        labels = hostname.lower().replace("/", "%2f").replace("。", ".").split(".")
        host = ".".join(filter(None, labels))
    if _NON_CANONICAL_PATH_REGEX.search(path):
        path = _normalize_path(
            _PERCENT_ESCAPE_REGEX.sub(_normalize_percent_escape, path)
        )
    return host, path or ("/" if host else "")


def _normalize_percent_escape(escape: re.Match) -> str:
    char = chr(int(escape[0][1:], 16))
    return char if char in _UNRESERVED_CHARS else escape[0].upper()


def _normalize_path(path: str) -> str:
    *segments, basename = path.split("/")
    if basename in (".", ".."):
        segments, basename = [*segments, basename], ""
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment not in ("", "."):
            resolved_segments.append(segment)
    return "/".join(["", *resolved_segments, basename])
