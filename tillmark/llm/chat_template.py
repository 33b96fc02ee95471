"""A reversible chat template that renders each turn as `<turn>role<text>message</turn>` followed by a newline.

In roles and messages, backslashes and any `>` that would complete a delimiter are escaped with a backslash, so
message content can never open or close a turn.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"

_ESCAPE_REGEX = re.compile(r"\\(.)", re.DOTALL)


def escape(text: Column) -> Column:
    return regexp_replace(text, r"\\|(?<=turn|text)>", r"\\$0")


def unescape(escaped: str) -> str:
    return _ESCAPE_REGEX.sub(r"\1", escaped)


def render_turn(role: Column, text: Column) -> Column:
    return concat(lit(OPEN), escape(role), lit(BODY), escape(text), lit(CLOSE))


def parse_turns(rendered: str) -> list[tuple[str, str]]:
    """Parse rendered turns back into their original (role, text) pairs."""
    turns = (turn.removeprefix(OPEN).split(BODY) for turn in rendered.split(CLOSE)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]
