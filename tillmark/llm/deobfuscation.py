"""Transducers that reverse common obfuscations of identifiers while tracking each character's source offset."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

# Cyrillic, Greek and punctuation homoglyphs that Unicode normalisation leaves unchanged, keyed by ASCII equivalent.
_HOMOGLYPHS = {
    "a": "аα",
    "c": "с",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "k": "κ",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "Υ",
    "Z": "Ζ",
    ".": "。·•",
    "-": "‐‒–—−",
}

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

# Latin letters commonly substituted for digits.
_DIGIT_HOMOGLYPHS = {"O": "0", "o": "0", "I": "1", "l": "1"}

# Ambiguous forms that could be ordinary prose, such as "look at the dot plot", only match before one of these TLDs.
_COMMON_TLDS = "com org net edu gov info biz io co us uk ca au eu de fr es it nl ch"

_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char for ascii_char, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}

_DIGIT_WORD_PATTERN = "|".join(sorted(_WORD_TO_DIGIT, key=len, reverse=True))
_DIGIT_SEPARATOR_PATTERN = r"[ ().-]{1,3}"
_AT_SIGN_NAMES = "arroba|arobase"
_AT_WORDS = f"at|{_AT_SIGN_NAMES}"
_DOT_WORDS = "dot|punkt|punto|point"
_COMMON_TLD_PATTERN = "|".join(_COMMON_TLDS.split())
# Any character except ASCII and accented Latin letters, which aren't homoglyphs.
_FOLDABLE_CHAR_PATTERN = "[^\\x00-\\x7fÀ-ɏ]"


@dataclass(frozen=True)
class Transducer:
    """Rewrites matches of `pattern`, restricted to regions that match `scope` if one is set.

    `cue` is a simpler prefilter pattern that a finite automaton can run. It must match any text this rule changes.
    """

    pattern: re.Pattern
    rewrite: Callable[[str], str]
    cue: str
    scope: re.Pattern | None = None

    def apply(self, text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
        """Return the rewritten text and its edits as (new_start, new_end, old_start, old_end) tuples."""
        regions = (
            [match.span() for match in self.scope.finditer(text)]
            if self.scope
            else [(0, len(text))]
        )
        pieces, edits, cursor, shift = [], [], 0, 0
        for match in (
            match
            for region in regions
            for match in self.pattern.finditer(text, *region)
        ):
            replacement, (start, end) = self.rewrite(match[0]), match.span()
            if replacement != match[0]:
                pieces += (text[cursor:start], replacement)
                edits.append(
                    (start + shift, start + shift + len(replacement), start, end)
                )
                cursor = end
                shift = shift + len(replacement) - (end - start)
        return "".join([*pieces, text[cursor:]]), edits


def _decode_escape(escape: str) -> str:
    return html.unescape(unquote(escape))


def _fold_to_ascii(char: str) -> str:
    if unicodedata.category(char) == "Cf":
        return ""
    if char.isdecimal():
        return str(unicodedata.decimal(char))
    folded = "".join(
        _HOMOGLYPH_TO_ASCII.get(part, part)
        for part in unicodedata.normalize("NFKC", char)
    )
    return folded if folded.isascii() else char


def _expand_repeated_digit(shorthand: str) -> str:
    multiplier, digit = shorthand.lower().split()
    return " ".join([digit] * (2 if multiplier == "double" else 3))


def _decode_number_word(word: str) -> str:
    word = word.strip().lower()
    return _WORD_TO_DIGIT.get(word, "+" if word == "plus" else ".")


def _decode_separator(disguise: str) -> str:
    return "@" if re.search(f"@|{_AT_WORDS}", disguise.lower()) else "."


def _compile_ignore_case(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.IGNORECASE)


_DIGITS_PATTERN = rf"(?:(?:{_DIGIT_WORD_PATTERN})\b|[0-9]++)"
_SPELLED_DOT_PATTERN = rf" (?:{_DOT_WORDS}|\.) "
_ANY_DOT_PATTERN = rf"(?:{_SPELLED_DOT_PATTERN}|\.)"
_LOCAL_PART_PATTERN = (
    rf"(?<![\w.%+-])[\w.%+-]++(?:{_SPELLED_DOT_PATTERN}[\w.%+-]++){{0,4}}"
)
_LABEL, _ANY_ENDING = "[a-z0-9-]++", "[a-z]{2,}+"
_COMMON_DOMAIN_PATTERN = (
    rf"(?:{_LABEL}{_ANY_DOT_PATTERN}){{1,8}}(?:{_COMMON_TLD_PATTERN})\b"
)
# Don't extend a complete address into " . Then" or " point taken", unless its first dot is written the same way.
_LAST_DOT_PATTERN = rf"(?:(?P=first_dot)|\.| dot |{_SPELLED_DOT_PATTERN}(?=(?:{_COMMON_TLD_PATTERN})\b))"
_ANY_DOMAIN_PATTERN = rf"{_LABEL}(?P<first_dot>{_ANY_DOT_PATTERN})(?:(?:{_LABEL}{_ANY_DOT_PATTERN}){{0,6}}{_LABEL}{_LAST_DOT_PATTERN})?{_ANY_ENDING}\b"
_SPELLED_DOT_LOOKAHEAD = rf"(?=[\w.-]++{_SPELLED_DOT_PATTERN})"
# Any @ except in a mention, such as "thanks @jo.lee".
_UNAMBIGUOUS_AT_PATTERN = (
    rf"(?:@ ?| @ | @{_SPELLED_DOT_LOOKAHEAD}| (?:{_AT_SIGN_NAMES}) )"
)
# To avoid matching "Look at example.com", a bare "at" needs a spelled-out dot after it or a non-letter in the local part.
_SPELLED_EMAIL_PATTERN = (
    rf"{_LOCAL_PART_PATTERN}(?:{_UNAMBIGUOUS_AT_PATTERN}{_ANY_DOMAIN_PATTERN}|(?: @| at {_SPELLED_DOT_LOOKAHEAD}){_COMMON_DOMAIN_PATTERN})"
    rf"|(?<![\w.%+-])[a-z]++[\d._][\w.%+-]*+(?<!\.) at {_COMMON_DOMAIN_PATTERN}"
)
# Hyphens also join ordinary words, so the hyphenated form requires a common TLD or a trailing country code.
_JOINED_EMAIL_PATTERN = (
    rf"_at_(?:[a-z0-9]++_dot_){{1,8}}{_ANY_ENDING}\b"
    rf"|-at-(?:[a-z0-9]++-dot-){{1,8}}(?:{_COMMON_TLD_PATTERN}|[a-z]{{2}}(?!-))\b"
)
_BRACKETED_SEPARATOR_PATTERN = rf"[\[({{<] ?(?:{_AT_WORDS}|{_DOT_WORDS}|[@.]) ?[\])}}>]"
_ESCAPE_PATTERN = (
    "&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|nbsp);|%(?:40|2[bde])"
)
_REPEATED_DIGIT_PATTERN = rf"\b(?:double|triple) (?:{_DIGIT_WORD_PATTERN}|[0-9])\b"
_DIGIT_HOMOGLYPH_CHARS = "".join(_DIGIT_HOMOGLYPHS)
_FAKE_DIGIT = f"[{_DIGIT_HOMOGLYPH_CHARS}]"
_ANY_DIGIT = f"[0-9{_DIGIT_HOMOGLYPH_CHARS}]"

TRANSDUCERS = (
    # jo&#64;example.com, jo%40example.com
    Transducer(
        _compile_ignore_case(_ESCAPE_PATTERN),
        _decode_escape,
        cue=f"(?i:{_ESCAPE_PATTERN})",
    ),
    # Full-width, invisible, Cyrillic and Greek characters
    Transducer(
        re.compile(_FOLDABLE_CHAR_PATTERN), _fold_to_ascii, cue=_FOLDABLE_CHAR_PATTERN
    ),
    # jo [at] example (dot) com
    Transducer(
        _compile_ignore_case(rf" ?{_BRACKETED_SEPARATOR_PATTERN} ?"),
        _decode_separator,
        cue=rf"(?i:{_BRACKETED_SEPARATOR_PATTERN})",
    ),
    # jo_at_example_dot_com
    Transducer(
        _compile_ignore_case("[_-](?:at|dot)[_-]"),
        _decode_separator,
        cue="(?i:[_-]dot[_-])",
        scope=_compile_ignore_case(_JOINED_EMAIL_PATTERN),
    ),
    # j o @ e x a m p l e . c o m
    Transducer(
        re.compile(" "),
        str.strip,
        cue=" @ ",
        scope=re.compile(r"(?<!\S)(?:[\w.%+-] ){1,64}+@(?: [\w.-](?!\w)){3,}+"),
    ),
    # l92.168.O.1
    Transducer(
        re.compile(_FAKE_DIGIT),
        _DIGIT_HOMOGLYPHS.get,
        cue=rf"(?:\b{_FAKE_DIGIT}+[0-9]|[0-9][.-]?{_FAKE_DIGIT}){_ANY_DIGIT}*\b",
        scope=re.compile(
            rf"\b{_FAKE_DIGIT}*+[0-9]{_ANY_DIGIT}*+\b(?:[.-]{_ANY_DIGIT}++\b)*+"
        ),
    ),
    # double five
    Transducer(
        _compile_ignore_case(_REPEATED_DIGIT_PATTERN),
        _expand_repeated_digit,
        cue=f"(?i:{_REPEATED_DIGIT_PATTERN})",
    ),
    # plus one five five five
    Transducer(
        _compile_ignore_case(
            rf"\bplus |\b(?:{_DIGIT_WORD_PATTERN})\b(?: (?={_DIGITS_PATTERN}))?| (?:{_DOT_WORDS}) "
        ),
        _decode_number_word,
        cue=rf"(?i:\b(?:{_DIGIT_WORD_PATTERN}|plus){_DIGIT_SEPARATOR_PATTERN}(?:(?:{_DIGIT_WORD_PATTERN})\b|[0-9])|[0-9]{_DIGIT_SEPARATOR_PATTERN}(?:{_DIGIT_WORD_PATTERN})|{_SPELLED_DOT_PATTERN})",
        scope=_compile_ignore_case(
            rf"\b(?:plus )?{_DIGITS_PATTERN}(?:(?: (?:{_DOT_WORDS}) |{_DIGIT_SEPARATOR_PATTERN}){_DIGITS_PATTERN}){{2,}}+"
        ),
    ),
    # jo at example dot com
    Transducer(
        _compile_ignore_case(rf" ?@ ?| (?:{_AT_WORDS}) |{_SPELLED_DOT_PATTERN}"),
        _decode_separator,
        cue=rf"(?i: @|@ |{_SPELLED_DOT_PATTERN}| (?:{_AT_WORDS}) [a-z0-9-]+\.[a-z0-9-])",
        scope=_compile_ignore_case(_SPELLED_EMAIL_PATTERN),
    ),
)

# Text that doesn't match this pattern is already normalised.
OBFUSCATION_PREFILTER = "|".join(transducer.cue for transducer in TRANSDUCERS)


class NormalizedText:
    """The `text` produced by a chain of transducers, with a mapping back to source offsets."""

    def __init__(self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS):
        self.text, self._steps = source, []
        for transducer in transducers:
            self.text, edits = transducer.apply(self.text)
            self._steps.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text to the source span that produced it."""
        for edits in reversed(self._steps):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(
    edits: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map a character position in the rewritten text to its span in the original text."""
    index = bisect_right(edits, position, key=lambda edit: edit[0])
    if index:
        _, new_end, old_start, old_end = edits[index - 1]
        if position < new_end:
            return old_start, old_end
        position += old_end - new_end
    return position, position + 1
