"""Strict parsers for date and number strings. Invalid input returns null and never raises an error.

Spark's casts also accept exponents, plus signs, partial dates and trailing text, so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    lit,
    replace,
    reverse,
    rlike,
    split,
    substring_index,
    trim,
    when,
)

from tillmark.functions.arithmetic import ColumnOrName, to_column

MONEY_TYPE = "decimal(14,4)"
RATE_TYPE = "decimal(6,4)"

INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
YEAR_PATTERN = r"[0-9]{4}"

# Date formats used by the source systems, most common first. Year 0000 is rejected as invalid.
DATE_PATTERNS = {
    "M/D/YYYY": r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}",
    "YYYY-MM-DD": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "DD-MM-YYYY": r"[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}",
}


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    r"""Check whether the entire string matches. Anchors with `\z` because `$` would allow a trailing newline."""
    return rlike(text, lit(rf"^(?:{pattern})\z"))


def _matches_padded_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Match with optional surrounding spaces, which casts ignore. Cheaper than trimming, which copies every value."""
    return matches_pattern(text, f" *+{pattern} *+")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(_matches_padded_pattern(text, pattern), to_column(text)).try_cast(
        data_type
    )


def read_integer(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def parse_year(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, YEAR_PATTERN, "int")


def read_decimal(text: ColumnOrName, data_type: str) -> Column:
    """Parse a number as `data_type`, rounding half away from zero. Return null on overflow."""
    return _cast_if_matches(text, DECIMAL_PATTERN, data_type)


def read_money(text: ColumnOrName) -> Column:
    """Parse a monetary amount that may use commas as thousands separators."""
    without_commas = replace(trim(text), lit(","))
    plain_amount = when(_matches_padded_pattern(text, DECIMAL_PATTERN), to_column(text))
    return plain_amount.when(
        matches_pattern(without_commas, DECIMAL_PATTERN), without_commas
    ).try_cast(MONEY_TYPE)


def detect_date_format(text: ColumnOrName) -> Column:
    """Return the name of the matching date format, without checking that the date is valid."""
    return coalesce(
        *(
            when(_matches_padded_pattern(text, pattern), name)
            for name, pattern in DATE_PATTERNS.items()
        )
    )


def read_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in any supported format.

    The string is reordered to year-month-day and cast, so the result is independent of the session's parser policy.
    """
    trimmed = trim(text)
    month_and_day = replace(substring_index(trimmed, "/", 2), lit("/"), lit("-"))
    ymd_by_format = {
        "M/D/YYYY": concat_ws("-", substring_index(trimmed, "/", -1), month_and_day),
        "YYYY-MM-DD": trimmed,
        "DD-MM-YYYY": array_join(reverse(split(trimmed, "-")), "-"),
    }
    candidates = (
        when(_matches_padded_pattern(text, pattern), ymd_by_format[name])
        for name, pattern in DATE_PATTERNS.items()
    )
    return coalesce(*candidates).try_cast("date")
