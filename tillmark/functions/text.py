"""String cleaning and validation functions. Trimming removes only spaces; blank means null, empty or all spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    initcap,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from tillmark.functions.arithmetic import ColumnOrName, to_column

UNKNOWN_POSTAL_CODE = "UNKNOWN"
POSTAL_CODE_LENGTH = 5


def is_blank(text: ColumnOrName) -> Column:
    return coalesce(trim(text), lit("")) == ""


def blank_to_null(text: ColumnOrName) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return when(trim(text) != "", trim(text))


def is_padded(text: ColumnOrName) -> Column:
    return to_column(text) != trim(text)


def is_non_ascii(text: ColumnOrName) -> Column:
    return octet_length(text) != length(text)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text so that comparisons ignore case and padding."""
    return lower(trim(text))


def proper_name(text: ColumnOrName) -> Column:
    return initcap(trim(text))


def to_sql_literal(text: ColumnOrName) -> Column:
    """Quote the text as a SQL string literal, making leading and trailing spaces visible."""
    quote = lit("'")
    return concat(quote, replace(text, quote, lit("''")), quote)


def postal_code(text: ColumnOrName) -> Column:
    """Normalize a postal code to five characters, restoring leading zeros dropped by spreadsheets."""
    return coalesce(
        lpad(blank_to_null(text), POSTAL_CODE_LENGTH, "0"), lit(UNKNOWN_POSTAL_CODE)
    )


def mask_name(name: ColumnOrName, customer_id: ColumnOrName) -> Column:
    """Mask a name as initials and customer ID, e.g. `T. K. (C-7)`, so that customers remain distinguishable."""
    initials = transform(
        split(name, " "), lambda word: concat(substring(word, 1, 1), lit("."))
    )
    return when(
        to_column(name) != "",
        concat(array_join(initials, " "), lit(" ("), customer_id, lit(")")),
    )
