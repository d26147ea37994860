"""Cleaning of text fields."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rtrim, translate, when

# What spreadsheets, databases and scripts write in a field that has no value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# The markers that still mean "no value" when they have white space around them.
PADDED_MARKERS = ("nan", "None", "<NA>")

_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
_PADDING_PATTERN = f"[{_WHITESPACE_CLASS}]*+"
_MAX_MARKER_LENGTH = max(map(len, MISSING_MARKERS))
_MARKERS_SQL = f"split('{','.join(MISSING_MARKERS)}', ',')"


def quoted(column: str) -> str:
    """A column name as an SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def boundary_bytes_in_range_sql(column: str, low: str, high: str) -> str:
    """SQL for whether the text's first and last byte both lie in a range of ASCII characters."""
    text = quoted(column)
    last = f"substring(binary({text}), -1)"
    above = chr(ord(high) + 1)
    return f"{text} >= '{low}' AND {text} < '{above}' AND {last} >= binary('{low}') AND {last} < binary('{above}')"


def match_trimmed_sql(column: str, pattern: str, result: str = "found") -> str:
    """SQL for `result` if `pattern` matches all of the text but its outer white space; `found` is its first group.

    This is the path for untidy values. Being a lambda, it stays out of the generated code, which would otherwise
    grow past the size that the JVM compiles once a table has a dozen cleaned columns.
    """
    matches = rf"regexp_extract_all({quoted(column)}, r'(?s)\A{_PADDING_PATTERN}{pattern}{_PADDING_PATTERN}\z', 1)"
    return f"get(transform({matches}, found -> {result}), 0)"


def marker_to_null(column: str) -> Column:
    """Null for an exact missing marker; any other text is left as it is."""
    text = quoted(column)
    return expr(f"IF({text} IN {MISSING_MARKERS}, NULL, {text})")


def normalize_string(column: str) -> Column:
    """The text without outer Unicode white space, or null if it marks a missing value. Case matters.

    Most values start and end in a visible ASCII character, and are passed through without a pattern match.
    """
    text = quoted(column)
    content = rf"(?!(?:{'|'.join(PADDED_MARKERS)}){_PADDING_PATTERN}\z)(.*[^{_WHITESPACE_CLASS}])"
    return expr(f"""
        CASE WHEN octet_length({text}) <= {_MAX_MARKER_LENGTH} AND array_contains({_MARKERS_SQL}, {text}) THEN NULL
             WHEN {boundary_bytes_in_range_sql(column, "!", "z")} THEN {text}
             ELSE {match_trimmed_sql(column, content)}
        END""")


def zero_pad_id(column: str, width: int = 10) -> Column:
    """Restore the leading zeros of an id that was handled as a number. A sign stays in front; nothing is cut."""
    text = quoted(column)
    return expr(f"""
        CASE WHEN length({text}) >= {width} THEN {text}
             WHEN left({text}, 1) IN ('+', '-') THEN left({text}, 1) || lpad(substring({text}, 2), {width - 1}, '0')
             ELSE lpad({text}, {width}, '0')
        END""")


def blank_to_null(column: str) -> Column:
    """Null for text that is empty or all spaces."""
    return when(rtrim(column) != "", col(column))


def ascii_lower(column: str) -> Column:
    """Lower the letters A to Z and no others, so that matches do not depend on a locale."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)
