"""Date parsing and derived calendar columns. All expressions are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_sub,
    expr,
    month,
    substring,
    to_date,
    try_to_date,
    weekday,
    year,
)

from tillhouse.functions.text import normalize_string, quoted, match_trimmed_sql

_DATE_PATTERN = r"((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
_TIME_PATTERN = r"(?: (?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?"


def coerce_date(column: str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a `yyyy-M-d` string as a date, dropping any time component. Return null if it cannot be parsed.

    Formats are never inferred, since values like `03/04/2023` are ambiguous. If a source is known to use another
    format, pass it in `fallback_formats` as a Spark datetime pattern.
    """
    col_sql = quoted(column)
    parsed_date = expr(rf"""
        try_cast(
            IF({col_sql} RLIKE r'\A[1-9]\d\d\d-\d\d-\d\d\z', {col_sql}, {match_trimmed_sql(column, _DATE_PATTERN + _TIME_PATTERN)})
        AS DATE)""")
    return coalesce(
        parsed_date,
        *(
            try_to_date(normalize_string(column), pattern)
            for pattern in fallback_formats
        ),
    )


def month_key(day: Column | str) -> Column:
    """Format a date as `yyyy-MM`, which sorts chronologically."""
    return substring(to_date(day).cast("string"), 1, 7)


def calendar_parts(column: str) -> dict[str, Column]:
    """Derive the fact table's calendar columns from a date column."""
    return {
        "transaction_year": year(column),
        "transaction_month": month(column),
        "transaction_ym": month_key(column),
    }


def month_number(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months have consecutive indices."""
    return year(day) * 12 + month(day) - 1


def month_start(month_index: Column) -> Column:
    """Convert a `month_number` index to the first day of that month."""
    return add_months(expr("make_date(0, 1, 1)"), month_index)


def week_start(column: str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(column, weekday(column))
