"""Numeric string parsing. Stored values are parsed as decimals to avoid floating-point precision loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, nullifzero

from tillhouse.functions.text import (
    boundary_bytes_in_range_sql,
    quoted,
    match_trimmed_sql,
)

# Plain or scientific notation. Spark's casts also accept `1d`, `NaN` and `Infinity`, which are invalid here.
_NUMBER_PATTERN = r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
# Collapse the digits after the 27th decimal place into one sticky digit, which is zero only if they all are. A cast
# to scale 28 then never rounds up, so truncation, rounding and range checks give the same result as on the full value.
_TRUNCATED_NUMBER_SQL = (
    r"regexp_replace(found, r'(\.[0-9]{27})0*+([1-9]?)[0-9]*+\z', '$1$2')"
)
# Treat tiny values as zero: a decimal cast would take minutes to expand a value such as 1e-99999999.
_DECIMAL_CAST_SQL = f"IF(abs(double(found)) < 1e-30, 0, try_cast({_TRUNCATED_NUMBER_SQL} AS DECIMAL(38,28)))"


def parse_number_sql(column: str, result_template: str = "{number}") -> str:
    """Build SQL that evaluates `result_template` with the parsed decimal as `{number}`, or null if not numeric."""
    return match_trimmed_sql(
        column, _NUMBER_PATTERN, result_template.format(number=_DECIMAL_CAST_SQL)
    )


def coerce_numeric(column: str) -> Column:
    """Parse a numeric string of any magnitude as the nearest double. Return null only for non-numeric input."""
    return expr(match_trimmed_sql(column, _NUMBER_PATTERN, "double(found)"))


def is_number(column: str) -> Column:
    """Check whether a string is a valid number, regardless of magnitude."""
    return expr(f"{match_trimmed_sql(column, _NUMBER_PATTERN)} IS NOT NULL")


def whole_number(column: str) -> Column:
    """Parse a number and truncate it to an int: `25.0`, `25.9` and `2.5e1` give 25. Return null on 32-bit overflow."""
    col_sql = quoted(column)
    is_short_int_sql = f"octet_length({col_sql}) <= 2 AND {boundary_bytes_in_range_sql(column, '0', '9')}"
    return expr(
        f"IF({is_short_int_sql}, int({col_sql}), {parse_number_sql(column, 'try_cast({number} DIV 1 AS INT)')})"
    )


def try_int(column: str) -> Column:
    """Cast a cleaned string to int if it is digits with an optional sign and fits in 32 bits. `1.0` gives null."""
    col_sql = quoted(column)
    return expr(
        rf"CASE WHEN {col_sql} RLIKE r'\A[+-]?[0-9]+\z' THEN try_cast({col_sql} AS INT) END"
    )


def zero_to_null(column: str) -> Column:
    """Replace zero with null. Sources use zero as a sentinel for an unknown age or channel."""
    return nullifzero(column)


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the exact integer quotient, avoiding the precision loss of floating-point division."""
    return call_function("div", dividend, lit(divisor))
