"""Column expressions that parse raw strings into typed values.

Every function takes a column name and returns a Column composed of Spark built-ins. Invalid input returns null and
never raises, regardless of the session's ANSI mode or time zone. Longer expressions are written as SQL strings, which
need only one JVM call; otherwise, building the plan for a 25-column table would take longer than running it.
"""

from tillhouse.functions.dates import (
    calendar_parts,
    coerce_date,
    month_key,
    month_number,
    month_start,
    week_start,
)
from tillhouse.functions.money import (
    average_amount,
    coerce_price,
    scale_price,
    total_amount,
)
from tillhouse.functions.numbers import (
    coerce_numeric,
    is_number,
    try_int,
    whole_number,
    zero_to_null,
)
from tillhouse.functions.text import (
    ascii_lower,
    blank_to_null,
    marker_to_null,
    normalize_string,
    zero_pad_id,
)

__all__ = [
    "ascii_lower",
    "average_amount",
    "blank_to_null",
    "calendar_parts",
    "coerce_date",
    "coerce_numeric",
    "coerce_price",
    "is_number",
    "marker_to_null",
    "month_key",
    "month_number",
    "month_start",
    "normalize_string",
    "scale_price",
    "total_amount",
    "try_int",
    "week_start",
    "whole_number",
    "zero_pad_id",
    "zero_to_null",
]
