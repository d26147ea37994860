"""Price and amount expressions. All arithmetic is decimal, with half-up rounding (ties round away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.numbers import parse_number_sql, integer_divide
from tillhouse.functions.text import quoted

PRICE_TYPE = "decimal(18,10)"
AMOUNT_TYPE = "decimal(38,2)"
# Source prices are in thousands of currency units.
PRICE_MULTIPLIER = 1000
# The largest price with six decimal places that fits the fact table's price column.
PRICE_LIMIT = Decimal("99999999.999999")


def sanitize_price_text(column: str) -> Column:
    """Return a string that casts safely to `PRICE_TYPE`, or null if invalid or above `PRICE_LIMIT` in magnitude.

    The first 17 characters of a typical price include every digit that can affect the result, and parse in 64 bits.
    """
    col_sql = quoted(column)
    in_range_sql = f"{{number}} >= -{PRICE_LIMIT} AND {{number}} <= {PRICE_LIMIT}"
    validated_sql = parse_number_sql(
        column, f"IF({in_range_sql}, string({{number}}), NULL)"
    )
    return expr(
        rf"IF({col_sql} RLIKE r'\A\d{{1,5}}\.\d*\z', left({col_sql}, 17), {validated_sql})"
    )


def coerce_price(column: str) -> Column:
    """Parse a string as a price with ten decimal places. Return null if it is invalid."""
    return sanitize_price_text(column).try_cast(PRICE_TYPE)


def scale_price(column: str, multiplier: int = PRICE_MULTIPLIER) -> dict[str, Column]:
    """Round the fact table's `price` to six decimals, then derive `price_amount` in currency units, rounded to two.

    Rounding order matters: 0.0123449996 becomes 0.012345 and then 12.35, whereas rounding once would give 12.34.
    """
    price = col(column).cast("decimal(15,6)")
    return {
        "price": price.try_cast("decimal(18,10)"),
        "price_amount": (price * multiplier).cast("decimal(18,2)"),
    }


def total_amount(column: Column | str = "price_amount") -> Column:
    """Return an aggregate expression for the exact sum of amounts."""
    return F.sum(column).cast(AMOUNT_TYPE)


def average_amount(total_column: str, count: Column) -> Column:
    """Divide a total by a count, truncating toward zero at six decimal places: 2.00 / 3 gives 0.666666."""
    millionths = integer_divide(
        col(total_column).cast("decimal(30,2)") * 1_000_000, count
    )
    return (millionths * Decimal("0.000001")).cast("decimal(38,6)")
