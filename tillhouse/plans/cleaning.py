"""Clean raw data for staging. Uses only projections and filters, so it also works on streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, greatest, isnull, when

from tillhouse.functions import (
    coerce_date,
    is_number,
    normalize_string,
    whole_number,
    zero_pad_id,
)
from tillhouse.functions.money import PRICE_TYPE, sanitize_price_text
from tillhouse.operators.rows import (
    drop_incomplete_rows,
    block_filter_pushdown,
    normalize_strings,
)
from tillhouse.tables import (
    ARTICLE_COLUMNS,
    CUSTOMER_COLUMNS,
    LINE_COLUMNS,
    Table,
    with_origin,
)

# Purchase lines missing any of these columns are rejected. The sales channel is optional.
REQUIRED_LINE_COLUMNS = ["t_dat", "customer_id", "article_id", "price"]
MAX_CHANNEL_ID = 255


def clean_articles(raw: DataFrame) -> DataFrame:
    """Normalize all article columns. No rows are dropped, codes remain strings and IDs are not padded."""
    return normalize_strings(raw, ARTICLE_COLUMNS)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Normalize the string columns and parse `age` as an integer. No rows are dropped."""
    string_columns = [name for name in CUSTOMER_COLUMNS if name != "age"]
    return normalize_strings(raw, string_columns).withColumn("age", whole_number("age"))


def required_line_values() -> dict[str, Column]:
    """Map each required purchase line column to its cleaning expression, which yields null for invalid input."""
    return {
        "t_dat": coerce_date("t_dat"),
        "customer_id": normalize_string("customer_id"),
        "article_id": normalize_string("article_id"),
        "price": sanitize_price_text("price"),
    }


def is_incomplete() -> Column:
    """Return a predicate matching raw purchase lines with a missing or invalid value in any required column."""
    return greatest(*map(isnull, required_line_values().values()))


def nullify_invalid_values(raw: DataFrame) -> DataFrame:
    """Replace invalid values in raw purchase lines with null, preserving all rows and any extra columns."""
    column_exprs = {
        **required_line_values(),
        "sales_channel_id": whole_number("sales_channel_id"),
    }
    channel = col("sales_channel_id")
    valid_channel = when(channel.between(0, MAX_CHANNEL_ID), channel.cast("smallint"))
    return block_filter_pushdown(
        raw.withColumns(column_exprs), list(column_exprs)
    ).withColumn("sales_channel_id", valid_channel)


def clean_lines(raw: DataFrame) -> DataFrame:
    """Return complete, typed purchase lines with zero-padded article IDs.

    Duplicates are kept because each line represents a separate unit sold. The price is cast to decimal last, so jobs
    that only count rows skip the cast.
    """
    complete_df = drop_incomplete_rows(
        nullify_invalid_values(raw), REQUIRED_LINE_COLUMNS
    )
    return complete_df.withColumns(
        {
            "article_id": zero_pad_id("article_id"),
            "price": col("price").try_cast(PRICE_TYPE),
        }
    )


def get_rejected_lines(raw: DataFrame) -> DataFrame:
    """The raw lines that `clean_lines` drops, unchanged, with `reasons` such as `t_dat:invalid,price:missing`."""
    column_exprs = required_line_values()

    def build_rejection_reason(name: str) -> Column:
        reason = when(isnull(normalize_string(name)), f"{name}:missing")
        if name == "price":
            reason = reason.when(is_number(name), f"{name}:range")
        return when(isnull(column_exprs[name]), reason.otherwise(f"{name}:invalid"))

    reasons = concat_ws(",", *map(build_rejection_reason, column_exprs))
    if "damage" in raw.columns:
        reasons = coalesce("damage", reasons)
    return raw.filter(is_incomplete()).withColumn("reasons", reasons)


def nullify_malformed_lines(raw: DataFrame) -> DataFrame:
    """Null out the unreliable fields of malformed lines (non-null `damage`) so that those lines are rejected."""
    return raw.withColumns(
        {name: when(isnull("damage"), col(name)) for name in LINE_COLUMNS}
    )


def resolve_target_table(table: Table, df: DataFrame) -> Table:
    """Return the target table definition, extended with lineage columns if `df` has `raw_text`."""
    return with_origin(table) if "raw_text" in df.columns else table
