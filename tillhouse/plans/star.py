"""Build the star schema from staged rows: two dimensions and the purchase fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from tillhouse.functions import (
    blank_to_null,
    calendar_parts,
    coerce_date,
    month_number,
    scale_price,
    try_int,
    zero_to_null,
)
from tillhouse.operators.months import (
    RetainedMonthRange,
    get_date_bounds,
    trim_boundary_months,
)
from tillhouse.operators.rows import dedup_by_key
from tillhouse.plans.cleaning import is_incomplete
from tillhouse.tables import (
    ARTICLE_CODES,
    CUSTOMER_FLAGS,
    DIM_ARTICLES,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
)

CUSTOMER_TEXT_COLUMNS = ["club_member_status", "fashion_news_frequency", "postal_code"]


def build_article_dimension(staged_df: DataFrame) -> DataFrame:
    """Deduplicate staged articles, keeping the first record per id, and cast the nine code columns to integers."""
    deduped_df = dedup_by_key(staged_df, "article_id")
    return deduped_df.withColumns(
        {code: try_int(code) for code in ARTICLE_CODES}
    ).select(*DIM_ARTICLES.columns)


def with_clean_age(customers: DataFrame) -> DataFrame:
    """Add `clean_age`, which is `age` with nulls replaced by 0, for tools that cannot chart nulls."""
    return customers.withColumn("clean_age", zeroifnull("age"))


def normalize_customer_records(staged_df: DataFrame) -> DataFrame:
    """Normalize customer flags to integer strings, convert blanks and age 0 to null, and add `clean_age`."""
    flag_columns = {name: try_int(name).cast("string") for name in CUSTOMER_FLAGS}
    text_columns = {name: blank_to_null(name) for name in CUSTOMER_TEXT_COLUMNS}
    return with_clean_age(
        staged_df.withColumns(
            {**flag_columns, **text_columns, "age": zero_to_null("age")}
        )
    )


def build_customer_dimension(staged_df: DataFrame) -> DataFrame:
    """Deduplicate staged customers, keeping the first record per id, and normalize them to the dimension schema."""
    return normalize_customer_records(dedup_by_key(staged_df, "customer_id")).select(
        *DIM_CUSTOMERS.columns
    )


def with_fact_columns(staged_df: DataFrame) -> DataFrame:
    """Add the fact table's monetary and calendar columns to staged lines, and convert channel 0 to null."""
    derived_columns = {
        **scale_price("price"),
        "sales_channel_id": zero_to_null("sales_channel_id"),
        **calendar_parts("t_dat"),
    }
    return staged_df.withColumns(derived_columns).withColumnRenamed(
        "t_dat", "transaction_date"
    )


def to_fact_rows(staged_df: DataFrame) -> DataFrame:
    """Convert staged purchase lines to fact rows, dropping the lineage columns."""
    return with_fact_columns(staged_df).select(*FACT_TRANSACTIONS.columns)


def build_purchase_fact(staged_df: DataFrame) -> DataFrame:
    """Build the fact table from all staged lines, trimming boundary months but keeping duplicates and unmatched ids."""
    return to_fact_rows(trim_boundary_months(staged_df))


def get_retained_range_from_raw(raw: DataFrame) -> RetainedMonthRange:
    """Return the retained month range of raw purchase lines, usually without cleaning every line.

    The min and max dates are computed from the date column alone. If a scan filtered to those two dates finds a
    complete line on each, they are also the staged bounds. Otherwise, fall back to checking all lines.
    """
    parsed_date = coerce_date("t_dat").alias("t_dat")
    bounds = get_date_bounds(raw.select(parsed_date), "t_dat")
    min_date, max_date, min_month, max_month = bounds.select(
        *(col(name).cast("string") for name in bounds.columns),
        *map(month_number, bounds.columns),
    ).first()
    is_complete = ~is_incomplete()
    candidate_range = RetainedMonthRange.of(
        raw.filter(col("t_dat").isin(min_date, max_date) & is_complete).select(
            parsed_date
        )
    )
    if min_date is None or candidate_range == RetainedMonthRange(
        min_month + 1, max_month - 1
    ):
        return candidate_range
    return RetainedMonthRange.of(raw.filter(is_complete).select(parsed_date))
