"""Individual load and build steps, each run in isolation on a full extract.

Use these to debug unexpected values by inspecting the output of a single rule. Most keep `src_ord` for tracing rows
back to the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    blank_to_null,
    calendar_parts,
    coerce_date,
    coerce_numeric,
    coerce_price,
    scale_price,
    try_int,
    zero_pad_id,
    zero_to_null,
)
from tillhouse.operators.joins import enrich_articles, enrich_customers
from tillhouse.operators.months import (
    get_date_bounds,
    get_full_month_range,
    trim_boundary_months,
)
from tillhouse.operators.rows import (
    conform_schema,
    dedup_by_key,
    drop_incomplete_rows,
    drop_lineage_columns,
    normalize_strings,
    stamp_load_time,
)
from tillhouse.plans.cleaning import (
    REQUIRED_LINE_COLUMNS,
    nullify_invalid_values,
    clean_lines,
)
from tillhouse.plans.model import ExtractModel, open_model
from tillhouse.plans.staging import build_staged_lines
from tillhouse.plans.star import (
    CUSTOMER_TEXT_COLUMNS,
    with_fact_columns,
    with_clean_age,
)
from tillhouse.sources.extracts import read_extract, read_purchases
from tillhouse.tables import (
    ARTICLE_CODES,
    FACT_TRANSACTIONS,
    LINE_COLUMNS,
    LINEAGE_COLUMNS,
)


def cleaned_line_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw purchase lines as strings, with whitespace trimmed and missing-value markers set to null."""
    return normalize_strings(read_purchases(spark, folder), LINE_COLUMNS)


def padded_article_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase line's cleaned article id and its zero-padded form."""
    ids = cleaned_line_text(spark, folder).select("src_ord", "article_id")
    return ids.withColumn("padded_id", zero_pad_id("article_id"))


def parsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase line's raw date string and parsed date."""
    return read_purchases(spark, folder).select(
        "src_ord", "t_dat", coerce_date("t_dat").alias("parsed_date")
    )


def parsed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each purchase line's price and channel as doubles, without range checks."""
    numeric_columns = [
        coerce_numeric(name).alias(name) for name in ("price", "sales_channel_id")
    ]
    return read_purchases(spark, folder).select("src_ord", *numeric_columns)


def complete_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed purchase lines that have a date, both ids and a price."""
    complete_df = drop_incomplete_rows(
        nullify_invalid_values(read_purchases(spark, folder)), REQUIRED_LINE_COLUMNS
    )
    return complete_df.withColumn("price", coerce_price("price"))


def line_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged line's batch id and row number within the batch, for tracing it to its source row."""
    return build_staged_lines(read_purchases(spark, folder)).select(
        "src_ord", *LINEAGE_COLUMNS
    )


def lines_without_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged lines without lineage columns, so that two loads can be compared."""
    return drop_lineage_columns(
        stamp_load_time(clean_lines(read_purchases(spark, folder)))
    )


def staged_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min and max dates of the staged lines."""
    return get_date_bounds(open_model(spark, folder).staged_lines, "t_dat")


def kept_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start and end dates of the full-month range retained in the fact table."""
    return get_full_month_range(staged_date_bounds(spark, folder))


def whole_month_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged lines, excluding the first and last calendar months."""
    return trim_boundary_months(clean_lines(read_purchases(spark, folder)))


def scaled_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged price with the scaled price and amount derived for the fact table."""
    prices = clean_lines(read_purchases(spark, folder)).selectExpr(
        "src_ord", "price AS staged_price"
    )
    return prices.withColumns(scale_price("staged_price"))


def line_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged date with the year, month and month key derived for the fact table."""
    return (
        clean_lines(read_purchases(spark, folder))
        .select("src_ord", "t_dat")
        .withColumns(calendar_parts("t_dat"))
    )


def untrimmed_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Conform all staged lines to the fact schema, including those in the two boundary months."""
    return conform_schema(
        with_fact_columns(open_model(spark, folder).staged_lines), FACT_TRANSACTIONS
    )


def fact_with_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich fact rows with article name, group, type and colour. Unmatched rows get nulls."""
    model = open_model(spark, folder)
    return enrich_articles(model.fact, model.articles)


def fact_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich fact rows with customer age, status and newsletter setting. Unmatched rows get nulls."""
    model = open_model(spark, folder)
    return enrich_customers(model.fact, model.customers)


def integer_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine code columns of each staged article, cast to integers."""
    return ExtractModel(spark, folder).staged_articles.select(
        "src_ord", *(try_int(c).alias(c) for c in ARTICLE_CODES)
    )


def filled_customer_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw customer record's status, newsletter setting and postal code, with blanks set to null."""
    text_columns = [blank_to_null(name).alias(name) for name in CUSTOMER_TEXT_COLUMNS]
    return read_extract(spark, folder, "raw_customers").select("src_ord", *text_columns)


def known_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer record's staged age and its dimension age, where 0 (unknown) becomes null."""
    ages = ExtractModel(spark, folder).staged_customers.selectExpr(
        "src_ord", "age AS staged_age"
    )
    return ages.withColumn("age", zero_to_null("staged_age"))


def filled_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer record's dimension age and `clean_age`, where null becomes 0."""
    return with_clean_age(known_ages(spark, folder).drop("staged_age"))


def stamped_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged customer records with `load_time` set to the current timestamp."""
    return stamp_load_time(ExtractModel(spark, folder).staged_customers)


def surviving_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated staged records used for the customer dimension, including `src_ord`."""
    return dedup_by_key(ExtractModel(spark, folder).staged_customers, "customer_id")
