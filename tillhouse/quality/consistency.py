"""Consistency checks within and across tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.functions import ascii_lower, total_amount, zero_pad_id
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.rows import union_with_labels
from tillhouse.plans.amendment_log import find_months_with_stale_attributes
from tillhouse.plans.build import create_temp_warehouse
from tillhouse.plans.cleaning import clean_lines
from tillhouse.plans.marts import sales_aggregates
from tillhouse.plans.model import open_model
from tillhouse.plans.star import build_purchase_fact
from tillhouse.scratch import checkpoint, materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    ARTICLE_CODES,
    ARTICLE_COLUMNS,
    CUSTOMER_COLUMNS,
    DIM_ARTICLES,
    DIM_CUSTOMERS,
    LINE_COLUMNS,
    MART_TABLES,
    STG_ARTICLES,
    STG_CUSTOMERS,
)


def find_orphan_keys(
    fact: DataFrame, articles: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return fact foreign keys missing from their dimension, with sales totals and a `near_match` if one exists.

    A near match is a dimension id that lacks its leading zeros (articles) or differs only in case (customers).
    """
    key_cols = ["dimension_name", "key_value"]
    stack_expr = f"stack(2, '{DIM_ARTICLES.name}', article_id, '{DIM_CUSTOMERS.name}', customer_id) AS ({', '.join(key_cols)})"
    date_aggs = [
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    ]
    fact_keys = (
        fact.selectExpr(stack_expr, "transaction_date", "price_amount")
        .groupBy(*key_cols)
        .agg(*sales_aggregates(), *date_aggs)
    )

    ids_by_dim = {
        DIM_ARTICLES.name: articles.select("article_id"),
        DIM_CUSTOMERS.name: customers.select("customer_id"),
    }
    dim_keys = union_with_labels(
        "dimension_name",
        {name: df.toDF("key_value") for name, df in ids_by_dim.items()},
    )
    is_article = col("dimension_name") == DIM_ARTICLES.name
    normalized_key = (
        when(is_article, zero_pad_id("key_value"))
        .otherwise(ascii_lower("key_value"))
        .alias("loose")
    )
    near_matches = dim_keys.groupBy("dimension_name", normalized_key).agg(
        F.min("key_value").alias("near_match")
    )
    orphans = fact_keys.join(dim_keys, key_cols, "left_anti").select(
        "*", normalized_key
    )
    return orphans.join(near_matches, ["dimension_name", "loose"], "left").drop("loose")


def find_record_conflicts(
    staged: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the record count, distinct value count and retained value for each key and column with conflicting values.

    Exact duplicates are collapsed first, so only keys with multiple distinct records are unpivoted.
    """
    value_cols = [name for name in columns if name != key]
    string_records = staged.filter(isnotnull(key)).selectExpr(
        f"{key} AS key_value",
        "src_ord",
        *(f"string({name}) AS {name}" for name in value_cols),
    )
    distinct_records = checkpoint(
        string_records.groupBy("key_value", *value_cols).agg(
            count("*").alias("records"), F.min("src_ord").alias("first_ord")
        )
    )
    conflicting_keys = (
        distinct_records.groupBy("key_value")
        .count()
        .filter("count > 1")
        .select("key_value")
    )
    return (
        join_lookup(distinct_records, conflicting_keys, "key_value", "inner")
        .unpivot(
            ["key_value", "records", "first_ord"], value_cols, "column_name", "value"
        )
        .groupBy("key_value", "column_name", "value")
        .agg(F.sum("records").alias("records"), F.min("first_ord").alias("first_ord"))
        .groupBy("key_value", "column_name")
        .agg(
            F.sum("records").alias("record_count"),
            count("*").alias("value_count"),
            min_by("value", "first_ord").alias("kept_value"),
        )
        .filter("value_count > 1")
    )


def find_code_conflicts(articles: DataFrame) -> DataFrame:
    """Return the names of each catalogue code that maps to more than one. `is_main` flags the most frequent name."""

    def build_code_struct(code_col: str, name_col: str) -> Column:
        return expr(
            f"struct('{code_col}' AS code_column, {code_col} AS code_value, {name_col} AS name_value)"
        )

    key_cols = ["code_column", "code_value"]
    code_names = articles.select(
        inline(array(*(build_code_struct(*pair) for pair in ARTICLE_CODES.items())))
    ).dropna()
    name_counts = checkpoint(
        code_names.groupBy(*key_cols, "name_value").agg(
            count("*").alias("article_count")
        )
    )
    main_name = F.min(struct(-col("article_count"), "name_value")).getField(
        "name_value"
    )
    conflicting_codes = (
        name_counts.groupBy(*key_cols)
        .agg(main_name.alias("main"), count("*").alias("names"))
        .filter("names > 1")
    )
    return join_lookup(name_counts, conflicting_codes, key_cols, "inner").selectExpr(
        *name_counts.columns, "name_value = main AS is_main"
    )


def reconcile(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Reconcile each stored mart against a fact table by month. `status` is `balanced`, `stale` or `missing`.

    A month is also stale if its dimension attributes were amended after it was built.
    """
    marts = union_with_labels(
        "mart_name",
        {
            mart.name: warehouse.read(mart).select(
                mart.partition, "transaction_count", mart.amount
            )
            for mart in MART_TABLES
        },
    )
    mart_totals = marts.groupBy("mart_name", "transaction_ym").agg(
        count("*").alias("mart_rows"),
        F.sum("transaction_count").alias("mart_transactions"),
        total_amount("total_sales_amount").alias("mart_amount"),
    )
    fact_totals = (
        fact.groupBy("transaction_ym")
        .agg(count("*").alias("fact_transactions"), total_amount().alias("fact_amount"))
        .withColumn("mart_name", explode(lit([mart.name for mart in MART_TABLES])))
    )
    is_balanced = expr(
        "mart_transactions = fact_transactions AND mart_amount = fact_amount"
    )
    stale_partitions = [
        f"{mart.name} {month}"
        for mart in MART_TABLES
        for month in find_months_with_stale_attributes(warehouse, mart)
    ]
    is_balanced &= ~concat_ws(" ", "mart_name", "transaction_ym").isin(stale_partitions)
    status = (
        when(col("mart_rows") == 0, "missing")
        .when(is_balanced, "balanced")
        .otherwise("stale")
    )
    return (
        mart_totals.join(fact_totals, ["mart_name", "transaction_ym"], "full")
        .fillna(0)
        .withColumn("status", status)
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report article and customer ids missing from the dimensions, with the affected sales and a likely match."""
    model = open_model(spark, folder)
    return find_orphan_keys(model.fact, model.articles, model.customers)


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report conflicts between staged records with the same id, showing what deduplication discards."""
    model = open_model(spark, folder)
    article_conflicts, customer_conflicts = run_concurrently(
        spark,
        lambda: find_record_conflicts(
            model.staged_articles, "article_id", ARTICLE_COLUMNS
        ),
        lambda: find_record_conflicts(
            model.staged_customers, "customer_id", CUSTOMER_COLUMNS
        ),
    )
    return union_with_labels(
        "table_name",
        {STG_ARTICLES.name: article_conflicts, STG_CUSTOMERS.name: customer_conflicts},
    )


def article_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report catalogue codes that map to multiple names and would be split in reports grouped by name."""
    return find_code_conflicts(open_model(spark, folder).articles)


def reconcile_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts without the purchase feed, then report which months are stale or missing once it is included."""
    feed_lines = clean_lines(
        read_extract(spark, folder, "transaction_feed").dropDuplicates(["line_id"])
    ).select(*LINE_COLUMNS)
    warehouse, current_fact = run_concurrently(
        spark,
        lambda: create_temp_warehouse(spark, folder),
        lambda: build_purchase_fact(
            open_model(spark, folder).staged_lines.unionByName(
                materialize(feed_lines, compact=True)
            )
        ),
    )
    return reconcile(warehouse, current_fact)
