"""Propagate customer and article attribute updates to the stored marts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, coalesce, col, inline, lit, when

from tillhouse.functions.ids import pack_id, unpack_id
from tillhouse.operators.joins import build_bloom_filter
from tillhouse.operators.rows import union_with_labels
from tillhouse.plans.amendment_log import AMENDMENT_LOG_BY_TABLE
from tillhouse.plans.amendments import merge_articles, merge_customers
from tillhouse.plans.build import build_tables, create_temp_warehouse
from tillhouse.plans.cleaning import clean_articles, clean_customers
from tillhouse.plans.feed import refresh_stale_marts
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import read_validated_extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import PUBLISHED_TABLES, STAGING_TABLES

_MART_ROW_KEY = ["mart_name", "transaction_ym", "key_value"]


def amend_warehouse(
    warehouse: Warehouse,
    customers: DataFrame,
    articles: DataFrame,
    strict: bool = False,
) -> list[str]:
    """Merge raw updates into both dimensions, refresh mart months with stale attributes, and return those months.

    The fact table and measures are unchanged. Amendments persist across rebuilds; reapplying them is a no-op.
    """
    run_concurrently(
        warehouse.spark,
        lambda: merge_customers(warehouse, customers, strict),
        lambda: merge_articles(warehouse, articles, strict),
    )
    return refresh_stale_marts(warehouse)


def read_mart_attributes(
    warehouse: Warehouse,
    output_column: str,
    row_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read the article and customer marts, filtered by `row_filter`.

    Each row has its packed id in `key_value` and its attributes as a string array in `output_column`.
    """
    marts = {
        log.mart.name: warehouse.read(log.mart).select(
            "transaction_ym",
            col(log.dimension.key).alias("key_value"),
            array(*(col(name).cast("string") for name in log.attributes)).alias(
                output_column
            ),
        )
        for log in AMENDMENT_LOG_BY_TABLE.values()
    }
    return row_filter(union_with_labels("mart_name", marts)).withColumn(
        "key_value", pack_id("key_value")
    )


def propagate_dimension_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Amend and rebuild a warehouse, and return the old, new and rebuilt value of each changed mart attribute."""
    warehouse = create_temp_warehouse(
        spark, folder, (*STAGING_TABLES, *PUBLISHED_TABLES)
    )
    customers, articles = (
        read_validated_extract(spark, folder, name)
        for name in ("customer_updates", "article_updates")
    )
    updated_ids = (
        clean_customers(customers)
        .select("customer_id")
        .union(clean_articles(articles).select("article_id"))
    )
    bloom_filter = build_bloom_filter(updated_ids.toDF("key_value"), "key_value")
    old_df = materialize(
        read_mart_attributes(warehouse, "old", bloom_filter), compact=True
    )
    amend_warehouse(warehouse, customers, articles)
    new_df = materialize(
        read_mart_attributes(warehouse, "new", bloom_filter), compact=True
    )
    rebuilt_df = read_mart_attributes(build_tables(warehouse), "rebuilt", bloom_filter)
    changed_df = (
        old_df.join(new_df, _MART_ROW_KEY)
        .filter("old != new")
        .join(rebuilt_df, _MART_ROW_KEY)
    )
    attribute_names = (
        when(col("mart_name") == log.mart.name, lit(log.attributes))
        for log in AMENDMENT_LOG_BY_TABLE.values()
    )
    exploded_df = changed_df.select(
        *_MART_ROW_KEY,
        inline(arrays_zip(coalesce(*attribute_names), "old", "new", "rebuilt")),
    )
    diff_df = exploded_df.toDF(
        *_MART_ROW_KEY, "column_name", "old_value", "new_value", "rebuilt_value"
    )
    return diff_df.filter("NOT old_value <=> new_value").withColumn(
        "key_value", unpack_id("key_value")
    )
