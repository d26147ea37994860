"""Compute row-level changes between two exports so consumers can update incrementally instead of fully reloading."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tillhouse.functions import total_amount
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.operators.keys import KeyEncoding
from tillhouse.operators.rows import union_with_labels, union_all
from tillhouse.plans.build import create_temp_warehouse
from tillhouse.plans.export import output_name, publish
from tillhouse.plans.feed import apply_feed
from tillhouse.plans.propagation import amend_warehouse
from tillhouse.scratch import create_scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import read_validated_extract
from tillhouse.sources.parquet import ROWS_PER_FILE
from tillhouse.tables import (
    AGG_ARTICLE_MONTHLY,
    AGG_CUSTOMER_MONTHLY,
    AGG_SALES_MONTHLY,
    DIM_ARTICLES,
    DIM_CUSTOMERS,
    PUBLISHED_TABLES,
    STG_TRANSACTIONS,
    Table,
)

# The fact table has no primary key, so its rows are compared on all columns, counting duplicates.
DIFF_KEYS = {
    DIM_ARTICLES: ["article_id"],
    DIM_CUSTOMERS: ["customer_id"],
    AGG_SALES_MONTHLY: ["transaction_ym", "sales_channel_id"],
    AGG_ARTICLE_MONTHLY: ["transaction_ym", "article_id"],
    AGG_CUSTOMER_MONTHLY: ["transaction_ym", "customer_id"],
}
_MAX_COPIES_PER_CHUNK = 10_000


def diff_table(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return changed rows with their `change` type (`inserted`, `deleted` or `updated`) and number of `copies`.

    Updated rows carry their new values, and comparisons are null-safe. Identical fact rows are partially aggregated
    before the shuffle, and the encoded customer IDs are decoded only for rows that differ.
    """
    if table not in DIFF_KEYS:
        signed_df = old_df.withColumn("gain", lit(-1)).unionByName(
            new_df.withColumn("gain", lit(1))
        )
        encoding = KeyEncoding.of(signed_df, "customer_id")
        net_counts_df = (
            encoding.encode(signed_df)
            .groupBy(*table.columns)
            .agg(F.sum("gain").alias("gain"))
        )
        deltas_df = encoding.decode(net_counts_df.filter("gain != 0"))
        return deltas_df.selectExpr(
            "IF(gain > 0, 'inserted', 'deleted') AS change",
            "abs(gain) AS copies",
            *table.columns,
        )
    join_key = struct(*DIFF_KEYS[table]).alias("key")
    row_struct = struct(*table.columns)
    joined_df = old_df.select(join_key, row_struct.alias("old")).join(
        new_df.select(join_key, row_struct.alias("new")), "key", "full"
    )
    change_type_sql = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change"
    changes_df = joined_df.filter("NOT old <=> new").selectExpr(
        change_type_sql, "coalesce(new, old) AS shown"
    )
    return changes_df.selectExpr("change", "1L AS copies", "shown.*")


def apply_changes(table: Table, old_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Reconstruct a table's new export by applying the changes to its old export."""
    if table in DIFF_KEYS:
        join_key = struct(*DIFF_KEYS[table]).alias("key")
        unchanged_df = (
            old_df.select(join_key, "*")
            .join(changes_df.select(join_key), "key", "left_anti")
            .drop("key")
        )
    else:
        unchanged_df = old_df.select(*table.columns).exceptAll(
            _explode_copies(table, changes_df.filter("change = 'deleted'"))
        )
    return unchanged_df.unionByName(
        _explode_copies(table, changes_df.filter("change != 'deleted'"))
    )


def _explode_copies(table: Table, changes_df: DataFrame) -> DataFrame:
    chunks_df = changes_df.withColumn(
        "done", expr(f"explode(sequence(0L, copies - 1, {_MAX_COPIES_PER_CHUNK}))")
    )
    exploded_df = chunks_df.withColumn(
        "copy",
        expr(f"explode(sequence(1L, least(copies - done, {_MAX_COPIES_PER_CHUNK})))"),
    )
    return exploded_df.select(*table.columns)


def summarize_changes(
    table: Table, old_df: DataFrame, new_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return row counts by change type (including unchanged) and `amount_change`, per month or overall for dimensions."""
    month = (col("transaction_ym") if table.amount else lit(None).cast("string")).alias(
        "transaction_ym"
    )
    amount = (col(table.amount) if table.amount else lit(None).cast(AMOUNT_TYPE)).alias(
        "amount"
    )
    snapshots_df = union_with_labels(
        "change", {"old": old_df, "new": new_df}
    ).withColumn("copies", lit(1))
    combined_df = union_all(
        df.select("change", "copies", month, amount)
        for df in (snapshots_df, changes_df)
    )
    unchanged_sql = "CASE WHEN change = 'old' THEN copies WHEN change IN ('deleted', 'updated') THEN -copies ELSE 0 END"
    return combined_df.groupBy("transaction_ym").agg(
        *(
            expr(f"sum(IF(change = '{change_type}', copies, 0)) {change_type}_rows")
            for change_type in ("inserted", "deleted", "updated")
        ),
        expr(f"sum({unchanged_sql}) AS unchanged_rows"),
        total_amount(
            expr("CASE change WHEN 'new' THEN amount WHEN 'old' THEN -amount END")
        ).alias("amount_change"),
    )


def diff_exports(
    spark: SparkSession, old_export_path: str, new_export_path: str, changes_path: str
) -> DataFrame:
    """Write each table's changes to a new `<changes_path>/<table>.parquet` folder and summarize all six tables."""

    def write_and_summarize_diff(table: Table) -> DataFrame:
        name = output_name(table)
        old_df, new_df = (
            spark.read.parquet(f"{path}/{name}").select(*table.columns)
            for path in (old_export_path, new_export_path)
        )
        diff_table(table, old_df, new_df).write.option(
            "maxRecordsPerFile", ROWS_PER_FILE
        ).parquet(f"{changes_path}/{name}")
        return summarize_changes(
            table, old_df, new_df, spark.read.parquet(f"{changes_path}/{name}")
        )

    summaries = run_concurrently(
        spark, *(partial(write_and_summarize_diff, table) for table in PUBLISHED_TABLES)
    )
    return union_with_labels(
        "table_name",
        {table.name: summary for table, summary in zip(PUBLISHED_TABLES, summaries)},
    )


def diff_warehouse_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the warehouse before and after applying the feed and amendments, and summarize the differences."""
    warehouse = create_temp_warehouse(
        spark, folder, (STG_TRANSACTIONS, *PUBLISHED_TABLES)
    )
    old_export_path, new_export_path, changes_path = (
        create_scratch_folder(spark, purpose)
        for purpose in ("export", "export", "changes")
    )
    publish(warehouse, old_export_path)
    apply_feed(warehouse, read_validated_extract(spark, folder, "transaction_feed"))
    amend_warehouse(
        warehouse,
        *(
            read_validated_extract(spark, folder, f"{entity}_updates")
            for entity in ("customer", "article")
        ),
    )
    publish(warehouse, new_export_path)
    return diff_exports(spark, old_export_path, new_export_path, changes_path)
