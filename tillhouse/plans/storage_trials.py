"""Smoke tests for table operations. Each writes real data to temporary storage and reads it back.

Run them once on new storage or a new cluster to verify that create, truncate, append and export work.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.profiles import compute_table_totals
from tillhouse.plans.build import create_temp_warehouse
from tillhouse.plans.layout import FACT_WRITE_OPTIONS, apply_fact_layout
from tillhouse.plans.marts import sales_mart
from tillhouse.plans.model import open_model
from tillhouse.scratch import checkpoint, create_scratch_folder
from tillhouse.sources.parquet import ROWS_PER_FILE, export_parquet
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    FACT_TRANSACTIONS,
    STAGING_TABLES,
    STAR_SCHEMA_TABLES,
    Table,
)


def count_table_rows(
    warehouse: Warehouse, tables: Sequence[Table], count_alias: str = "row_count"
) -> DataFrame:
    """Count the rows in each stored table using only Parquet footers."""
    totals = compute_table_totals({table: warehouse.read(table) for table in tables})
    return totals.selectExpr("table_name", f"row_count AS {count_alias}")


def _compare_row_counts(
    warehouse: Warehouse, tables: Sequence[Table], operation: Callable[..., None]
) -> DataFrame:
    counts_before = checkpoint(
        count_table_rows(
            warehouse,
            [table for table in tables if warehouse.exists(table)],
            "rows_before",
        )
    )
    operation(*tables)
    return counts_before.join(
        count_table_rows(warehouse, tables, "rows_after"), "table_name", "right"
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staging, dimension and fact tables, and return their row counts."""
    tables = (*STAGING_TABLES, *STAR_SCHEMA_TABLES)
    return count_table_rows(create_temp_warehouse(spark, folder, tables), tables)


def recreated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the six typed tables in a warehouse with populated dimensions, and return row counts before and after."""
    warehouse = create_temp_warehouse(
        spark, folder, [table for table in STAR_SCHEMA_TABLES if table.key]
    )
    return _compare_row_counts(
        warehouse, (*STAGING_TABLES, *STAR_SCHEMA_TABLES), warehouse.create
    )


def truncated_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staging tables, and return their row counts before and after truncating them."""
    warehouse = create_temp_warehouse(spark, folder, STAGING_TABLES)
    return _compare_row_counts(warehouse, STAGING_TABLES, warehouse.truncate)


def inserted_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty fact table, append the purchases to it, and read it back."""
    warehouse = Warehouse.temporary(spark)
    warehouse.create(FACT_TRANSACTIONS)
    warehouse.append(
        FACT_TRANSACTIONS,
        apply_fact_layout(open_model(spark, folder).fact),
        FACT_WRITE_OPTIONS,
    )
    return warehouse.read(FACT_TRANSACTIONS)


def saved_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Save monthly sales as a table that takes its schema from the query (CTAS), and read it back."""
    warehouse = Warehouse.temporary(spark)
    return warehouse.read(
        warehouse.save_as("monthly_sales", sales_mart(open_model(spark, folder).fact))
    )


def exported_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Export the article dimension as Parquet, and read it back."""
    return export_parquet(
        open_model(spark, folder).articles,
        f"{create_scratch_folder(spark, 'export')}/dim_articles.parquet",
    )


def exported_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fact table as Parquet files of at most `ROWS_PER_FILE` rows, and read it back."""
    path = f"{create_scratch_folder(spark, 'export')}/fact_transactions.parquet"
    return export_parquet(open_model(spark, folder).fact, path, ROWS_PER_FILE)
