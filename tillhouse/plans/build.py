"""Build the dimensions, fact table and marts from the stored staging tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.batches import Batches
from tillhouse.operators.constraints import ConstraintError, enforce
from tillhouse.operators.keys import KeyEncoding
from tillhouse.operators.profiles import compute_table_totals
from tillhouse.operators.rows import stamp_load_time
from tillhouse.plans.amendment_log import (
    ARTICLE_AMENDMENTS,
    CUSTOMER_AMENDMENTS,
    AmendmentLog,
)
from tillhouse.plans.layout import (
    FACT_WRITE_OPTIONS,
    has_large_files,
    apply_fact_layout,
)
from tillhouse.plans.marts import get_earliest_rows, mart_rows
from tillhouse.plans.model import ExtractModel, StoredModel, open_model
from tillhouse.plans.staging import store_staged_lines
from tillhouse.plans.star import (
    build_article_dimension,
    build_customer_dimension,
    build_purchase_fact,
)
from tillhouse.scratch import checkpoint
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import read_purchases
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    AGG_SALES_MONTHLY,
    DIM_ARTICLES,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    MART_TABLES,
    PUBLISHED_TABLES,
    STAGING_TABLES,
    STAR_SCHEMA_TABLES,
    STG_ARTICLES,
    STG_CUSTOMERS,
    STG_TRANSACTIONS,
    Table,
)

logger = logging.getLogger(__name__)


class BuildReport(NamedTuple):
    """`totals` holds the row counts and amounts of all nine tables; `preview` holds the ten earliest sales mart rows."""

    totals: DataFrame
    preview: DataFrame


def store_dimension(
    warehouse: Warehouse, table: Table, df: DataFrame, strict: bool = False
) -> None:
    """Validate a dimension's key and column constraints before overwriting it."""
    df = checkpoint(df)
    enforce(df, table, strict)
    warehouse.replace(table, df)


def store_fact(
    warehouse: Warehouse,
    fact_df: DataFrame,
    strict: bool = False,
    in_place: bool = False,
) -> None:
    """Compute the fact table once into a new lookup-optimized version, and publish it only if validation passes."""
    check_constraints = partial(enforce, table=FACT_TRANSACTIONS, strict=strict)
    warehouse.replace(
        FACT_TRANSACTIONS,
        apply_fact_layout(fact_df, in_place),
        FACT_WRITE_OPTIONS,
        approve=check_constraints,
    )


def store_marts(warehouse: Warehouse, marts: Sequence[Table] = MART_TABLES) -> None:
    """Rebuild the given marts from the stored fact and dimension tables."""
    model = StoredModel(warehouse.in_small_splits())
    fact_df = model.fact
    customer_encoding = KeyEncoding.of(fact_df, "customer_id")

    def store_mart(mart: Table) -> None:
        warehouse.replace(mart, mart_rows(mart, fact_df, model, customer_encoding))

    run_concurrently(warehouse.spark, *(partial(store_mart, mart) for mart in marts))


def build_tables(warehouse: Warehouse, strict: bool = False) -> Warehouse:
    """Rebuild the dimensions (reapplying amendments), the fact table and the marts. Staging is not modified."""

    def store_amended_dimension(log: AmendmentLog, df: DataFrame) -> None:
        store_dimension(warehouse, log.dimension, log.reapplied(warehouse, df), strict)

    def store_purchases(staged_lines: DataFrame) -> None:
        store_fact(
            warehouse,
            build_purchase_fact(staged_lines),
            strict,
            has_large_files(staged_lines),
        )

    staging = StoredModel(warehouse.in_small_splits())
    warehouse.create_if_absent(*STAR_SCHEMA_TABLES)
    run_concurrently(
        warehouse.spark,
        lambda: store_purchases(staging.staged_lines),
        lambda: store_amended_dimension(
            ARTICLE_AMENDMENTS, build_article_dimension(staging.staged_articles)
        ),
        lambda: store_amended_dimension(
            CUSTOMER_AMENDMENTS, build_customer_dimension(staging.staged_customers)
        ),
    )
    store_marts(staging.warehouse)
    return warehouse


def validate(warehouse: Warehouse) -> BuildReport:
    """Compute table totals and raise `ConstraintError` unless every mart's amount reconciles with the fact table."""
    totals = checkpoint(
        compute_table_totals(
            {
                table: warehouse.read(table)
                for table in (*STAGING_TABLES, *PUBLISHED_TABLES)
            }
        )
    )
    totals_by_table = {row.table_name: row for row in totals.collect()}
    logger.info(
        "Rows stored: %s",
        ", ".join(f"{name} {row.row_count}" for name, row in totals_by_table.items()),
    )
    amounts = {
        table.name: totals_by_table[table.name].total_amount
        for table in (FACT_TRANSACTIONS, *MART_TABLES)
    }
    if len(set(amounts.values())) > 1:
        raise ConstraintError(f"The marts do not add up to the fact: {amounts}")
    return BuildReport(totals, get_earliest_rows(warehouse.read(AGG_SALES_MONTHLY)))


def rebuild(warehouse: Warehouse, strict: bool = False) -> BuildReport:
    """Rebuild and validate all tables derived from staging."""
    return validate(build_tables(warehouse, strict))


def create_temp_warehouse(
    spark: SparkSession, folder: str, tables: Sequence[Table] = PUBLISHED_TABLES
) -> Warehouse:
    """Create a temporary warehouse for a downstream job, loading `tables` directly from the extracts without audits."""
    warehouse = Warehouse.temporary(spark).in_small_splits()
    model = ExtractModel(warehouse.spark, folder)
    table_builders = {
        STG_ARTICLES: lambda: stamp_load_time(model.staged_articles),
        STG_CUSTOMERS: lambda: stamp_load_time(model.staged_customers),
        DIM_ARTICLES: lambda: model.articles,
        DIM_CUSTOMERS: lambda: model.customers,
    }

    def store_table(table: Table) -> None:
        warehouse.replace(table, table_builders[table]())

    def build_fact() -> DataFrame:
        if STG_TRANSACTIONS not in tables:
            return apply_fact_layout(model.fact)
        staged_lines = warehouse.read(STG_TRANSACTIONS)
        return apply_fact_layout(
            build_purchase_fact(staged_lines), has_large_files(staged_lines)
        )

    def store_purchases() -> None:
        if STG_TRANSACTIONS in tables:
            raw_df = read_purchases(model.spark, folder)
            store_staged_lines(warehouse, raw_df, Batches.of(raw_df))
        if FACT_TRANSACTIONS in tables:
            warehouse.replace(FACT_TRANSACTIONS, build_fact(), FACT_WRITE_OPTIONS)

    other_tables = [
        table
        for table in tables
        if table not in (STG_TRANSACTIONS, FACT_TRANSACTIONS, *MART_TABLES)
    ]
    run_concurrently(
        spark, store_purchases, *(partial(store_table, table) for table in other_tables)
    )
    if marts := [table for table in tables if table in MART_TABLES]:
        store_marts(warehouse, marts)
    return Warehouse(spark, warehouse.root)


def dim_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the article dimension from the first record per article, with its nine code columns cast to integers."""
    warehouse = Warehouse.temporary(spark)
    store_dimension(warehouse, DIM_ARTICLES, open_model(spark, folder).articles)
    return warehouse.read(DIM_ARTICLES)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from the first record per customer, with normalized flags, `age` and `clean_age`."""
    warehouse = Warehouse.temporary(spark)
    store_dimension(warehouse, DIM_CUSTOMERS, open_model(spark, folder).customers)
    return warehouse.read(DIM_CUSTOMERS)


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the purchase fact table from the staged lines in full months, with monetary and calendar columns."""
    warehouse = Warehouse.temporary(spark)
    store_fact(warehouse, open_model(spark, folder).fact)
    return warehouse.read(FACT_TRANSACTIONS)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the extracts, rebuild the warehouse from staging, and return each table's row count and total amount."""
    report = rebuild(create_temp_warehouse(spark, folder, STAGING_TABLES))
    logger.info("Earliest sales: %s", report.preview.collect())
    return report.totals
