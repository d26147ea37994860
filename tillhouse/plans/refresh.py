"""Resumable end-to-end refresh, from source files to the Parquet export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.ids import pack_id
from tillhouse.plans.build import rebuild
from tillhouse.plans.export import output_name, publish
from tillhouse.plans.marts import sales_aggregates
from tillhouse.plans.staging import (
    DEFAULT_LOAD_SETTINGS,
    LoadSettings,
    Sources,
    load_staging,
)
from tillhouse.sources import files
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    AGG_ARTICLE_MONTHLY,
    AGG_CUSTOMER_MONTHLY,
    AGG_SALES_MONTHLY,
    DIM_ARTICLES,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    STAGING_TABLES,
    STAR_SCHEMA_TABLES,
    Table,
)

logger = logging.getLogger(__name__)

STEPS = ("create", "stage", "build", "export")


def refresh(
    warehouse: Warehouse,
    sources: Sources,
    export_folder: str,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
    *,
    stop_after: str = STEPS[-1],
    resume: bool = True,
) -> int:
    """Run the create, stage, build and export steps in order, and return the run id.

    Each completed step writes a marker file to the warehouse. If the latest run is incomplete, it resumes without
    repeating completed steps or their ledger rows; pass `resume=False` to restart, e.g. after correcting a source.
    Any failure, including a validation error, aborts the run before later steps start.
    """
    spark = warehouse.spark
    run_id = _resolve_run_id(warehouse, resume)
    actions = {
        "create": lambda: warehouse.create_if_absent(
            *STAGING_TABLES, *STAR_SCHEMA_TABLES
        ),
        "stage": lambda: load_staging(warehouse, sources, settings, run_id),
        "build": lambda: rebuild(warehouse, settings.strict),
        "export": lambda: publish(warehouse, export_folder),
    }
    for step in STEPS[: STEPS.index(stop_after) + 1]:
        if not files.exists(spark, _marker_path(warehouse, run_id, step)):
            actions[step]()
            files.touch(spark, _marker_path(warehouse, run_id, step))
            logger.info("Run %d: finished %s", run_id, step)
    return run_id


def _marker_path(warehouse: Warehouse, run_id: int, step: str) -> str:
    return warehouse.path("_runs", f"run_id={run_id}", step)


def _resolve_run_id(warehouse: Warehouse, resume: bool) -> int:
    """Return the latest run id when resuming an incomplete refresh with no later load, otherwise a new run id."""
    latest_run_id = max(
        map(
            int,
            files.list_partition_values(
                warehouse.spark, warehouse.path("_runs"), "run_id"
            ),
        ),
        default=0,
    )
    next_run_id = max(latest_run_id + 1, Ledger(warehouse).next_run())
    is_incomplete = latest_run_id > 0 and not files.exists(
        warehouse.spark, _marker_path(warehouse, latest_run_id, STEPS[-1])
    )
    return (
        latest_run_id
        if resume and is_incomplete and next_run_id == latest_run_id + 1
        else next_run_id
    )


def describe_export(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize an export by month using only its files: sales, mart row counts and matched dimension key counts."""

    def read_export(table: Table) -> DataFrame:
        return spark.read.schema(table.schema).parquet(f"{folder}/{output_name(table)}")

    def compute_key_coverage(
        mart: Table, dimension: Table, total_alias: str, matched_alias: str
    ) -> DataFrame:
        dimension_keys = read_export(dimension).select(
            pack_id(dimension.key), lit(1).alias("known")
        )
        joined_df = (
            read_export(mart)
            .select("transaction_ym", pack_id(dimension.key))
            .join(dimension_keys, dimension.key, "left")
        )
        return joined_df.groupBy("transaction_ym").agg(
            count("*").alias(total_alias), count("known").alias(matched_alias)
        )

    sales = (
        read_export(FACT_TRANSACTIONS)
        .groupBy("transaction_ym")
        .agg(*sales_aggregates())
    )
    channel_counts = (
        read_export(AGG_SALES_MONTHLY)
        .groupBy("transaction_ym")
        .agg(count("*").alias("channel_rows"))
    )
    article_coverage = compute_key_coverage(
        AGG_ARTICLE_MONTHLY, DIM_ARTICLES, "article_rows", "known_articles"
    )
    customer_coverage = compute_key_coverage(
        AGG_CUSTOMER_MONTHLY, DIM_CUSTOMERS, "customer_rows", "known_customers"
    )
    count_columns = [
        "channel_rows",
        "article_rows",
        "customer_rows",
        "known_articles",
        "known_customers",
    ]
    return (
        sales.join(channel_counts, "transaction_ym", "left")
        .join(article_coverage, "transaction_ym", "left")
        .join(customer_coverage, "transaction_ym", "left")
        .fillna(0, count_columns)
        .select(*sales.columns, *count_columns)
    )
