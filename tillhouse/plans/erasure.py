"""Erase customers from every warehouse layer and the export, retaining their purchases as anonymized sales."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    split,
    when,
)

from tillhouse.functions import ascii_lower, normalize_string, total_amount
from tillhouse.functions.ids import pack_id
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.operators.joins import LookupTable, join_lookup
from tillhouse.operators.rows import union_with_labels
from tillhouse.plans.amendment_log import CUSTOMER_AMENDMENTS
from tillhouse.plans.build import store_fact, store_marts, create_temp_warehouse
from tillhouse.plans.cleaning import get_rejected_lines
from tillhouse.plans.export import output_name, publish
from tillhouse.plans.layout import has_large_files
from tillhouse.scratch import checkpoint, materialize, create_scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.extracts import read_purchases
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.customers import CUSTOMER_TOTALS, SHOPPING_SPELLS
from tillhouse.tables import (
    AGG_CUSTOMER_MONTHLY,
    DIM_CUSTOMERS_UPDATED,
    CUSTOMER_HISTORY,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    INCREMENTAL_PURCHASE_TABLES,
    MART_TABLES,
    PUBLISHED_TABLES,
    REJECTED_TRANSACTIONS,
    STAGING_TABLES,
    STG_CUSTOMERS,
    STG_TRANSACTIONS,
    Table,
    with_origin,
)

logger = logging.getLogger(__name__)

ERASED = "ERASED"

_RECORD_TABLES = (
    STG_CUSTOMERS,
    DIM_CUSTOMERS_UPDATED,
    CUSTOMER_AMENDMENTS.table,
    CUSTOMER_HISTORY,
)
_LINE_TABLES = (
    *map(
        with_origin,
        (STG_TRANSACTIONS, REJECTED_TRANSACTIONS, *INCREMENTAL_PURCHASE_TABLES),
    ),
    FACT_TRANSACTIONS,
)
_REPORTED_TABLES = (
    STG_CUSTOMERS,
    DIM_CUSTOMERS,
    STG_TRANSACTIONS,
    REJECTED_TRANSACTIONS,
    FACT_TRANSACTIONS,
    *MART_TABLES,
)


class ErasureError(RuntimeError):
    """Raised when the warehouse stores customer IDs in a location that the erasure job cannot rewrite."""


@dataclass(frozen=True)
class _StepMarker:
    """Track whether a step is in progress across restarts. Each start and each completion adds a marker file."""

    warehouse: Warehouse
    name: str

    @property
    def is_open(self) -> bool:
        return self._markers() % 2 == 1

    def set_open(self, is_open: bool) -> None:
        if self.is_open != is_open:
            files.touch(
                self.warehouse.spark,
                self.warehouse.path("_erasure", self.name, str(self._markers() + 1)),
            )

    def _markers(self) -> int:
        return len(
            files.list_folder(
                self.warehouse.spark, self.warehouse.path("_erasure", self.name)
            )
        )


def erase(
    warehouse: Warehouse, customer_ids_df: DataFrame, export_path: str
) -> DataFrame:
    """Erase the customers with the given `customer_id` values. Matching ignores ASCII case; nulls never match.

    Deletes their records and sets the ID to `ERASED` in their staged, quarantined and fact lines. Then truncates
    previous table versions, rebuilds the marts and replaces the export at `export_path`. Tables with no matching IDs
    are not rewritten, so the operation is idempotent. If interrupted, rerun it with the same IDs before any other job.

    Returns row and distinct customer counts for the main tables before and after the run, and their final amounts.
    """
    warehouse = warehouse.in_small_splits()
    spark = warehouse.spark
    tables = (*_RECORD_TABLES, *_LINE_TABLES)
    republish_marker = _StepMarker(warehouse, "republish")
    _require_rewritable(warehouse)
    lowercase_ids_df = (
        customer_ids_df.select(ascii_lower("customer_id").alias("_id"))
        .dropna()
        .distinct()
    )
    erasure_lookup = LookupTable.of(
        materialize(lowercase_ids_df.withColumn("_erase", lit(True)))
    )
    run_concurrently(
        spark, *(partial(_restore_from_scratch, warehouse, table) for table in tables)
    )

    def is_affected(table: Table) -> bool:
        return warehouse.exists(table) and _contains_customers(
            table, warehouse.read(table), erasure_lookup
        )

    before_df, outputs_affected, *affected_flags = run_concurrently(
        spark,
        lambda: checkpoint(
            _collect_table_stats(warehouse, "before").drop("total_amount")
        ),
        lambda: _export_contains_customers(spark, export_path, erasure_lookup)
        or is_affected(AGG_CUSTOMER_MONTHLY),
        *(partial(is_affected, table) for table in tables),
    )
    if outputs_affected or any(affected_flags):
        republish_marker.set_open(True)
    run_concurrently(
        spark,
        *(
            partial(_rewrite_table, warehouse, table, erasure_lookup)
            for table, affected in zip(tables, affected_flags)
            if affected
        ),
    )
    run_concurrently(
        spark,
        *(
            partial(warehouse.empty_previous_version, table)
            for table in tables
            if table.versioned
        ),
    )
    if republish_marker.is_open:
        store_marts(warehouse)
        publish(warehouse, export_path)
        republish_marker.set_open(False)
    metric_columns = [
        f"{metric}_{phase}"
        for metric in ("rows", "customers")
        for phase in ("before", "after")
    ]
    return before_df.join(
        _collect_table_stats(warehouse, "after"), "table_name"
    ).select("table_name", *metric_columns, "total_amount")


def _require_rewritable(warehouse: Warehouse) -> None:
    if tables_with_drafts := [
        table.name for table in _LINE_TABLES if warehouse.has_drafts(table)
    ]:
        raise ErasureError(
            f"Finish the stopped load of {', '.join(tables_with_drafts)} first."
        )
    if streaming_tables := [
        table.name
        for table in (CUSTOMER_TOTALS, SHOPPING_SPELLS)
        if warehouse.exists(table)
    ]:
        raise ErasureError(
            f"Streams keep customer ids in {', '.join(streaming_tables)}; retire those and their state first."
        )


def _flag_for_erasure(
    table: Table, df: DataFrame, erasure_lookup: LookupTable
) -> DataFrame:
    """Add an `_erase` flag that is true for rows whose customer should be erased.

    Quarantine tables also get `_spellings`: the matching IDs as they appear in any field of the raw line text.
    """
    if "reasons" not in table.columns:
        is_erasable = lit(table in _RECORD_TABLES) | (col("customer_id") != ERASED)
        flagged_df = join_lookup(
            df.withColumn("_id", ascii_lower("customer_id")), erasure_lookup, "_id"
        )
        return flagged_df.withColumn("_erase", col("_erase") & is_erasable)

    def flag_matches(values_df: DataFrame, column: str) -> DataFrame:
        keyed_df = values_df.withColumn("_id", normalize_string(column)).withColumn(
            "_id", ascii_lower("_id")
        )
        joined_df = join_lookup(keyed_df.fillna("", ["_id"]), erasure_lookup, "_id")
        return joined_df.withColumn(
            "_erase", expr(f"_erase AND _id != '' AND {column} != '{ERASED}'")
        )

    df = df.withColumn(
        "_line", expr("""coalesce(raw_text, IF(contains(t_dat, '"'), t_dat, ''))""")
    )
    fields_df = (
        df.select("_line")
        .distinct()
        .withColumn("field", explode(split("_line", '[,"]')))
    )
    raw_ids_df = (
        flag_matches(fields_df, "field")
        .filter("_erase")
        .groupBy("_line")
        .agg(collect_set("field").alias("_spellings"))
    )
    return join_lookup(flag_matches(df, "customer_id"), raw_ids_df, "_line", probe=df)


def _contains_customers(
    table: Table, df: DataFrame, erasure_lookup: LookupTable
) -> bool:
    match_condition = (
        "_erase OR _spellings IS NOT NULL" if "reasons" in table.columns else "_erase"
    )
    return (
        not _flag_for_erasure(table, df, erasure_lookup)
        .filter(match_condition)
        .isEmpty()
    )


def _export_contains_customers(
    spark: SparkSession, export_path: str, erasure_lookup: LookupTable
) -> bool:
    """Check the export for matching IDs. A stale export may contain customers that are no longer in the warehouse."""
    paths = {
        table: f"{export_path}/{output_name(table)}"
        for table in PUBLISHED_TABLES
        if "customer_id" in table.columns
    }
    existing_paths = (
        (table, path) for table, path in paths.items() if files.exists(spark, path)
    )
    return any(
        _contains_customers(
            table, spark.read.schema(table.schema).parquet(path), erasure_lookup
        )
        for table, path in existing_paths
    )


def _anonymize_rows(
    table: Table, df: DataFrame, erasure_lookup: LookupTable
) -> DataFrame:
    flagged_df = _flag_for_erasure(table, df, erasure_lookup)
    if table in _RECORD_TABLES:
        return flagged_df.filter("_erase IS NOT TRUE").select(*table.columns)
    replacements = {
        "customer_id": when(col("_erase"), ERASED).otherwise(col("customer_id"))
    }
    if "reasons" in table.columns:
        raw_ids_sql = """concat(IF(_erase, array(replace(customer_id, '"', '""')), array()), nvl(_spellings, array()))"""
        redacted_line_sql = f"aggregate({raw_ids_sql}, _line, (text, spelling) -> replace(text, spelling, '{ERASED}'))"
        replacements |= {
            name: expr(f"IF({name} = _line, {redacted_line_sql}, {name})")
            for name in ("t_dat", "raw_text")
        }
    return flagged_df.withColumns(replacements).select(*table.columns)


def _rewrite_table(
    warehouse: Warehouse, table: Table, erasure_lookup: LookupTable
) -> None:
    """Erase customers from a table. Unversioned tables cannot be overwritten while read, so they use a scratch copy."""
    anonymized_df = _anonymize_rows(table, warehouse.read(table), erasure_lookup)
    if table == FACT_TRANSACTIONS:
        store_fact(
            warehouse,
            anonymized_df,
            in_place=erasure_lookup.fits_broadcast
            and has_large_files(warehouse.read(table)),
        )
    elif table.versioned:
        warehouse.replace(table, anonymized_df)
    else:
        _get_scratch_warehouse(warehouse).replace(table, anonymized_df)
        _StepMarker(warehouse, table.name).set_open(True)
        _restore_from_scratch(warehouse, table)
    logger.info("Erased customers from %s", table.name)


def _get_scratch_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.path("_erasure", "spare"))


def _restore_from_scratch(warehouse: Warehouse, table: Table) -> None:
    scratch_warehouse = _get_scratch_warehouse(warehouse)
    copy_marker = _StepMarker(warehouse, table.name)
    if copy_marker.is_open:
        warehouse.replace(table, scratch_warehouse.read(table))
        copy_marker.set_open(False)
    if scratch_warehouse.exists(table) and not scratch_warehouse.read(table).isEmpty():
        scratch_warehouse.truncate(table)


def _collect_table_stats(warehouse: Warehouse, phase: str) -> DataFrame:
    def compute_stats(table: Table) -> DataFrame:
        df = warehouse.read_or_empty(table)
        packed_customer_id = pack_id("customer_id")
        if "reasons" in table.columns:
            df = df.withColumn("customer_id", normalize_string("customer_id"))
        customer_count = (
            count_distinct(packed_customer_id)
            if "customer_id" in table.columns
            else F.sum("customer_count")
        )
        return df.agg(
            count("*").alias(f"rows_{phase}"),
            coalesce(customer_count, lit(0)).alias(f"customers_{phase}"),
            (
                total_amount(table.amount)
                if table.amount
                else lit(None).cast(AMOUNT_TYPE)
            ).alias("total_amount"),
        )

    return union_with_labels(
        "table_name", {table.name: compute_stats(table) for table in _REPORTED_TABLES}
    )


def erase_customers(
    spark: SparkSession, folder: str, status: str = "RESIGNED"
) -> DataFrame:
    """Build and export the warehouse, erase customers with the given membership status, and return table statistics."""
    warehouse = create_temp_warehouse(
        spark, folder, (*STAGING_TABLES, *PUBLISHED_TABLES)
    )
    warehouse.replace(
        REJECTED_TRANSACTIONS, get_rejected_lines(read_purchases(spark, folder))
    )
    export_path = create_scratch_folder(spark, "export")
    publish(warehouse, export_path)
    return erase(
        warehouse,
        warehouse.read(DIM_CUSTOMERS).filter(col("club_member_status") == status),
        export_path,
    )
