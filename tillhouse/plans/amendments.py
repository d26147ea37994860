"""Incremental dimension updates between full refreshes, and SCD Type 2 customer history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, struct

from tillhouse.operators.constraints import enforce
from tillhouse.operators.merge import upsert
from tillhouse.operators.rows import dedup_by_key, top_n_per_group
from tillhouse.operators.running import (
    max_before,
    min_after,
    rows_before,
    with_running_aggregates,
)
from tillhouse.plans.amendment_log import (
    ARTICLE_AMENDMENTS,
    CUSTOMER_AMENDMENTS,
    AmendmentLog,
)
from tillhouse.plans.build import create_temp_warehouse
from tillhouse.plans.cleaning import clean_articles, clean_customers
from tillhouse.plans.model import open_model
from tillhouse.plans.star import build_article_dimension, normalize_customer_records
from tillhouse.scratch import checkpoint
from tillhouse.sources.extracts import read_validated_extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    DIM_CUSTOMERS_UPDATED,
    CUSTOMER_COLUMNS,
    CUSTOMER_HISTORY,
    DIM_ARTICLES,
    DIM_CUSTOMERS,
)

_AMENDMENT_ORDER = ["changed_at", "update_ord"]


def customer_amendments(updates: DataFrame) -> DataFrame:
    """Conform raw customer updates to the dimension schema, with `changed_at` and `update_ord`. Drops null ids."""
    amendments = normalize_customer_records(clean_customers(updates)).withColumnRenamed(
        "src_ord", "update_ord"
    )
    return amendments.filter(isnotnull("customer_id")).select(
        *DIM_CUSTOMERS_UPDATED.columns
    )


def merge_customers(
    warehouse: Warehouse, updates: DataFrame, strict: bool = False
) -> DataFrame:
    """Upsert raw customer updates into the stored dimension and return each incoming id with its `outcome`.

    A customer's latest record replaces the entire row; null timestamps sort first. The table stores each row's
    version, so late-arriving older records are ignored and the merge is idempotent.
    """
    latest_df = dedup_by_key(
        customer_amendments(updates),
        "customer_id",
        [desc(name) for name in _AMENDMENT_ORDER],
    )
    return _merge_amendments(
        warehouse, CUSTOMER_AMENDMENTS, latest_df, strict, _AMENDMENT_ORDER
    ).select("customer_id", "outcome")


def merge_articles(
    warehouse: Warehouse, extract: DataFrame, strict: bool = False
) -> DataFrame:
    """Upsert a newer raw catalogue extract into the stored dimension, keeping articles missing from the extract.

    Returns each incoming `article_id` with its `outcome` and `changed_columns`.
    """
    merged_df = _merge_amendments(
        warehouse,
        ARTICLE_AMENDMENTS,
        build_article_dimension(clean_articles(extract)),
        strict,
    )
    return merged_df.select("article_id", "outcome", "changed_columns")


def _merge_amendments(
    warehouse: Warehouse,
    log: AmendmentLog,
    source_df: DataFrame,
    strict: bool,
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Read, validate and write only the incoming keys. `refresh_stale_marts` propagates the changes to the marts."""
    table = log.dimension
    source_df = checkpoint(source_df)
    target_df = warehouse.read_keys(table, source_df)
    merged_df = checkpoint(upsert(target_df, source_df, table.key, version_cols))
    enforce(merged_df, table, strict)
    accepted_df = merged_df.filter("outcome != 'untouched'")
    already_applied = (
        accepted_df.filter("outcome != 'unchanged'").isEmpty()
        and accepted_df.select(*table.columns).subtract(target_df).isEmpty()
        and log.ends_with(warehouse, accepted_df)
    )
    if not already_applied:
        log.record(warehouse, accepted_df)
        warehouse.patch(table, accepted_df)
    return merged_df


def build_customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer versions, each valid until the next change. The dimension row is the first version.

    If several updates share a timestamp, the last one is kept. Updates that change nothing create no new version.
    """
    timestamped_df = customer_amendments(updates).filter(isnotnull("changed_at"))
    deduped_df = top_n_per_group(
        timestamped_df, ["customer_id", "changed_at"], [desc("update_ord")], 1, "place"
    )
    record = struct(*CUSTOMER_COLUMNS[1:]).alias("record")
    records = deduped_df.select(
        "customer_id", col("changed_at").alias("valid_from"), record
    ).unionByName(customers.select("customer_id", record), allowMissingColumns=True)
    window_args = {"order": ["valid_from"], "within": ["customer_id"]}
    with_previous = with_running_aggregates(
        records, **window_args, previous=max_before(struct("valid_from", "record"))
    )
    changes = with_previous.filter("NOT record <=> previous.record").drop("previous")
    return with_running_aggregates(
        changes, **window_args, earlier=rows_before(), valid_to=min_after("valid_from")
    ).selectExpr(
        "customer_id",
        "int(earlier + 1) AS version_no",
        "record.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def upsert_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer updates into a stored dimension and return it with each customer's merge `outcome`."""
    warehouse = create_temp_warehouse(spark, folder, (DIM_CUSTOMERS,))
    outcomes = merge_customers(
        warehouse, read_validated_extract(spark, folder, "customer_updates")
    )
    return (
        warehouse.read(DIM_CUSTOMERS)
        .join(outcomes, "customer_id", "left")
        .fillna({"outcome": "untouched"})
    )


def upsert_dim_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the newer catalogue into a stored dimension and return it with `outcome` and `changed_columns`."""
    warehouse = create_temp_warehouse(spark, folder, (DIM_ARTICLES,))
    outcomes = merge_articles(
        warehouse, read_validated_extract(spark, folder, "article_updates")
    )
    return (
        warehouse.read(DIM_ARTICLES)
        .join(outcomes, "article_id", "left")
        .fillna({"outcome": "untouched"})
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every customer version with its validity period. The dimension keeps only the latest."""
    warehouse = Warehouse.temporary(spark)
    versions = build_customer_versions(
        open_model(spark, folder).customers,
        read_validated_extract(spark, folder, "customer_updates"),
    )
    warehouse.replace(CUSTOMER_HISTORY, versions)
    return warehouse.read(CUSTOMER_HISTORY)
