"""Incrementally load purchase feed deliveries between full refreshes, processing only the affected months.

Each step detects pending work by comparing stored tables, so a failed job can simply be rerun.
"""

from __future__ import annotations

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions import month_key, total_amount
from tillhouse.operators.keys import KeyEncoding
from tillhouse.operators.rows import union_with_labels, create_empty_df, union_all
from tillhouse.plans.amendment_log import (
    AMENDMENT_LOG_BY_TABLE,
    find_months_with_stale_attributes,
)
from tillhouse.plans.build import create_temp_warehouse
from tillhouse.plans.cleaning import clean_lines, get_rejected_lines
from tillhouse.plans.layout import FACT_WRITE_OPTIONS, apply_fact_layout
from tillhouse.plans.marts import customer_count, mart_rows, with_attributes
from tillhouse.plans.model import StoredModel
from tillhouse.plans.star import to_fact_rows
from tillhouse.scratch import checkpoint
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import read_validated_extract
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    AGG_ARTICLE_MONTHLY,
    FACT_TRANSACTIONS,
    MART_TABLES,
    PUBLISHED_TABLES,
    REJECTED_FEED,
    STG_FEED,
    STG_TRANSACTIONS,
    Table,
)

logger = logging.getLogger(__name__)


def deduplicate_feed(feed_df: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate the feed by `line_id` and drop lines already in `seen`.

    Only seen IDs within the incoming ID range are read. When IDs increase monotonically, this is a small fraction of
    the feed's history.
    """
    min_line_id, max_line_id = feed_df.agg(F.min("line_id"), F.max("line_id")).first()
    seen_in_range_df = seen.filter(
        col("line_id").between(lit(min_line_id), lit(max_line_id))
    )
    return checkpoint(
        feed_df.dropDuplicates(["line_id"]).join(
            seen_in_range_df, "line_id", "left_anti"
        )
    )


def stage_delivery(
    warehouse: Warehouse, feed_df: DataFrame, delivery_id: str
) -> DataFrame:
    """Stage or quarantine feed lines whose `line_id` is not in any other delivery, and return the staged lines.

    Lines are partitioned by delivery, so reloading a delivery overwrites its partition.
    """
    seen_df = union_all(
        warehouse.read_or_empty(table).select("line_id", "delivery")
        for table in (STG_FEED, REJECTED_FEED)
    )
    new_lines_df = deduplicate_feed(
        feed_df, seen_df.filter(col("delivery") != delivery_id)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_partition(
            STG_FEED, delivery_id, clean_lines(new_lines_df)
        ),
        lambda: warehouse.replace_partition(
            REJECTED_FEED, delivery_id, get_rejected_lines(new_lines_df)
        ),
    )
    return warehouse.read(STG_FEED).filter(col("delivery") == delivery_id)


def count_lines_by_month(**sources: DataFrame) -> dict[str, dict[str, int]]:
    """Sum `lines` by `transaction_ym` for each named source, in a single job."""
    counts = {name: {} for name in sources}
    for name, month, line_count in (
        union_with_labels("source", sources)
        .groupBy("source", "transaction_ym")
        .sum("lines")
        .collect()
    ):
        counts[name][month] = line_count
    return counts


def get_staged_month_counts(staged: DataFrame) -> DataFrame:
    """Project staged lines to the input schema of `count_lines_by_month`, reading only the date column."""
    return staged.select(
        month_key("t_dat").alias("transaction_ym"), lit(1).alias("lines")
    )


def get_stored_month_counts(warehouse: Warehouse, table: Table) -> DataFrame:
    """Project the stored fact table or a mart to the input schema of `count_lines_by_month`."""
    line_count = lit(1) if table == FACT_TRANSACTIONS else col("transaction_count")
    return warehouse.read_or_empty(table).select(
        "transaction_ym", line_count.alias("lines")
    )


def find_stale_months(staged: dict[str, int], stored: dict[str, int]) -> list[str]:
    """Return months whose stored and staged line counts differ, excluding the partial first and last months."""
    return [
        month for month in sorted(staged)[1:-1] if stored.get(month) != staged[month]
    ]


def apply_feed(warehouse: Warehouse, feed_df: DataFrame) -> list[str]:
    """Load a delivery into staging and the fact table, and return the months that changed."""
    return sync_fact_with_staging(
        warehouse, stage_delivery(warehouse, feed_df, f"load-{uuid.uuid4().hex}")
    )


def sync_fact_with_staging(
    warehouse: Warehouse, new: DataFrame | None = None
) -> list[str]:
    """Sync the fact table with the lines staged by any job, and return the months that changed.

    If a month is missing only the `new` staged lines, they are appended without rewriting existing files. Other stale
    months are rebuilt from staging: those previously trimmed, updated by a stream or left incomplete by a failed run.
    Lines for the latest month remain in staging.
    """
    new = create_empty_df(warehouse.spark, STG_FEED) if new is None else new
    model = StoredModel(warehouse)
    fact_counts_df = get_stored_month_counts(warehouse, FACT_TRANSACTIONS)
    counts = count_lines_by_month(
        staged=get_staged_month_counts(model.staged_lines),
        new=get_staged_month_counts(new),
        fact=fact_counts_df,
    )
    stale_months = find_stale_months(counts["staged"], counts["fact"])
    months_to_append = [
        m
        for m in stale_months
        if counts["fact"].get(m, 0) + counts["new"].get(m, 0) == counts["staged"][m]
    ]
    months_to_overwrite = [
        month for month in stale_months if month not in months_to_append
    ]
    if months_to_append:
        append_df = to_fact_rows(new.filter(month_key("t_dat").isin(months_to_append)))
        warehouse.append(
            FACT_TRANSACTIONS, apply_fact_layout(append_df), FACT_WRITE_OPTIONS
        )
    if months_to_overwrite:
        overwrite_df = to_fact_rows(model.staged_lines_of(months_to_overwrite))
        warehouse.replace_partitions(
            FACT_TRANSACTIONS, apply_fact_layout(overwrite_df), FACT_WRITE_OPTIONS
        )
    logger.info(
        "Fact months extended: %s; written anew: %s",
        months_to_append,
        months_to_overwrite,
    )
    return stale_months


def refresh_stale_marts(warehouse: Warehouse) -> list[str]:
    """Refresh mart partitions that are out of sync with the fact table or a dimension, and return their months.

    Distinct counts are not additive, so months that lag the fact table are recomputed from it. Months with only stale
    dimension attributes keep their metrics. All other months are left unchanged.
    """
    counts = count_lines_by_month(
        **{
            table.name: get_stored_month_counts(warehouse, table)
            for table in (FACT_TRANSACTIONS, *MART_TABLES)
        }
    )
    model = StoredModel(warehouse)

    def get_months_to_recompute(mart: Table) -> set[str]:
        return {
            month
            for month, line_count in counts[FACT_TRANSACTIONS.name].items()
            if counts[mart.name].get(month) != line_count
        }

    def get_months_to_refresh(mart: Table) -> set[str]:
        return get_months_to_recompute(mart) | find_months_with_stale_attributes(
            warehouse, mart
        )

    def read_fact_months(months: set[str]) -> DataFrame:
        return model.fact.filter(col("transaction_ym").isin(months))

    def refresh_mart(mart: Table, encoding: KeyEncoding | None) -> None:
        if get_months_to_recompute(mart):
            warehouse.replace_partitions(
                mart,
                mart_rows(
                    mart,
                    read_fact_months(get_months_to_recompute(mart)),
                    model,
                    encoding,
                ),
            )
        if stale_attribute_months := stale_months_by_mart[
            mart
        ] - get_months_to_recompute(mart):
            _refresh_mart_attributes(warehouse, mart, stale_attribute_months)

    stale_months_by_mart = dict(
        zip(
            MART_TABLES,
            run_concurrently(
                warehouse.spark,
                *(partial(get_months_to_refresh, mart) for mart in MART_TABLES),
            ),
        )
    )
    months_to_recompute = set().union(*map(get_months_to_recompute, MART_TABLES))
    shared_encoding = (
        KeyEncoding.of(read_fact_months(months_to_recompute), "customer_id")
        if months_to_recompute
        else None
    )
    run_concurrently(
        warehouse.spark,
        *(partial(refresh_mart, mart, shared_encoding) for mart in MART_TABLES),
    )
    return sorted(set().union(*stale_months_by_mart.values()))


def _refresh_mart_attributes(
    warehouse: Warehouse, mart: Table, months: set[str]
) -> None:
    """Refresh a mart's dimension attributes for the given months.

    Overwriting the partitions being read is safe because their files are swapped only after all tasks finish.
    """
    (amendment_log,) = (
        log for log in AMENDMENT_LOG_BY_TABLE.values() if log.mart == mart
    )
    stored_df = warehouse.read(mart).filter(col(mart.partition).isin(months))
    refreshed_df = with_attributes(
        stored_df,
        warehouse.read(amendment_log.dimension),
        amendment_log.dimension.key,
        amendment_log.attributes,
    )
    warehouse.replace_partitions(mart, refreshed_df)


def append_fact_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the purchase feed incrementally to a stored fact table, and compare each month before and after."""
    warehouse = create_temp_warehouse(
        spark, folder, (STG_TRANSACTIONS, FACT_TRANSACTIONS)
    )
    grouped_by_month = warehouse.read(FACT_TRANSACTIONS).groupBy("transaction_ym")
    before_df = checkpoint(grouped_by_month.agg(count("*").alias("rows_before")))
    apply_feed(warehouse, read_validated_extract(spark, folder, "transaction_feed"))
    aggregates = [
        count("*").alias("rows_after"),
        customer_count(),
        total_amount().alias("total_sales_amount"),
    ]
    after_df = (
        warehouse.read(FACT_TRANSACTIONS).groupBy("transaction_ym").agg(*aggregates)
    )
    comparison_df = before_df.join(after_df, "transaction_ym", "right").fillna(
        0, ["rows_before"]
    )
    return comparison_df.withColumn("changed", col("rows_after") != col("rows_before"))


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed, refresh all three marts, and return the article mart with its refreshed months flagged."""
    warehouse = create_temp_warehouse(
        spark, folder, (STG_TRANSACTIONS, *PUBLISHED_TABLES)
    )
    apply_feed(warehouse, read_validated_extract(spark, folder, "transaction_feed"))
    refreshed_months = refresh_stale_marts(warehouse)
    return warehouse.read(AGG_ARTICLE_MONTHLY).withColumn(
        "refreshed", col("transaction_ym").isin(refreshed_months)
    )
