"""Streaming sales aggregations over purchase lines. Late-arriving lines update historical totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, date_sub, explode, trunc
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.joins import build_key_filter
from tillhouse.plans.cleaning import clean_lines
from tillhouse.plans.feed import (
    count_lines_by_month,
    stage_delivery,
    get_staged_month_counts,
    get_stored_month_counts,
)
from tillhouse.plans.marts import mart_rows, sales_aggregates, sales_rollup_aggregates
from tillhouse.plans.model import StoredModel
from tillhouse.plans.star import to_fact_rows, with_fact_columns
from tillhouse.scratch import checkpoint
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import batch_writer
from tillhouse.tables import AGG_SALES_MONTHLY, LINE_COUNT, TOTAL_AMOUNT, Field, Table

DAILY_SALES = Table(
    "daily_sales",
    (
        Field("transaction_date", "date"),
        Field("sales_channel_id", "smallint"),
        LINE_COUNT,
        TOTAL_AMOUNT,
        Field("min_amount", "decimal(18,2)"),
        Field("max_amount", "decimal(18,2)"),
    ),
    versioned=True,
)
GROUP_WINDOWS = Table(
    "product_group_windows",
    (
        Field("window_start", "date"),
        Field("window_end", "date"),
        Field("product_group_name"),
        LINE_COUNT,
        TOTAL_AMOUNT,
    ),
    versioned=True,
)
# Running totals per week. Batches alternate between two partitions, so a replay can still read the previous batch's totals.
GROUP_WEEKS = Table(
    "product_group_weeks",
    (
        Field("week", "date"),
        Field("product_group_name"),
        LINE_COUNT,
        TOTAL_AMOUNT,
        Field("turn", "int"),
    ),
    partition="turn",
)
WINDOW_WEEKS = 4


def keep_daily_sales(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Maintain `daily_sales`: line count, total amount and price range per day and channel. No months are excluded.

    The table's size depends on the number of days rather than lines, so each batch overwrites it in full.
    """
    min_max_aggs = [
        F.min("price_amount").alias("min_amount"),
        F.max("price_amount").alias("max_amount"),
    ]
    grouped = with_fact_columns(clean_lines(raw)).groupBy(
        "transaction_date", "sales_channel_id"
    )

    def process_batch(totals_df: DataFrame, _: int) -> None:
        warehouse.replace(DAILY_SALES, totals_df)

    return batch_writer(
        warehouse,
        DAILY_SALES.name,
        grouped.agg(*sales_aggregates(), *min_max_aggs),
        process_batch,
        "complete",
    )


def keep_group_windows(
    warehouse: Warehouse, raw: DataFrame, articles: DataFrame
) -> DataStreamWriter:
    """Maintain `product_group_windows`: sales per product group in four-week sliding windows starting each Monday.

    Each batch is pre-aggregated by article and week, and the dimension is filtered to its articles before the join.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        week = trunc("transaction_date", "week").alias("week")
        sales_df = checkpoint(
            batch_df.groupBy("article_id", week).agg(*sales_aggregates())
        )
        product_groups_df = build_key_filter(sales_df, "article_id")(
            articles.select("article_id", "product_group_name")
        )
        previous_df = (
            warehouse.read_or_empty(GROUP_WEEKS)
            .filter(col("turn") == (batch_id - 1) % 2)
            .drop("turn")
        )
        combined_df = (
            sales_df.join(product_groups_df, "article_id", "left")
            .drop("article_id")
            .unionByName(previous_df)
        )
        weekly_df = checkpoint(
            combined_df.groupBy("week", "product_group_name").agg(
                *sales_rollup_aggregates()
            )
        )
        warehouse.replace_partition(GROUP_WEEKS, batch_id % 2, weekly_df)
        warehouse.replace(GROUP_WINDOWS, _aggregate_sliding_windows(weekly_df))

    return batch_writer(
        warehouse, GROUP_WEEKS.name, with_fact_columns(clean_lines(raw)), process_batch
    )


def _aggregate_sliding_windows(weekly_df: DataFrame) -> DataFrame:
    window_starts = array(
        *(date_sub("week", 7 * week_offset) for week_offset in range(WINDOW_WEEKS))
    )
    return (
        weekly_df.withColumn("window_start", explode(window_starts))
        .groupBy("window_start", "product_group_name")
        .agg(*sales_rollup_aggregates())
        .withColumn("window_end", date_add("window_start", 7 * WINDOW_WEEKS))
    )


class SalesMartUpdater:
    """Callback that syncs the stored sales mart with staging after each batch is staged.

    Exact distinct counts cannot be maintained in streaming state, so each stale month is recomputed from its staged
    files. The first call compares all months. Later calls check only the months in the batch, plus any month that has
    become publishable because a later one has begun.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.months: list[str] = []

    def __call__(self, batch_df: DataFrame) -> None:
        model = StoredModel(self.warehouse)
        new_df = clean_lines(batch_df) if self.months else model.staged_lines
        affected_months = {
            row[0] for row in get_staged_month_counts(new_df).distinct().collect()
        }
        months = sorted({*self.months, *affected_months})
        synced_months = set(self.months[1:-1]) - affected_months
        months_to_check = [
            month for month in months[1:-1] if month not in synced_months
        ]

        mart_df = get_stored_month_counts(self.warehouse, AGG_SALES_MONTHLY).filter(
            col("transaction_ym").isin(months_to_check)
        )
        counts = count_lines_by_month(
            staged=get_staged_month_counts(model.staged_lines_of(months_to_check)),
            mart=mart_df,
        )
        if stale_months := [
            month
            for month in months_to_check
            if counts["mart"].get(month) != counts["staged"].get(month)
        ]:
            fact_df = to_fact_rows(model.staged_lines_of(stale_months))
            self.warehouse.replace_partitions(
                AGG_SALES_MONTHLY, mart_rows(AGG_SALES_MONTHLY, fact_df, model)
            )
        self.months = months


def keep_sales_mart(warehouse: Warehouse, feed_df: DataFrame) -> DataStreamWriter:
    """Stage the feed and update the sales mart after each batch so that it matches a full rebuild from staging."""
    update_mart = SalesMartUpdater(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stage_delivery(warehouse, batch_df, f"sales_mart-{batch_id}")
        update_mart(batch_df)

    return batch_writer(warehouse, "sales_mart", feed_df, process_batch)
