"""Streaming per-customer tables. Each batch writes only its changed customers, with a full snapshot every 50 batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    datediff,
    max_by,
    size,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.ids import pack_id, unpack_id
from tillhouse.plans.amendments import merge_customers
from tillhouse.plans.cleaning import clean_lines
from tillhouse.plans.marts import sales_aggregates, sales_rollup_aggregates
from tillhouse.plans.star import with_fact_columns
from tillhouse.scratch import checkpoint
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.changelog import ChangeLog
from tillhouse.streaming.landing import batch_writer
from tillhouse.tables import LINE_COUNT, STREAM_BATCH_ID, TOTAL_AMOUNT, Field, Table

SESSION_GAP_DAYS = 7

CUSTOMER_TOTALS = Table(
    "customer_totals",
    (
        Field("customer_id"),
        Field("first_date", "date"),
        Field("last_date", "date"),
        LINE_COUNT,
        Field("purchase_days", "bigint"),
        TOTAL_AMOUNT,
        Field("last_article_id"),
        STREAM_BATCH_ID,
    ),
    partition="batch_id",
)
SHOPPING_SPELLS = Table(
    "shopping_spells",
    (
        Field("customer_id"),
        Field("spell_start", "date"),
        Field("spell_end", "date"),
        LINE_COUNT,
        TOTAL_AMOUNT,
        STREAM_BATCH_ID,
    ),
    partition="batch_id",
)


def customer_totals(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(warehouse, CUSTOMER_TOTALS, "customer_id")


def shopping_spells(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(warehouse, SHOPPING_SPELLS, "customer_id")


def keep_customer_totals(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Maintain `customer_totals`: each customer's running totals and most recently purchased article.

    Lines are partially aggregated before the shuffle, and a customer's state holds at most one entry per calendar
    day, so a hot key such as a shared till account costs no more than a daily shopper.
    """
    transaction_date = col("transaction_date")
    totals = (
        with_fact_columns(clean_lines(raw))
        .groupBy("customer_id")
        .agg(
            F.min(transaction_date).alias("first_date"),
            F.max(transaction_date).alias("last_date"),
            size(collect_set(transaction_date)).alias("purchase_days"),
            max_by("article_id", struct(transaction_date, "src_ord")).alias(
                "last_article_id"
            ),
            *sales_aggregates(),
        )
    )
    return batch_writer(
        warehouse,
        CUSTOMER_TOTALS.name,
        totals,
        customer_totals(warehouse).publish,
        "update",
    )


def merge_sessions(sessions: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Merge each customer's sessions that overlap or are fewer than `gap_days` days apart."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "spell_start", "spell_end"
    )
    previous_max_end = F.max("spell_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_quiet", datediff("spell_start", previous_max_end) >= gap_days
        )
        .withColumn("spell", count_if("after_quiet").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            *sales_rollup_aggregates(),
        )
        .drop("spell")
    )


def keep_shopping_spells(
    warehouse: Warehouse, raw: DataFrame, gap_days: int = SESSION_GAP_DAYS
) -> DataStreamWriter:
    """Maintain `shopping_spells`: per-customer purchase sessions that end after an inactivity gap of `gap_days`.

    Without a watermark, Spark's session windows must re-emit every session after every batch. Instead, each batch's
    daily totals are merged with the same customers' stored sessions, so a late line can still bridge two sessions.
    """
    changelog = shopping_spells(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session_bounds = [
            col("transaction_date").alias(name) for name in ("spell_start", "spell_end")
        ]
        daily_totals = checkpoint(
            batch_df.groupBy(pack_id(changelog.key), *session_bounds).agg(
                *sales_aggregates()
            )
        )
        existing_sessions = changelog.as_of(
            batch_id - 1, daily_totals.select(unpack_id(changelog.key))
        ).withColumn(changelog.key, pack_id(changelog.key))
        sessions = merge_sessions(daily_totals.unionByName(existing_sessions), gap_days)
        changelog.publish(
            sessions.withColumn(changelog.key, unpack_id(changelog.key)), batch_id
        )

    return batch_writer(
        warehouse,
        SHOPPING_SPELLS.name,
        with_fact_columns(clean_lines(raw)),
        process_batch,
    )


def keep_customers_amended(
    warehouse: Warehouse, updates: DataFrame
) -> DataStreamWriter:
    """Upsert each batch of raw customer updates into `dim_customers`. An older record never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_customers(warehouse, batch_df)

    return batch_writer(warehouse, "customer_amendments", updates, process_batch)
