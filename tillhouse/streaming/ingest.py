"""Streaming ingestion of purchase files into staging."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions import total_amount
from tillhouse.operators.profiles import null_counts, explode_null_counts
from tillhouse.operators.rows import union_with_labels
from tillhouse.plans.cleaning import (
    clean_lines,
    get_rejected_lines,
    resolve_target_table,
    nullify_malformed_lines,
)
from tillhouse.plans.feed import stage_delivery, deduplicate_feed
from tillhouse.plans.star import with_fact_columns
from tillhouse.scratch import temporary_tables
from tillhouse.session import run_concurrently, enable_concurrent_writers
from tillhouse.sources.csv import parse_lines
from tillhouse.sources.ledger import COUNTS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import batch_writer
from tillhouse.tables import (
    FACT_TRANSACTIONS,
    LINE_COLUMNS,
    MART_TABLES,
    REJECTED_ARRIVALS,
    REJECTED_TRANSACTIONS,
    STG_ARRIVALS,
    STG_TRANSACTIONS,
    STREAM_BATCH_ID,
    Field,
    Table,
    with_origin,
)

# Leaves room in `src_ord` for 68 billion lines per batch and 134 million batches.
_LINE_BITS = 36
_FILE_COUNT_COLUMNS = [
    "received_count",
    "resent_count",
    "clean_count",
    "removed_count",
    "late_count",
]

ARRIVAL_AUDIT = Table(
    "arrival_audit",
    (
        Field("column_name"),
        *(Field(name, "bigint") for name in [*COUNTS, "null_count"]),
        Field("null_ratio", "double"),
        STREAM_BATCH_ID,
    ),
    partition="batch_id",
)
FEED_LEDGER = Table(
    "feed_ledger",
    (
        Field("file_name"),
        *(Field(c, "bigint") for c in _FILE_COUNT_COLUMNS),
        STREAM_BATCH_ID,
    ),
    partition="batch_id",
)
FEED_LEDGER_LINES = Table(
    "feed_ledger_lines",
    (Field("line_id", "bigint"), STREAM_BATCH_ID),
    partition="batch_id",
)


def ingest_purchases(
    warehouse: Warehouse, raw: DataFrame, check_headers: bool = True
) -> DataStreamWriter:
    """Commit each micro-batch to its own partition of `stg_arrivals` and the quarantine table, with audit metrics.

    The stream contains either raw purchase lines or CSV text. Rows parsed from CSV retain their file name and record
    number (plus the raw text if rejected), and get a `src_ord` ordered by batch, file name and line. With
    `check_headers`, a header mismatch fails the stream. Staged lines are loaded into the fact table by the next build
    or by `sync_fact_with_staging`.

    If the stream is read using `with_small_splits`, lines are written to their monthly directories without a sort.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, so this does not affect the caller's configuration.
        enable_concurrent_writers(batch_df.sparkSession)
        with temporary_tables(warehouse.spark) as materialize:
            if "text" in batch_df.columns:
                parsed_df = nullify_malformed_lines(
                    parse_lines(batch_df, LINE_COLUMNS, materialize, check_headers)
                )
                batch_df = parsed_df.withColumn(
                    "src_ord", col("src_ord") + (batch_id << _LINE_BITS)
                )
            if str(batch_id) in warehouse.partitions(STG_ARRIVALS):
                _require_replay(warehouse, batch_df, batch_id)
            else:
                _commit_arrivals(warehouse, batch_df, batch_id)

    return batch_writer(warehouse, "ingest_purchases", raw, process_batch)


def _require_replay(warehouse: Warehouse, raw: DataFrame, batch_id: int) -> None:
    """Raise unless all of the batch's valid lines are already committed under this batch ID.

    A stream that has lost its checkpoint reuses old batch IDs for new lines, so skipping the batch would lose data.
    """
    committed_df = (
        warehouse.read(STG_ARRIVALS)
        .filter(col("batch_id") == batch_id)
        .drop("batch_id")
    )
    if (
        not clean_lines(raw)
        .select(*committed_df.columns)
        .exceptAll(committed_df)
        .isEmpty()
    ):
        raise ValueError(
            f"Batch {batch_id} was committed with other lines, under another checkpoint."
        )


def _commit_arrivals(warehouse: Warehouse, raw: DataFrame, batch_id: int) -> None:
    """Write a batch's valid lines, rejected lines and audit metrics.

    The staging partition remains a hidden draft until the rejects and audit are written, so a build sees all or none.
    """
    *_, received_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.draft_partition(
            resolve_target_table(STG_ARRIVALS, raw), batch_id, clean_lines(raw)
        ),
        lambda: warehouse.replace_partition(
            resolve_target_table(REJECTED_ARRIVALS, raw),
            batch_id,
            get_rejected_lines(raw),
        ),
        raw.count,
    )
    raw_count = lit(received_count)
    clean_count = count("*")
    audit_df = warehouse.read_draft(STG_ARRIVALS, batch_id).agg(
        raw_count.alias("raw_count"),
        clean_count.alias("clean_count"),
        (raw_count - clean_count).alias("removed_count"),
        null_counts(LINE_COLUMNS),
    )
    warehouse.replace_partition(
        ARRIVAL_AUDIT,
        batch_id,
        explode_null_counts(audit_df, LINE_COLUMNS, "clean_count"),
    )
    warehouse.reveal_draft(STG_ARRIVALS, batch_id)


def trace_arrivals(warehouse: Warehouse) -> DataFrame:
    """Return reconciliation totals from staging through to the marts, for a warehouse loaded from CSV arrivals.

    Reports `row_count`, `total_amount` and the source `file_count` per `table_name` and `transaction_ym`.
    Arrivals are logically part of the purchase staging and quarantine tables, so they are reported under those names.
    """

    def aggregate_by_month(df: DataFrame, amount_col: str) -> DataFrame:
        return df.groupBy("transaction_ym").agg(
            count("*").alias("row_count"),
            total_amount(amount_col).alias("total_amount"),
            (
                count_distinct("file_name") if "file_name" in df.columns else lit(None)
            ).alias("file_count"),
        )

    staged_df = with_fact_columns(warehouse.read_or_empty(with_origin(STG_ARRIVALS)))
    rejected_df = warehouse.read_or_empty(with_origin(REJECTED_ARRIVALS))
    undated_df = rejected_df.selectExpr(
        "file_name", "string(NULL) AS transaction_ym", "decimal(NULL) AS price_amount"
    )
    layers = {STG_TRANSACTIONS: staged_df, REJECTED_TRANSACTIONS: undated_df}
    layers |= {
        table: warehouse.read(table) for table in (FACT_TRANSACTIONS, *MART_TABLES)
    }
    return union_with_labels(
        "table_name",
        {
            t.name: aggregate_by_month(df, t.amount or "price_amount")
            for t, df in layers.items()
        },
    )


def ingest_feed(
    warehouse: Warehouse,
    feed_df: DataFrame,
    then: Callable[[DataFrame], None] = lambda batch_df: None,
) -> DataStreamWriter:
    """Stage each feed line exactly once, however late it is resent, and record per-file line counts in a ledger.

    Deduplication uses stored line IDs rather than streaming state, which would have to retain every ID indefinitely.
    The ledger tracks its own IDs, so its counts are correct even if another job staged a line first. A line is late if
    it is dated more than a day before its file was closed.

    Only one job at a time may stage the feed. Pass additional processing, such as a `SalesMartUpdater`, as the `then`
    callback, which receives each batch after it is staged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stage_delivery(warehouse, batch_df, f"ingest_feed-{batch_id}")
        new_df = deduplicate_feed(
            batch_df,
            warehouse.read_or_empty(FEED_LEDGER_LINES).filter(
                col("batch_id") < batch_id
            ),
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partition(FEED_LEDGER_LINES, batch_id, new_df),
            lambda: warehouse.replace_partition(
                FEED_LEDGER, batch_id, _count_lines_by_file(batch_df, new_df)
            ),
        )
        then(batch_df)

    return batch_writer(warehouse, "ingest_feed", feed_df, process_batch)


def _count_lines_by_file(received: DataFrame, fresh: DataFrame) -> DataFrame:
    clean_df = clean_lines(fresh)
    late_df = clean_df.filter(datediff(col("closed_at").cast("date"), "t_dat") > 1)
    dfs_by_kind = {
        "received": received,
        "fresh": fresh,
        "clean": clean_df,
        "late": late_df,
    }
    return (
        union_with_labels(
            "kind", {kind: df.select("file_name") for kind, df in dfs_by_kind.items()}
        )
        .groupBy("file_name")
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"{kind}_count")
                for kind in dfs_by_kind
            )
        )
        .selectExpr(
            "*",
            "received_count - fresh_count AS resent_count",
            "fresh_count - clean_count AS removed_count",
        )
    )


def feed_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the received, resent, staged, removed and late line counts per feed file, summed across batches."""
    return (
        warehouse.read_or_empty(FEED_LEDGER)
        .groupBy("file_name")
        .agg(*(F.sum(c).alias(c) for c in _FILE_COUNT_COLUMNS))
    )
