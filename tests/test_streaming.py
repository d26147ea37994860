"""Test each streaming job with late data, a crash between writing and committing a batch, and a restart."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import make_df, collect_sorted_rows
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.streaming import customers, ingest, landing, sales
from tillhouse.streaming.changelog import STREAM_BATCH_ID, ChangeLog
from tillhouse.streaming.landing import (
    run_available_now,
    read_csv_purchase_stream,
    read_parquet_stream,
)
from tillhouse.tables import (
    AGG_SALES_MONTHLY,
    DIM_CUSTOMERS,
    LINE_COLUMNS,
    STG_FEED,
    STG_TRANSACTIONS,
    Field,
    Table,
)

INITIAL_ROWS = [
    (1, "2023-01-02", "c", "1", "0.001", "1"),
    (2, "2023-01-12", "c", "2", "0.002", "1"),
    (3, "junk", *"c111"),
]
LATE_ROWS = [
    (4, "2023-01-07", "c", "3", "0.004", "web"),
    (5, "2023-01-02", "c", "1", "0.008", "1"),
]
LATE_ROWS += [
    (6, "2023-01-02", "d", "1", "0.001", "1"),
    (7, "2023-01-09", "d", "1", "0.001", "1"),
]


@pytest.fixture
def stream(spark, warehouse, tmp_path, monkeypatch):
    """Run a job on two micro-batches in order. The second crashes after its write and is replayed on restart."""
    pending_errors = [RuntimeError("made-up crash")]

    def create_crashing_writer(warehouse, name, rows, store, mode="append"):
        def write_then_crash(batch_df, batch_id):
            store(batch_df, batch_id)
            if batch_id == 1 and pending_errors:
                raise pending_errors.pop()

        return landing.batch_writer(warehouse, name, rows, write_then_crash, mode)

    for module in (customers, ingest, sales):
        monkeypatch.setattr(module, "batch_writer", create_crashing_writer)

    def run(job, extract, first_batch, second_batch):
        def write_to_landing(rows):
            make_df(spark, SCHEMAS[extract], rows).coalesce(1).write.mode(
                "append"
            ).parquet(str(tmp_path / "landing"))

        def process_available():
            run_available_now(
                job(
                    warehouse,
                    read_parquet_stream(spark, str(tmp_path / "landing"), extract),
                )
            )

        write_to_landing(first_batch)
        process_available()
        write_to_landing(second_batch)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            process_available()
        process_available()

    return run


def january(day: int) -> date:
    return date(2023, 1, day)


def test_purchases_are_staged_and_audited_exactly_once(warehouse, stream):
    stream(ingest.ingest_purchases, "raw_transactions", INITIAL_ROWS, LATE_ROWS)
    staged_rows = collect_sorted_rows(
        warehouse.read(ingest.STG_ARRIVALS), "batch_id", "src_ord"
    )
    assert staged_rows == [(0, 1), (0, 2), (1, 4), (1, 5), (1, 6), (1, 7)]
    audit_df = (
        warehouse.read(ingest.ARRIVAL_AUDIT)
        .filter("column_name = 'sales_channel_id'")
        .drop("column_name")
    )
    assert collect_sorted_rows(audit_df) == [
        (3, 2, 1, 0, 0.0, 0),
        (4, 4, 0, 1, 0.25, 1),
    ]


def test_each_csv_file_is_staged_as_its_own_batch(spark, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    for name in "12":
        (tmp_path / "in" / name).write_text(
            f'{",".join(LINE_COLUMNS)}\n2023-1-{name},"c,""d",{name},0.5,NA\nshort\n'
        )
    run_available_now(
        ingest.ingest_purchases(
            warehouse,
            read_csv_purchase_stream(spark, str(tmp_path / "in"), files_per_batch=1),
        )
    )
    staged_df = warehouse.read(ingest.STG_ARRIVALS)
    assert collect_sorted_rows(staged_df, *LINE_COLUMNS) == [
        (january(n), 'c,"d', f"{n:010d}", 0.5, None) for n in (1, 2)
    ]
    assert collect_sorted_rows(staged_df, "batch_id") == [(0,), (1,)]


def test_late_rows_update_past_daily_sales(warehouse, stream):
    stream(sales.keep_daily_sales, "raw_transactions", INITIAL_ROWS, LATE_ROWS)
    first_days = collect_sorted_rows(warehouse.read(sales.DAILY_SALES))[:2]
    assert first_days == [(january(2), 1, 3, 10, 1, 8), (january(7), None, 1, 4, 4, 4)]


def test_each_row_falls_in_four_sliding_windows_starting_on_mondays(
    spark, warehouse, stream, like_a_cluster
):
    articles_df = make_df(
        spark, "article_id string, product_group_name string", [("0000000002", "Tops")]
    )
    stream(
        partial(sales.keep_group_windows, articles=articles_df),
        "raw_transactions",
        INITIAL_ROWS,
        LATE_ROWS,
    )
    windows = collect_sorted_rows(warehouse.read(sales.GROUP_WINDOWS))
    expected_starts = [date(2022, 12, 19), date(2022, 12, 26), january(2), january(9)]
    assert [
        (start, (end - start).days) for start, end, group, *_ in windows if group
    ] == [(s, 28) for s in expected_starts]
    assert sum(count for *_, count, _ in windows) == 4 * 6


def test_out_of_order_row_does_not_replace_the_latest_purchase(warehouse, stream):
    stream(customers.keep_customer_totals, "raw_transactions", INITIAL_ROWS, LATE_ROWS)
    assert collect_sorted_rows(customers.customer_totals(warehouse).current()) == [
        ("c", january(2), january(12), 4, 3, 15, "0000000002"),
        ("d", january(2), january(9), 2, 2, 2, "0000000001"),
    ]


def test_late_row_merges_sessions_and_a_seven_day_gap_splits_them(warehouse, stream):
    stream(customers.keep_shopping_spells, "raw_transactions", INITIAL_ROWS, LATE_ROWS)
    assert collect_sorted_rows(customers.shopping_spells(warehouse).current()) == [
        ("c", january(2), january(12), 4, 15),
        ("d", january(2), january(2), 1, 1),
        ("d", january(9), january(9), 1, 1),
    ]


def make_feed_row(line_id: int, day: str, file_name: str = "a") -> tuple:
    return (line_id, file_name, datetime(2023, 3, 2, 23), day, "c", "1", "0.001", "1")


def test_resent_rows_are_deduplicated_across_batches(warehouse, stream):
    first_batch = [
        make_feed_row(1, "2023-03-01"),
        make_feed_row(2, "2023-02-28"),
        make_feed_row(3, "junk"),
    ]
    stream(
        ingest.ingest_feed,
        "transaction_feed",
        first_batch,
        first_batch + [make_feed_row(4, "2023-03-01", "b")] * 2,
    )
    assert collect_sorted_rows(ingest.feed_ledger(warehouse)) == [
        ("a", 6, 3, 2, 1, 1),
        ("b", 2, 1, 1, 0, 0),
    ]
    assert collect_sorted_rows(warehouse.read(STG_FEED), "line_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_month_is_published_when_the_next_begins_and_updated_by_late_rows(
    warehouse, stream
):
    warehouse.create(STG_TRANSACTIONS, AGG_SALES_MONTHLY)
    first_batch = [
        make_feed_row(1, "2023-01-05"),
        make_feed_row(2, "2023-02-05"),
        make_feed_row(3, "2023-03-05"),
    ]
    stream(
        sales.keep_sales_mart,
        "transaction_feed",
        first_batch,
        [
            first_batch[1],
            make_feed_row(4, "2023-02-06"),
            make_feed_row(5, "2023-04-01"),
        ],
    )
    assert collect_sorted_rows(warehouse.read(AGG_SALES_MONTHLY)) == [
        ("2023-02", 1, 2, 1, 1, 2, 1),
        ("2023-03", 1, 1, 1, 1, 1, 1),
    ]


def test_stale_customer_update_is_ignored(warehouse, stream):
    def make_update(src_ord, customer_id, month):
        return {
            "src_ord": src_ord,
            "changed_at": datetime(2023, month, 1),
            "customer_id": customer_id,
            "age": str(month),
        }

    warehouse.create(DIM_CUSTOMERS)
    first_batch = [make_update(1, "c", 5), make_update(2, "d", 5)]
    second_batch = [make_update(3, "c", 4), make_update(4, "d", 6)]
    stream(
        customers.keep_customers_amended, "customer_updates", first_batch, second_batch
    )
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMERS), "customer_id", "age") == [
        ("c", 5),
        ("d", 6),
    ]


def test_change_log_preserves_unchanged_keys_across_snapshots(spark, warehouse):
    table = Table(
        "log",
        (Field("key"), Field("value", "int"), STREAM_BATCH_ID),
        partition="batch_id",
    )
    log = ChangeLog(warehouse, table, "key", snapshot_every=2)
    assert collect_sorted_rows(log.current()) == []
    for batch_id, changes in enumerate(
        [[("a", 0), ("b", 0), ("b", 1)], [("c", 1)], [("b", 2)], [("c", 3)]]
    ):
        log.publish(make_df(spark, "key string, value int", changes), batch_id)
    assert collect_sorted_rows(log.current()) == [("a", 0), ("b", 2), ("c", 3)]
