"""Test incremental updates between refreshes: affected partitions, failure recovery and idempotency."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.support import (
    assert_matches_sql,
    get_parquet_mtimes,
    make_df,
    collect_sorted_rows,
    write_extracts,
)
from tillhouse.plans.amendments import merge_customers
from tillhouse.plans.build import create_temp_warehouse
from tillhouse.plans.feed import apply_feed, refresh_stale_marts, stage_delivery
from tillhouse.plans.repairs import compact_fact, compact_fact_months
from tillhouse.quality.consistency import reconcile
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.statements import prepend_ctes
from tillhouse.tables import (
    AGG_SALES_MONTHLY,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    PUBLISHED_TABLES,
    STG_TRANSACTIONS,
)


def make_transaction_feed_df(spark, dates_by_line_id: dict[int, str]):
    rows = [
        (line_id, "f", datetime(2023, 7, 1), day, "c", "1", "0.01", "1")
        for line_id, day in dates_by_line_id.items()
    ]
    return make_df(spark, SCHEMAS["transaction_feed"], rows * 2)


def test_feed_updates_only_affected_months_and_is_idempotent(spark, tmp_path):
    transactions = [
        (month, f"2023-0{month}-10", "c", "1", "0.01", "1") for month in (1, 2, 3, 4)
    ]
    extracts_dir = write_extracts(tmp_path, raw_transactions=transactions)
    warehouse = create_temp_warehouse(
        spark, extracts_dir, (STG_TRANSACTIONS, *PUBLISHED_TABLES)
    )

    def get_partition_mtimes(month):
        return {
            path: mtime
            for path, mtime in get_parquet_mtimes(warehouse.root).items()
            if f"transaction_ym={month}" in path
        }

    february_mtimes = get_partition_mtimes("2023-02")
    feed_df = make_transaction_feed_df(
        spark, {1: "2023-03-10", 2: "2023-03-10", 3: "2023-05-01"}
    )
    assert (
        apply_feed(warehouse, feed_df)
        == refresh_stale_marts(warehouse)
        == ["2023-03", "2023-04"]
    )
    assert (
        len(february_mtimes) == 4 and get_partition_mtimes("2023-02") == february_mtimes
    )
    mart_rows = collect_sorted_rows(
        warehouse.read(AGG_SALES_MONTHLY),
        "transaction_ym",
        "transaction_count",
        "customer_count",
    )
    assert mart_rows == [("2023-02", 1, 1), ("2023-03", 3, 1), ("2023-04", 1, 1)]

    published_mtimes = get_partition_mtimes("")
    assert apply_feed(warehouse, feed_df) == refresh_stale_marts(warehouse) == []
    assert get_partition_mtimes("") == published_mtimes

    # Simulate a run interrupted right after staging, with one row that predates all loaded data.
    feed_df = make_transaction_feed_df(spark, {4: "2023-02-11", 5: "2022-12-31"})
    stage_delivery(warehouse, feed_df, "stopped")
    assert (
        apply_feed(warehouse, feed_df)
        == refresh_stale_marts(warehouse)
        == ["2023-01", "2023-02"]
    )
    fact_df = warehouse.read(FACT_TRANSACTIONS)
    assert fact_df.count() == 7
    assert set(collect_sorted_rows(reconcile(warehouse, fact_df), "status")) == {
        ("balanced",)
    }

    # March needs compaction after the append; February was rewritten during recovery and is already a single file.
    fact_rows = collect_sorted_rows(fact_df)
    april_mtimes = get_partition_mtimes("2023-04")
    assert compact_fact(warehouse, max_small_files=1) == ["2023-03"]
    assert (
        len(get_parquet_mtimes(warehouse.location(FACT_TRANSACTIONS))) == 4
        and get_partition_mtimes("2023-04") == april_mtimes
    )
    assert collect_sorted_rows(warehouse.read(FACT_TRANSACTIONS)) == fact_rows


def test_compaction_after_the_feed_preserves_monthly_totals(spark, folders):
    query = """
        -- uses: extended_fact
        SELECT transaction_ym, count(*) AS transaction_count, sum(price_amount) AS total_sales_amount
        FROM extended_fact GROUP BY ALL"""
    months_df = compact_fact_months(spark, folders["awkward"])
    assert not months_df.filter("compacted").isEmpty()
    assert_matches_sql(
        months_df.drop("compacted"), prepend_ctes(query), folders["awkward"]
    )


def test_stale_update_and_failed_write_leave_the_dimension_unchanged(spark, warehouse):
    def upsert(src_ord, changed_at, age):
        record = {
            "src_ord": src_ord,
            "changed_at": changed_at,
            "customer_id": "c",
            "age": age,
        }
        return collect_sorted_rows(
            merge_customers(
                warehouse, make_df(spark, SCHEMAS["customer_updates"], [record])
            ),
            "outcome",
        )

    warehouse.create(DIM_CUSTOMERS)
    assert upsert(1, datetime(2023, 5, 1), "30") == [("inserted",)]
    assert upsert(1, datetime(2023, 5, 1), "30") == [("unchanged",)]
    assert upsert(9, None, "99") == [("untouched",)]
    assert upsert(2, datetime(2023, 5, 1), "31") == [("updated",)]

    failing_df = warehouse.read(DIM_CUSTOMERS).withColumn(
        "age", raise_error(col("customer_id"))
    )
    with pytest.raises(PySparkException):
        warehouse.replace(DIM_CUSTOMERS, failing_df)
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMERS), "customer_id", "age") == [
        ("c", 31)
    ]
