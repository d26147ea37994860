"""Tests for customer erasure, amendment propagation to marts, and export diffs. All customer data is synthetic."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    get_parquet_mtimes,
    make_df,
    collect_sorted_rows,
    write_extracts,
)
from tillhouse.analytics.sales import sales_change_bridge
from tillhouse.plans.build import create_temp_warehouse
from tillhouse.plans.erasure import ErasureError, erase
from tillhouse.plans.export_changes import apply_changes, diff_table
from tillhouse.plans.propagation import amend_warehouse
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.streaming.customers import CUSTOMER_TOTALS
from tillhouse.tables import (
    AGG_SALES_MONTHLY,
    FACT_TRANSACTIONS,
    PUBLISHED_TABLES,
    STAGING_TABLES,
)


@pytest.fixture
def shop(spark, tmp_path):
    """Build a warehouse with purchases by "leaver" in February and "stayer" in March; January and April are trimmed."""
    customer_ids = ["leaver", "stayer", "LEAVER"]
    extracts_dir = write_extracts(
        tmp_path / "extracts",
        raw_customers=[
            {"src_ord": i, "customer_id": cid, "age": "30"}
            for i, cid in enumerate(customer_ids)
        ],
        raw_transactions=[
            (i, f"2023-0{i}-10", customer_ids[i - 2], "1", "0.01", "1")
            for i in (1, 2, 3, 4)
        ],
    )
    return create_temp_warehouse(
        spark, extracts_dir, (*STAGING_TABLES, *PUBLISHED_TABLES)
    )


def test_erase_raises_when_streaming_tables_would_retain_customer_ids(
    spark, warehouse, tmp_path
):
    warehouse.create(CUSTOMER_TOTALS)
    with pytest.raises(ErasureError, match="customer_totals"):
        erase(
            warehouse,
            make_df(spark, "customer_id string", [("leaver",)]),
            str(tmp_path / "exports"),
        )


def test_amendment_rewrites_only_affected_mart_partition_and_is_idempotent(spark, shop):
    customers_df = make_df(
        spark,
        SCHEMAS["customer_updates"],
        [{"src_ord": 1, "customer_id": "stayer", "age": "31"}],
    )
    articles_df = make_df(spark, SCHEMAS["article_updates"], [])
    mtimes_before = get_parquet_mtimes(shop.root)
    assert amend_warehouse(shop, customers_df, articles_df) == ["2023-03"]
    mtimes_after = get_parquet_mtimes(shop.root)
    (replaced_file,) = mtimes_before.items() - mtimes_after.items()
    assert "agg_customer_monthly/transaction_ym=2023-03" in replaced_file[0]
    assert (
        amend_warehouse(shop, customers_df, articles_df) == []
        and get_parquet_mtimes(shop.root) == mtimes_after
    )


def test_fact_diff_compares_duplicate_row_counts(spark):
    def fact(**row_counts):
        rows = [
            {"customer_id": customer_id}
            for customer_id, count in row_counts.items()
            for _ in range(count)
        ]
        return make_df(spark, FACT_TRANSACTIONS.schema, rows)

    old_df = fact(more=2, fewer=3, same=1)
    new_df = fact(more=10_003, fewer=1, same=1)
    changes_df = diff_table(FACT_TRANSACTIONS, old_df, new_df)
    actual = collect_sorted_rows(changes_df, "change", "copies", "customer_id")
    assert actual == [("deleted", 2, "fewer"), ("inserted", 10_001, "more")]
    assert collect_sorted_rows(
        apply_changes(FACT_TRANSACTIONS, old_df, changes_df)
    ) == collect_sorted_rows(new_df)


def test_mart_diff_uses_null_safe_key_matching(spark):
    old_df = make_df(
        spark,
        AGG_SALES_MONTHLY.schema,
        [("2023-02", None, 1), ("2023-02", 1, 1), ("2023-02", 2, 1)],
    )
    new_df = make_df(
        spark,
        AGG_SALES_MONTHLY.schema,
        [("2023-02", None, 5), ("2023-02", 1, 1), ("2023-02", 3, 1)],
    )
    changes_df = diff_table(AGG_SALES_MONTHLY, old_df, new_df)
    assert collect_sorted_rows(changes_df, "change", "sales_channel_id") == [
        ("deleted", 2),
        ("inserted", 3),
        ("updated", None),
    ]
    assert collect_sorted_rows(
        apply_changes(AGG_SALES_MONTHLY, old_df, changes_df)
    ) == collect_sorted_rows(new_df)


def test_sales_bridge_rounds_half_cent_volume_effect_away_from_zero(spark, tmp_path):
    sales = [
        ("2022-01-01", "0", "1"),
        ("2023-03-01", "0", "1"),
        ("2022-02-01", "lost", "0.003"),
    ]
    sales += [("2022-02-01", "kept", "0.001"), ("2022-02-02", "kept", "0.00101")]
    sales += [("2023-02-01", "kept", "0.002"), ("2023-02-01", "gained", "0.007")]
    raw_rows = [
        (i, sale_date, "c", article_id, price, "1")
        for i, (sale_date, article_id, price) in enumerate(sales)
    ]
    bridge_df = sales_change_bridge(
        spark, write_extracts(tmp_path, raw_transactions=raw_rows)
    )
    assert collect_sorted_rows(bridge_df) == [
        ("2023-02", None, *map(Decimal, ["5.01", "9", "7", "-3", "-1.01", "1"]))
    ]
