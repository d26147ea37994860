"""Dimension updates propagate to the marts without recomputing their metrics. All customers are synthetic."""

from __future__ import annotations

from tests.support import make_df, collect_sorted_rows, write_extracts
from tillhouse.plans import feed
from tillhouse.plans.build import create_temp_warehouse
from tillhouse.plans.propagation import amend_warehouse
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.tables import AGG_CUSTOMER_MONTHLY


def test_updated_months_keep_their_metrics_without_reaggregation(
    spark, tmp_path, monkeypatch
):
    purchases = [
        (1, "0a"),
        (2, "0a"),
        (2, "0a"),
        (2, "0A"),
        (2, "new"),
        (2, "unknown"),
        (3, "0a"),
    ]
    extracts_dir = write_extracts(
        tmp_path,
        raw_customers=[
            {"src_ord": n, "customer_id": customer_id, "age": "30"}
            for n, customer_id in enumerate(["0a", "0A"])
        ],
        raw_transactions=[
            (n, f"2023-0{month}-10", customer_id, "1", "0.01", "1")
            for n, (month, customer_id) in enumerate(purchases)
        ],
    )
    warehouse = create_temp_warehouse(spark, extracts_dir)
    original_metrics = collect_sorted_rows(
        warehouse.read(AGG_CUSTOMER_MONTHLY).drop("age")
    )
    updates = [
        {"src_ord": n, "customer_id": customer_id, "age": "31"}
        for n, customer_id in enumerate(["0a", "new"])
    ]
    monkeypatch.delattr(feed, "mart_rows")
    customer_updates_df = make_df(spark, SCHEMAS["customer_updates"], updates)
    article_updates_df = make_df(spark, SCHEMAS["article_updates"], [])
    assert amend_warehouse(warehouse, customer_updates_df, article_updates_df) == [
        "2023-02"
    ]
    mart_df = warehouse.read(AGG_CUSTOMER_MONTHLY)
    assert collect_sorted_rows(mart_df, "customer_id", "age") == [
        ("0A", 30),
        ("0a", 31),
        ("new", 31),
        ("unknown", None),
    ]
    assert collect_sorted_rows(mart_df.drop("age")) == original_metrics
