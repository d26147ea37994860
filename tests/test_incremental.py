"""Test that incremental updates propagate to all tables, persist, and read and write only the affected data."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    get_parquet_mtimes,
    make_df,
    collect_sorted_rows,
    write_extracts,
)
from tillhouse.cli import main
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans.amendments import merge_articles, merge_customers
from tillhouse.plans.build import build_tables, store_fact, create_temp_warehouse
from tillhouse.plans.feed import refresh_stale_marts, stage_delivery
from tillhouse.plans.model import StoredModel
from tillhouse.plans.resumable import ResumableLoad
from tillhouse.plans.staging import LoadSettings, load_customers
from tillhouse.quality.consistency import reconcile
from tillhouse.sources import warehouse as storage
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.streaming import ingest, sales
from tillhouse.streaming.changelog import ChangeLog
from tillhouse.streaming.landing import run_available_now, read_parquet_stream
from tillhouse.tables import (
    AGG_ARTICLE_MONTHLY,
    AGG_CUSTOMER_MONTHLY,
    AGG_SALES_MONTHLY,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    LINE_COLUMNS,
    PUBLISHED_TABLES,
    REJECTED_ARRIVALS,
    STAGING_TABLES,
    STG_ARRIVALS,
    STG_FEED,
    STG_TRANSACTIONS,
    STREAM_BATCH_ID,
    Field,
    Table,
)

ARTICLE_ID = "0000000001"


@pytest.fixture
def shop(spark, tmp_path):
    """Build a warehouse with purchases by customer c in February and d in March; January and April are trimmed."""
    folder = write_extracts(
        tmp_path / "extracts",
        raw_articles=[{"src_ord": 1, "article_id": ARTICLE_ID, "prod_name": "Old"}],
        raw_customers=[
            {"src_ord": n, "customer_id": customer_id, "age": "30"}
            for n, customer_id in enumerate("cd")
        ],
        raw_transactions=[
            (n, f"2023-0{n}-10", "cd"[n % 2], ARTICLE_ID, "0.01", "1")
            for n in (1, 2, 3, 4)
        ],
    )
    return create_temp_warehouse(spark, folder, (*STAGING_TABLES, *PUBLISHED_TABLES))


def make_age_updates_df(spark, **ages_by_id):
    records = [
        {"src_ord": age, "customer_id": customer_id, "age": str(age)}
        for customer_id, age in ages_by_id.items()
    ]
    return make_df(spark, SCHEMAS["customer_updates"], records)


def feed(spark, dates_by_id: dict[int, str]):
    rows = [
        (line_id, "f", datetime(2023, 1, 1), date, "c", "1", "0.01", "1")
        for line_id, date in dates_by_id.items()
    ]
    return make_df(spark, SCHEMAS["transaction_feed"], rows)


def get_plan_scans(df, capsys) -> list[str]:
    df.explain("formatted")
    return [
        node for node in capsys.readouterr().out.split("\n\n") if "ReadSchema" in node
    ]


def test_dimension_updates_propagate_to_marts_and_persist_until_next_full_load(
    spark, shop
):
    def get_published_state():
        customers = collect_sorted_rows(
            shop.read(AGG_CUSTOMER_MONTHLY), "customer_id", "age"
        )
        return (
            customers,
            set(collect_sorted_rows(shop.read(AGG_ARTICLE_MONTHLY), "prod_name")),
            shop.read(DIM_CUSTOMERS).count(),
        )

    merge_customers(shop, make_age_updates_df(spark, c=31, new=50))
    unbalanced_df = reconcile(shop, shop.read(FACT_TRANSACTIONS)).filter(
        "status != 'balanced'"
    )
    stale_row = ("agg_customer_monthly", "2023-02", "stale")
    assert collect_sorted_rows(
        unbalanced_df, "mart_name", "transaction_ym", "status"
    ) == [stale_row]
    assert refresh_stale_marts(shop) == ["2023-02"]
    merge_articles(
        shop, make_df(spark, SCHEMAS["article_updates"], [(1, ARTICLE_ID, "1", "New")])
    )
    assert (
        refresh_stale_marts(shop) == ["2023-02", "2023-03"]
        and refresh_stale_marts(shop) == []
    )
    assert get_published_state() == ([("c", 31), ("d", 30)], {("New",)}, 3)

    build_tables(shop)
    assert get_published_state() == ([("c", 31), ("d", 30)], {("New",)}, 3)
    assert collect_sorted_rows(
        merge_customers(shop, make_age_updates_df(spark, c=20))
    ) == [("c", "untouched")]

    load_customers(shop, make_age_updates_df(spark, c=40, d=41))
    build_tables(shop)
    assert get_published_state() == ([("c", 40), ("d", 41)], {("New",)}, 2)


def test_customer_upsert_reads_and_writes_only_affected_key(
    spark, shop, capsys, monkeypatch
):
    mtimes_before = get_parquet_mtimes(shop.root)
    merge_customers(shop, make_age_updates_df(spark, c=31))
    mtimes_after = get_parquet_mtimes(shop.root)
    assert mtimes_before.items() <= mtimes_after.items()
    assert {
        row["customer_id"]
        for path in mtimes_after.keys() - mtimes_before
        for row in pq.read_table(path).to_pylist()
    } == {"c"}
    scans = get_plan_scans(
        shop.read_keys(DIM_CUSTOMERS, make_age_updates_df(spark, c=0)), capsys
    )
    assert scans and all("EqualTo(customer_id,c)" in scan for scan in scans)

    monkeypatch.setattr(storage, "MAX_PATCHES", 2)
    merge_customers(shop, make_age_updates_df(spark, c=32, e=33))
    compacted_df = spark.read.parquet(shop.location(DIM_CUSTOMERS))
    assert collect_sorted_rows(compacted_df, "customer_id", "age") == [
        ("c", 32),
        ("d", 30),
        ("e", 33),
    ]


def test_change_log_pushes_down_key_filters(spark, warehouse, capsys):
    log = ChangeLog(
        warehouse,
        Table("log", (Field("key"), STREAM_BATCH_ID), partition="batch_id"),
        "key",
    )
    keys_df = spark.range(1000, 2000).selectExpr("string(id) AS key")
    log.publish(keys_df, 0)
    assert (
        "EqualTo(key,1000)"
        in get_plan_scans(log.as_of(0, keys_df.filter("key = '1000'")), capsys)[0]
    )
    key_range_df = log.as_of(0, keys_df.filter("key < '1500'"))
    assert (
        "LessThanOrEqual(key,1499)" in get_plan_scans(key_range_df, capsys)[0]
        and key_range_df.count() == 500
    )


def test_late_row_reads_and_rewrites_only_affected_sales_mart_partition(
    spark, shop, monkeypatch, capsys
):
    updater = sales.SalesMartUpdater(shop)
    original_read = StoredModel.staged_lines_of
    staged_dfs = []
    updater(feed(spark, {}))
    late_df = feed(spark, {1: "2023-02-11"})
    stage_delivery(shop, late_df, "late")
    mtimes_before = get_parquet_mtimes(shop.root)
    monkeypatch.setattr(
        StoredModel,
        "staged_lines_of",
        lambda *args: staged_dfs.append(original_read(*args)) or staged_dfs[-1],
    )
    updater(late_df)

    assert all(
        "agg_sales_monthly/transaction_ym=2023-02" in path
        for path in mtimes_before.keys() ^ get_parquet_mtimes(shop.root)
    )
    scans = [scan for df in staged_dfs for scan in get_plan_scans(df, capsys)]
    assert scans and all(
        re.search(r"PartitionFilters: .*month#\d+ = 2023-02", scan) for scan in scans
    )
    mart_rows = collect_sorted_rows(
        shop.read(AGG_SALES_MONTHLY), "transaction_ym", "transaction_count"
    )
    assert mart_rows == [("2023-02", 2), ("2023-03", 1)]


@pytest.mark.parametrize(
    "jobs", [("mart", "ledger"), ("ledger", "mart"), ("both",)], ids="-".join
)
def test_ledger_and_mart_jobs_can_share_warehouse(spark, shop, tmp_path, jobs):
    feed_df = feed(spark, {1: "2023-02-11", 2: "2023-05-01", 3: "junk"})
    feed_df.union(feed_df.filter("line_id = 1")).write.parquet(
        str(tmp_path / "landing")
    )
    writers = {
        "mart": sales.keep_sales_mart,
        "ledger": ingest.ingest_feed,
        "both": lambda warehouse, stream: ingest.ingest_feed(
            warehouse, stream, then=sales.SalesMartUpdater(warehouse)
        ),
    }
    for job in jobs:
        run_available_now(
            writers[job](
                shop,
                read_parquet_stream(
                    spark, str(tmp_path / "landing"), "transaction_feed"
                ),
            )
        )
    assert collect_sorted_rows(ingest.feed_ledger(shop)) == [("f", 4, 1, 2, 1, 0)]
    assert collect_sorted_rows(shop.read(STG_FEED), "line_id") == [(1,), (2,)]
    mart_rows = collect_sorted_rows(
        shop.read(AGG_SALES_MONTHLY), "transaction_ym", "transaction_count"
    )
    assert mart_rows == [("2023-02", 2), ("2023-03", 1), ("2023-04", 1)]


def test_csv_stream_preserves_order_loads_fact_and_stores_rejects(
    spark, shop, tmp_path
):
    (tmp_path / "in").mkdir()
    for file_names in ("ab", "c"):
        for name in file_names:
            dates = enumerate(["2023-02-01", "never", "2023-3-1"], 1)
            lines = [
                ",".join(LINE_COLUMNS),
                *(f"{date},{name}{record_no},1,1,1" for record_no, date in dates),
            ]
            (tmp_path / "in" / name).write_text("\n".join(lines))
        main(
            ["ingest", "--warehouse", shop.root, "--landing", str(tmp_path / "in")],
            spark,
        )

    staged, rejected = (
        collect_sorted_rows(shop.read(t), "src_ord", "customer_id")
        for t in (STG_ARRIVALS, REJECTED_ARRIVALS)
    )
    assert list(dict(sorted(staged + rejected)).values()) == [
        name + record_no for name in "abc" for record_no in "123"
    ]
    assert [customer_id for _, customer_id in rejected] == ["a2", "b2", "c2"]
    assert collect_sorted_rows(shop.read(AGG_SALES_MONTHLY), "transaction_count") == [
        (4,),
        (4,),
    ]
    assert build_tables(shop).read(FACT_TRANSACTIONS).count() == 8


def test_resumable_load_exposes_only_committed_batches_and_rejects_different_source(
    spark, warehouse, monkeypatch
):
    def make_source_df(customer_id):
        return make_df(
            spark,
            SCHEMAS["raw_transactions"],
            [(n, "2023-02-01", customer_id, "1", "1", "1") for n in range(6)],
        )

    settings = LoadSettings(batch_size=2)
    interrupted_load = ResumableLoad(warehouse, make_source_df("c"), 1, settings)
    interrupted_load.advance(1)
    interrupted_load.write(2)
    assert (
        warehouse.read(STG_TRANSACTIONS).count()
        == StoredModel(warehouse).staged_lines.count()
        == 2
    )
    with pytest.raises(ValueError, match="another source"):
        ResumableLoad(warehouse, make_source_df("d"), 1, settings)

    # Interrupt the load again, after writing the ledger entry but before publishing its batch.
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "reveal_draft", lambda *_: None)
        interrupted_load.commit(2)
    ResumableLoad(warehouse, make_source_df("c").repartition(5), 1, settings).finish()
    assert collect_sorted_rows(warehouse.read(STG_TRANSACTIONS), "batch_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
        (3,),
    ]


def test_fact_table_is_not_published_on_constraint_violation(shop):
    fact_df = shop.read(FACT_TRANSACTIONS)
    original_rows = collect_sorted_rows(fact_df)
    with pytest.raises(ConstraintError, match="2 rows break not_null of price"):
        store_fact(shop, fact_df.withColumn("price", lit(None)))
    assert collect_sorted_rows(shop.read(FACT_TRANSACTIONS)) == original_rows
