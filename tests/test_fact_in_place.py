"""Test that fact builds and erasures avoid a shuffle when files are already split by month. IDs are synthetic."""

from __future__ import annotations

from tests.shuffles import get_shuffled_columns
from tests.support import configured, make_df, collect_sorted_rows, write_extracts
from tillhouse.plans import layout
from tillhouse.plans.build import build_tables, create_temp_warehouse
from tillhouse.plans.erasure import erase
from tillhouse.session import SMALL_SPLIT_BYTES, with_small_splits
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import FACT_TRANSACTIONS, STAGING_TABLES


def test_build_and_erasure_do_not_shuffle_fact_rows(spark, tmp_path, monkeypatch):
    purchases = [(1, "0a"), (2, "0a"), (2, "0A"), (2, "0b"), (3, "0b")]
    rows = [
        (n, f"2023-0{month}-10", customer_id, "1", "0.01", "1")
        for n, (month, customer_id) in enumerate(purchases)
    ]
    warehouse = create_temp_warehouse(
        spark,
        write_extracts(tmp_path / "extracts", raw_transactions=rows),
        STAGING_TABLES,
    )
    shuffles, original_replace = [], Warehouse.replace

    def spy_replace(self, table, df, *args, **kwargs):
        if table == FACT_TRANSACTIONS:
            shuffles.extend(get_shuffled_columns(df))
        original_replace(self, table, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "replace", spy_replace)
    monkeypatch.setattr(layout, "SMALL_FILE_ROWS", 0)
    report_df = erase(
        build_tables(warehouse),
        make_df(spark, "customer_id string", [("0a",)]),
        str(tmp_path / "exports"),
    )
    assert not shuffles
    assert collect_sorted_rows(warehouse.read(FACT_TRANSACTIONS), "customer_id") == [
        ("0b",),
        ("ERASED",),
        ("ERASED",),
    ]
    assert collect_sorted_rows(
        report_df.filter("table_name = 'fact_transactions'")
    ) == [("fact_transactions", 3, 3, 3, 2, 30)]


def test_with_small_splits_inherits_settings_without_mutating_parent_session(spark):
    spark = spark.newSession()
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        session = with_small_splits(spark)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(
        SMALL_SPLIT_BYTES
    )
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert with_small_splits(session) is session
