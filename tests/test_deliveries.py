"""Test rejected, partially valid and streamed deliveries. The corrupt records are synthetic."""

from __future__ import annotations
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import get_parquet_mtimes, make_df, collect_sorted_rows
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans.staging import LoadSettings, Sources, load_staging
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import ingest_purchases
from tillhouse.streaming.landing import run_available_now, read_csv_purchase_stream
from tillhouse.tables import (
    ARTICLE_COLUMNS,
    LINE_COLUMNS,
    REJECTED_ARRIVALS,
    STG_ARRIVALS,
    with_origin,
)

ARTICLE_CSV_ROW = ",".join("1" * 24)
ARTICLE_HEADER = ",".join(ARTICLE_COLUMNS)
PURCHASES = [
    ",".join(LINE_COLUMNS),
    '2023-02-01,"c,1",1,0.5,1',
    '"2023-02-01,"c2",1,0.5,1',
    "2023-02-01,c3,1,0.25",
    "2023-02-01,c4,1,0.5,1,surplus",
    "never,c5,1,0.5,1",
]
EXPECTED_REJECTS = [
    ("t.csv", 2, PURCHASES[2], "record:quoting"),
    ("t.csv", 4, PURCHASES[4], "record:surplus_fields"),
    ("t.csv", 5, PURCHASES[5], "t_dat:invalid"),
]
REJECT_COLUMNS = ["file_name", "record_no", "raw_text", "reasons"]


def write_landing_files(folder: Path, **files: list[str]) -> str:
    folder.mkdir()
    for name, records in files.items():
        (folder / f"{name}.csv").write_text("\n".join([*records, ""]), encoding="utf-8")
    return str(folder)


def test_strict_load_reports_all_violations_except_in_dropped_rows(spark, warehouse):
    transactions = [
        (1, "2023-02-01", "c", "9" * 21, "1e9", "1"),
        (2, "never", "c", "1", "1", "256"),
    ]
    sources = Sources(
        make_df(
            spark, SCHEMAS["raw_articles"], [{"src_ord": 1, "prod_name": "n" * 256}]
        ),
        make_df(spark, SCHEMAS["raw_customers"], [{"src_ord": 1, "age": "2147483648"}]),
        make_df(spark, SCHEMAS["raw_transactions"], transactions),
    )
    with pytest.raises(ConstraintError) as exc_info:
        load_staging(warehouse, sources, LoadSettings(strict=True))
    assert str(exc_info.value).split("; ") == [
        "1 rows break max_length of raw_articles.prod_name",
        "1 rows break range of raw_customers.age",
        "1 rows break max_length of raw_transactions.article_id",
        "1 rows break range of raw_transactions.price",
    ]
    assert not get_parquet_mtimes(warehouse.root)


def test_micro_batch_is_visible_only_after_commit_and_preserves_lineage(
    spark, warehouse, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    landing_dir = write_landing_files(tmp_path / "in", t=PURCHASES)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Warehouse, "reveal_draft", simulate_crash)
        run_available_now(
            ingest_purchases(warehouse, read_csv_purchase_stream(spark, landing_dir))
        )
    assert warehouse.read(STG_ARRIVALS).isEmpty()

    run_available_now(
        ingest_purchases(warehouse, read_csv_purchase_stream(spark, landing_dir))
    )
    staged = collect_sorted_rows(
        warehouse.read(with_origin(STG_ARRIVALS)),
        "file_name",
        "record_no",
        "customer_id",
    )
    assert staged == [("t.csv", 1, "c,1"), ("t.csv", 3, "c3")]
    assert (
        collect_sorted_rows(
            warehouse.read(with_origin(REJECTED_ARRIVALS)), *REJECT_COLUMNS
        )
        == EXPECTED_REJECTS
    )


def test_stream_fails_on_header_mismatch(spark, warehouse, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in", swapped=[",".join(reversed(LINE_COLUMNS)), PURCHASES[1]]
    )
    with pytest.raises(
        StreamingQueryException, match="header must start with .*swapped.csv"
    ):
        run_available_now(
            ingest_purchases(warehouse, read_csv_purchase_stream(spark, landing_dir))
        )


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_new_rows(
    spark, warehouse, tmp_path
):
    warehouse.replace_partition(
        STG_ARRIVALS,
        0,
        make_df(spark, STG_ARRIVALS.schema, [{"customer_id": "earlier"}]),
    )
    with pytest.raises(
        StreamingQueryException, match="Batch 0 was committed with other lines"
    ):
        run_available_now(
            ingest_purchases(
                warehouse,
                read_csv_purchase_stream(
                    spark, write_landing_files(tmp_path / "in", t=PURCHASES)
                ),
            )
        )
