"""Test loading CSV files with unclosed quotes or out-of-range values. The malformed records are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import get_parquet_mtimes, make_df, collect_sorted_rows
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans.staging import (
    LoadSettings,
    Sources,
    load_customers,
    load_staging,
    load_transactions,
)
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.tables import (
    ARTICLE_COLUMNS,
    CUSTOMER_COLUMNS,
    LINE_COLUMNS,
    REJECTED_TRANSACTIONS,
    STG_CUSTOMERS,
    STG_TRANSACTIONS,
)

COUNT_COLUMNS = ["raw_count", "clean_count", "removed_count"]
ARTICLE_CSV_ROW = ",".join("1" * 24)


def write_csv(path: Path, columns: list[str], records: list[str]) -> str:
    path.write_text("\n".join([",".join(columns), *records, ""]), encoding="utf-8")
    return str(path)


def test_unclosed_quote_rejects_only_the_malformed_transaction(warehouse, tmp_path):
    lines = [f"2023-02-01,c{n},1,0.5,1" for n in range(1000)]
    lines[9], lines[500] = '2023-02-01,"c9,1,0.5,1', '2023-02-01,"c,500",1,0.5,1'
    audit_df = load_transactions(
        warehouse, write_csv(tmp_path / "t.csv", LINE_COLUMNS, lines)
    )
    assert collect_sorted_rows(audit_df, *COUNT_COLUMNS) == [(1000, 999, 1)]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_TRANSACTIONS), "src_ord", "t_dat"
    ) == [(9, lines[9])]


def test_unclosed_quote_drops_no_customers(warehouse, tmp_path):
    records = [f"c{n},1,1,ACTIVE,NONE,30,123" for n in range(100)]
    records[9] = 'c9,1,1,"ACTIVE,NONE,30,123'
    path = write_csv(tmp_path / "c.csv", CUSTOMER_COLUMNS, records)
    load_customers(warehouse, path)
    assert collect_sorted_rows(warehouse.read(STG_CUSTOMERS), "src_ord", "age") == [
        (n, 30) for n in range(100)
    ]
    with pytest.raises(ConstraintError, match="c.csv: record 10"):
        load_customers(warehouse, path, LoadSettings(strict=True))


def make_sources(spark, age="30", price="0.5", channel="1"):
    return Sources(
        make_df(
            spark, SCHEMAS["raw_articles"], [{"src_ord": 1, "article_id": "stale"}]
        ),
        make_df(
            spark,
            SCHEMAS["raw_customers"],
            [{"src_ord": 1, "customer_id": "stale", "age": age}],
        ),
        make_df(
            spark,
            SCHEMAS["raw_transactions"],
            [(1, "2023-02-01", "stale", "1", price, channel)],
        ),
    )


def test_csv_load_leaves_no_stale_rows_or_scratch_copies(spark, warehouse, tmp_path):
    load_staging(warehouse, make_sources(spark))
    scratch_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_parquet_mtimes(scratch_dir)
    csv_sources = Sources(
        write_csv(
            tmp_path / "a.csv",
            ARTICLE_COLUMNS,
            [f'{ARTICLE_CSV_ROW},"two\nlines"', f"{ARTICLE_CSV_ROW},NA"],
        ),
        write_csv(tmp_path / "c.csv", CUSTOMER_COLUMNS, ["c,,,ACTIVE,NONE,adult,1"]),
        write_csv(
            tmp_path / "t.csv",
            LINE_COLUMNS,
            ["2023-02-01,c,1,0.5,web", "2023-02-30,c,1,0.5,1"],
        ),
    )
    summary = collect_sorted_rows(load_staging(warehouse, csv_sources))
    assert summary == [
        ("stg_articles", 2, 2, 0, 1),
        ("stg_customers", 1, 1, 0, 3),
        ("stg_transactions", 2, 1, 1, 1),
    ]
    assert collect_sorted_rows(warehouse.read(STG_TRANSACTIONS), "customer_id") == [
        ("c",)
    ]
    leftover_file_columns = [
        spark.read.parquet(path).columns
        for path in get_parquet_mtimes(scratch_dir).keys() - mtimes_before.keys()
    ]
    assert not [
        columns
        for columns in leftover_file_columns
        if {"fields", "text", "src_ord"} & set(columns)
    ]
