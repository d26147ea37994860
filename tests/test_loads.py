"""Test the stored output of loads, builds and exports, including repeated, interrupted and rejected runs."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import get_parquet_mtimes, make_df, collect_sorted_rows
from tillhouse.operators.rows import MissingColumnError
from tillhouse.plans.model import open_model
from tillhouse.plans.paging import get_fact_page
from tillhouse.plans.resumable import ResumableLoad, describe_batches
from tillhouse.plans.staging import (
    LoadSettings,
    stage_transactions,
    build_staged_lines,
)
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.sources.parquet import export_parquet
from tillhouse.tables import STG_TRANSACTIONS

GOOD = ("2023-02-01", "c", "1", "0.5", None)
BAD = ("2023-02-01", "c", "1", "1e9", "1")
OVERLONG_ID_ROW = ("2023-02-01", "c", "1" * 21, "1", "1")


def make_raw_transactions_df(spark, *rows):
    return make_df(
        spark,
        SCHEMAS["raw_transactions"],
        [(10 * index, *row) for index, row in enumerate(rows)],
    )


def test_interrupted_load_resumes_without_rewrites_or_duplicates(spark, warehouse):
    raw_df = make_raw_transactions_df(
        spark, GOOD, GOOD, BAD, BAD, GOOD, BAD, GOOD, GOOD, GOOD
    )
    settings = LoadSettings(batch_size=2, load_time=datetime(2024, 1, 1))
    interrupted_load = ResumableLoad(warehouse, raw_df, 1, settings)
    interrupted_load.advance(2, batches_per_commit=1)
    committed_mtimes = get_parquet_mtimes(warehouse.location(STG_TRANSACTIONS))
    interrupted_load.write(5)

    with pytest.raises(ValueError, match="batch size"):
        ResumableLoad(warehouse, raw_df, 1, LoadSettings(batch_size=3))
    ResumableLoad(warehouse, raw_df, 1, settings).finish(batches_per_commit=2)
    assert (
        committed_mtimes.items()
        <= get_parquet_mtimes(warehouse.location(STG_TRANSACTIONS)).items()
    )
    expected_df = build_staged_lines(raw_df, settings).drop("src_ord")
    assert collect_sorted_rows(
        warehouse.read(STG_TRANSACTIONS), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    batches = collect_sorted_rows(
        describe_batches(warehouse, 1),
        "batch_id",
        "staged_rows",
        "attempt",
        "ledger_entries",
    )
    assert batches == [
        (1, 2, 1, 1),
        (2, 0, 1, 1),
        (3, 1, 2, 1),
        (4, 2, 2, 1),
        (5, 1, 2, 1),
    ]

    ResumableLoad(warehouse, raw_df, 2, settings)
    with pytest.raises(ValueError, match="later run"):
        ResumableLoad(warehouse, raw_df, 1, settings)


def test_rejects_extract_with_missing_column(spark, tmp_path):
    make_raw_transactions_df(spark, GOOD).drop("price").write.parquet(
        str(tmp_path / "raw_transactions.parquet")
    )
    with pytest.raises(MissingColumnError, match="price"):
        stage_transactions(spark, str(tmp_path))


def test_export_overwrites_previous_output_and_limits_rows_per_file(spark, tmp_path):
    export_parquet(spark.range(100), str(tmp_path / "out"))
    assert (
        export_parquet(
            spark.range(25, numPartitions=1), str(tmp_path / "out"), rows_per_file=10
        ).count()
        == 25
    )
    assert sorted(
        pq.read_metadata(path).num_rows for path in get_parquet_mtimes(tmp_path / "out")
    ) == [5, 10, 10]


def test_writes_do_not_overwrite_unrelated_files(spark, warehouse, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_parquet(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="letters"):
        warehouse.save_as("..", spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_pagination_returns_each_row_exactly_once(spark, folders):
    fact_df = open_model(spark, folders["awkward"]).fact
    rows = collect_sorted_rows(fact_df)
    paged_rows = [
        row
        for offset in range(0, len(rows) + 700, 700)
        for row in collect_sorted_rows(get_fact_page(fact_df, offset, 700))
    ]
    assert paged_rows == [(row_number, *row) for row_number, row in enumerate(rows, 1)]
