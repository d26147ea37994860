"""Test that each long ID is stored roughly once per file, regardless of its frequency or row order."""

from __future__ import annotations

import os

from tests.support import get_parquet_mtimes
from tillhouse.sources.parquet import export_parquet


def test_repeated_ids_compress_below_raw_size_of_distinct_ids(
    spark, warehouse, tmp_path
):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "sha2(string(pmod(xxhash64(id), 30000)), 256) AS buyer"
    )
    warehouse.save_as("lines", df)
    export_parquet(df, str(tmp_path / "export"))
    for folder in (warehouse.root, tmp_path / "export"):
        assert sum(map(os.path.getsize, get_parquet_mtimes(folder))) < 30_000 * 64
