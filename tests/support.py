"""Shared test helpers for creating Spark sessions, building test data and comparing results with SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import start_session
from tillhouse.sources.extracts import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_local_session(scratch_dir: Path) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = start_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit `check` for each selected test that uses the requesting fixture and yield the futures by test name.

    Jobs on small tables are dominated by single-threaded planning, so this is several times faster than a serial run.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {item.name: pool.submit(check, **item.callspec.params) for item in cases}
    pool.shutdown(cancel_futures=True)


def get_parquet_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet part file under `folder`, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*.parquet")
    }


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"This test reads sample data. Set TEST_DATA_DIR to the folder that holds {scale}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def _make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with nulls."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_extracts(folder: Path, **rows: Iterable[Sequence | dict]) -> str:
    """Write all extracts to a landing folder and return its path. Unspecified extracts are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(query: str, folder: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(query)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result: DataFrame, query: str, folder: str) -> None:
    """Assert that columns, types and rows match the query, including duplicates. Only doubles use a tolerance."""
    expected = run_sql(query, folder)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))

    sort_indices = [i for i, dtype in enumerate(types) if dtype != "double"]
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows),
            key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices],
        )
        for rows in (result.collect(), expected.fetchall())
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(value: object, other: object) -> bool:
    both_doubles = isinstance(value, float) and isinstance(other, float)
    return (
        math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-11)
        if both_doubles
        else value == other
    )
