"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files
from tillhouse.sources.parquet import COMPACT_WRITE_OPTIONS

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a session on a single machine may leave it unset."""
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the scratch root. It is deleted when the application exits."""
    folder, _ = files.make_temporary_folder(spark, get_scratch_root(spark), label)
    return folder


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, giving downstream plans column pruning and accurate size stats.

    `compact` uses the same compression as warehouse tables, which saves disk but puts more rows in each split.
    """
    return _materialize_to_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, 'table')}/rows", compact
    )


@contextmanager
def temporary_tables(
    spark: SparkSession, compact: bool = False
) -> Iterator[Materializer]:
    """Yield a `materialize` function whose tables are deleted on exit and must not be read after the block."""
    folder, cleanup = files.make_temporary_folder(
        spark, get_scratch_root(spark), "tables"
    )
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{folder}/{uuid.uuid4().hex}", compact
        )
    finally:
        cleanup()


def _materialize_to_parquet(rows: DataFrame, path: str, compact: bool) -> DataFrame:
    rows.write.options(**(COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create an eager, reliable checkpoint, which is cheaper than writing Parquet and preserves partitioning."""
    sc = rows.sparkSession.sparkContext
    folder = get_scratch_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()
