"""Helpers for streaming files from a landing directory and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tillhouse.sources.csv_records import read_lines
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.sources.warehouse import Warehouse


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    extract_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the named extract's schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[extract_name])
        .parquet(path)
    )


def read_csv_purchase_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV purchase files with headers from a directory, as text lines for `ingest_purchases`."""
    return read_lines(
        spark,
        path,
        in_parts=False,
        stream=_create_stream_reader(spark, files_per_batch),
    )


def read_csv_upload_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream large multipart CSV purchase files from `file_name=NAME` directories, as text lines.

    Run the stream only once the uploads are complete. Each micro-batch reads all available files, because a file's
    parts must be in the same batch as its header.
    """
    return read_lines(spark, path, in_parts=True, stream=spark.readStream)


def batch_writer(
    warehouse: Warehouse,
    job_name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Create a `foreachBatch` writer that calls `process_batch` and checkpoints under `job_name` in the warehouse."""
    checkpoint_path = warehouse.path("_streams", job_name)
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run in micro-batches, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
