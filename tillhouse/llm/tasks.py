"""Helpers for running Python code over texts in bounded chunks inside Spark tasks."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.rows import text_or_empty
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources import files

# Small enough for the arrays built from a chunk to fit in the CPU cache.
CHUNK_BYTES = 128 << 10
CHUNK_TEXTS = 1024

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. Skipped if loaded from an archive, as it is then already shipped."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = (
            f"{create_scratch_folder(spark, 'code')}/tillhouse-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes for tasks to read, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def iter_text_chunks(
    column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[str]]:
    """Decode a UTF-8 column and yield consecutive chunks of whole texts. Malformed bytes become U+FFFD."""
    chunk, size = [], 0
    for value in column:
        content = value.as_py()
        chunk.append(content.decode(errors="replace"))
        size += len(content)
        if size >= chunk_bytes or len(chunk) * CHUNK_BYTES >= CHUNK_TEXTS * chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def apply_text_udf(
    spark: SparkSession, func: Callable[[list[str]], pa.Array], return_type: str
) -> Column:
    """Apply `func` to chunks of the `text` column in an Arrow UDF, returning one value per row."""
    ship_package(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(process_batch, return_type)(text_bytes())


def map_texts(
    docs_df: DataFrame,
    tag: Column,
    func: Callable[[pa.Array, list[str]], dict[str, pa.Array]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Call `func` with each chunk's `tag` values and texts, and build a DataFrame from the columns it returns."""
    ship_package(docs_df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_chunks(batch["text"], chunk_bytes):
                yield pa.record_batch(
                    func(batch["tag"].slice(offset, len(texts)), texts)
                )
                offset += len(texts)

    return docs_df.select(tag.alias("tag"), text_bytes()).mapInArrow(
        process_partition, schema
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack array slices into binary values so Spark can move them without per-element overhead."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array and its row offsets. The inverse of `pack`."""
    array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
