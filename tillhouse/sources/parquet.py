"""Parquet exports for consumers outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.sources import files

ROWS_PER_FILE = 200_000
# Long ids account for most of a table's size. The default 1 MB dictionary page overflows at about 15,000 distinct ids,
# after which Parquet falls back to plain encoding.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(16 << 20),
}
_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary")


def export_parquet(
    df: DataFrame, path: str, rows_per_file: int | None = None
) -> DataFrame:
    """Export a DataFrame to Parquet, overwriting any previous export, and return the data read back.

    Tasks write in parallel; `rows_per_file` only caps the size of each file. Every file contains all columns in
    order, and an empty DataFrame still produces one file with its schema. Raises `FileExistsError` if the path
    contains anything other than a previous export, so that a mistyped path cannot cause data loss.
    """
    if unexpected_entries := [
        name
        for name in files.list_folder(df.sparkSession, path)
        if not name.startswith(_OUTPUT_PREFIXES)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, which is not part of an earlier export"
        )
    df.write.mode("overwrite").options(
        **COMPACT_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file or 0
    ).parquet(path)
    return df.sparkSession.read.parquet(path)
