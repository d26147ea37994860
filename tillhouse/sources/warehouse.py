"""A file-based warehouse of Parquet tables with declared schemas. No metastore is required."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillhouse import scratch
from tillhouse.functions import month_key
from tillhouse.operators.joins import build_key_filter
from tillhouse.operators.rows import conform_schema, dedup_by_key, create_empty_df
from tillhouse.session import run_concurrently, with_small_splits
from tillhouse.sources import files
from tillhouse.sources.parquet import COMPACT_WRITE_OPTIONS
from tillhouse.tables import Field, Table

Options = Mapping[str, str] | None

MAX_PATCHES = 50
_MONTH_PARTITION_COLUMN = "month"


def _validate_path_segment(name: str) -> str:
    """Return `name` if it is a safe path segment, or raise to prevent path traversal."""
    if not re.fullmatch(r"[\w-]+", name):
        raise ValueError(
            f"{name!r} may only have letters, digits, hyphens and underscores"
        )
    return name


class Warehouse:
    """Reads and writes the tables under one root folder. Each table supports only one writer at a time.

    A versioned table alternates between two slot folders. An overwrite goes to the inactive slot and is committed by
    a version marker file, so a failed write leaves the table unchanged, and a table can be rebuilt from itself.
    Versioned tables with a key also support upserts: only the new rows are written, as a patch that is merged on read.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage for trial runs. It is deleted on application exit."""
        return cls(spark, scratch.create_scratch_folder(spark, "warehouse"))

    def in_small_splits(self) -> Warehouse:
        """Return the same warehouse with small input splits, for jobs whose tasks sort or group the rows they scan."""
        return Warehouse(with_small_splits(self.spark), self.root)

    def path(self, *segments: str) -> str:
        return "/".join([self.root, *segments])

    def location(self, table: Table) -> str:
        """Return the path of the table's current data."""
        return (
            self._slot(table, self._version(table))
            if table.versioned
            else self.path(_validate_path_segment(table.name))
        )

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self.location(table))

    def read(self, table: Table, months: Sequence[str] | None = None) -> DataFrame:
        """Read a table. For tables with `dated_by`, `months` optionally prunes the scan to those partitions."""
        rows = self._scan(table, self.location(table))
        return self._patched(
            table,
            (
                rows
                if months is None
                else rows.filter(col(_MONTH_PARTITION_COLUMN).isin(*months))
            ),
        )

    def read_keys(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read the rows whose key is in `keys`, skipping data that cannot match."""
        key_filter = build_key_filter(keys, table.key)
        return self._patched(
            table, key_filter(self._scan(table, self.location(table))), key_filter
        )

    def read_or_empty(
        self, table: Table, months: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table, months)
            if self.exists(table)
            else create_empty_df(self.spark, table)
        )

    def create(self, *tables: Table) -> None:
        """Create empty tables with their declared schemas, replacing any that exist."""
        run_concurrently(
            self.spark,
            *(
                partial(self.replace, table, create_empty_df(self.spark, table))
                for table in tables
            ),
        )

    def create_if_absent(self, *tables: Table) -> None:
        self.create(*(table for table in tables if not self.exists(table)))

    def truncate(self, *tables: Table) -> None:
        """Truncate the given tables, preserving their schemas and skipping any that do not exist."""
        self.create(*(table for table in tables if self.exists(table)))

    def append(self, table: Table, rows: DataFrame, options: Options = None) -> None:
        """Append rows to the table, resolving columns by name."""
        if table.versioned and not (table.partition and self._version(table)):
            self.replace(
                table,
                self.read_or_empty(table).unionByName(conform_schema(rows, table)),
                options,
            )
        else:
            self._writer(table, rows, options).mode("append").parquet(
                self.location(table)
            )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        options: Options = None,
        approve: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the entire table with `rows`.

        For versioned tables, `approve` validates the written rows before commit. Any error leaves the table unchanged.
        """
        writer = (
            self._writer(table, rows, options)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        if table.versioned:
            version = self._version(table) + 1
            writer.parquet(self._slot(table, version))
            if approve:
                approve(self._scan(table, self._slot(table, version)))
            files.touch(self.spark, self.path(table.name, "_versions", str(version)))
        else:
            writer.parquet(self.location(table))

    def empty_previous_version(self, table: Table) -> None:
        """Purge a versioned table's inactive slot, which would otherwise retain the previous version's data."""
        inactive_slot = self._slot(table, self._version(table) + 1)
        entries = files.list_folder(self.spark, inactive_slot)
        if {"_patches", "_temporary"} & set(entries) or (
            entries and not self._scan(table, inactive_slot).isEmpty()
        ):
            writer = self._writer(table, create_empty_df(self.spark, table), None)
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                inactive_slot
            )

    def patch(self, table: Table, rows: DataFrame) -> None:
        """Atomically upsert rows without rewriting existing data. Keys in `rows` must be unique.

        On reaching `MAX_PATCHES`, the patches are compacted into a new version to keep reads cheap.
        """
        patch_number = len(self._patches(table)) + 1
        self._writer(table, rows, None).mode("overwrite").parquet(
            f"{self.location(table)}/_patches/patch={patch_number}"
        )
        if patch_number >= MAX_PATCHES:
            self.replace(table, self.read(table))

    def save_as(self, name: str, rows: DataFrame) -> Table:
        """Create or replace the named table using the DataFrame's data and schema. Returns the table definition."""
        table = Table(name, tuple(Field(*column) for column in rows.dtypes))
        self.replace(table, rows)
        return table

    def replace_partitions(
        self, table: Table, rows: DataFrame, options: Options = None
    ) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        if table.versioned:
            self.create_if_absent(table)
        writer = (
            self._writer(table, rows, options)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.location(table))

    def replace_partition(
        self, table: Table, value: int | str, rows: DataFrame
    ) -> None:
        """Overwrite a single partition, even if `rows` is empty. This is idempotent."""
        self._write_partition(table, value, rows, self.partition_folder(table, value))

    def draft_partition(self, table: Table, value: int, rows: DataFrame) -> None:
        """Stage a new partition as a draft that is invisible to readers, overwriting any previous draft of it."""
        self._write_partition(table, value, rows, self._draft(table, value))

    def has_drafts(self, table: Table) -> bool:
        return bool(files.list_folder(self.spark, f"{self.location(table)}/_drafts"))

    def read_draft(self, table: Table, value: int) -> DataFrame:
        return self._scan(table, self._draft(table, value)).drop(table.partition)

    def reveal_draft(self, table: Table, value: int) -> None:
        """Publish a draft partition to the table. Does nothing if it is already published."""
        if files.exists(self.spark, self._draft(table, value)):
            files.move(
                self.spark,
                self._draft(table, value),
                self.partition_folder(table, value),
            )

    def partition_folder(self, table: Table, value: int | str) -> str:
        return f"{self.location(table)}/{table.partition}={_validate_path_segment(str(value))}"

    def partitions(self, table: Table) -> list[str]:
        """Return the values of the table's existing partition folders, as strings."""
        return files.list_partition_values(
            self.spark, self.location(table), table.partition
        )

    def _version(self, table: Table) -> int:
        markers = files.list_folder(self.spark, self.path(table.name, "_versions"))
        return max((int(name) for name in markers if name.isdigit()), default=0)

    def _slot(self, table: Table, version: int) -> str:
        return self.path(table.name, f"slot-{version % 2}")

    def _draft(self, table: Table, value: int) -> str:
        return f"{self.location(table)}/_drafts/{_validate_path_segment(str(value))}"

    def _patches(self, table: Table) -> list[str]:
        folder = f"{self.location(table)}/_patches"
        patch_paths = [
            f"{folder}/{name}" for name in files.list_folder(self.spark, folder)
        ]
        return [path for path in patch_paths if files.is_committed(self.spark, path)]

    def _scan(self, table: Table, folder: str) -> DataFrame:
        schema = (
            f"{table.schema}, {_MONTH_PARTITION_COLUMN} string"
            if table.dated_by
            else table.schema
        )
        return self.spark.read.schema(schema).parquet(folder)

    def _patched(
        self,
        table: Table,
        rows: DataFrame,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if table.key and (patch_paths := self._patches(table)):
            reader = self.spark.read.schema(f"{table.schema}, patch int")
            changes = key_filter(
                reader.option("basePath", patch_paths[0].rpartition("/")[0]).parquet(
                    *patch_paths
                )
            )
            latest_changes = dedup_by_key(changes, table.key, [desc("patch")]).drop(
                "patch"
            )
            rows = rows.join(changes, table.key, "left_anti").unionByName(
                latest_changes
            )
        return rows.select(*table.columns)

    def _write_partition(
        self, table: Table, value: int | str, rows: DataFrame, folder: str
    ) -> None:
        rows = conform_schema(rows.withColumn(table.partition, lit(value)), table).drop(
            table.partition
        )
        self._in_folders(table, rows, []).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(folder)

    def _writer(
        self, table: Table, rows: DataFrame, options: Options
    ) -> DataFrameWriter:
        partition_cols = [table.partition] if table.partition else []
        return self._in_folders(
            table, conform_schema(rows, table), partition_cols
        ).options(**(options or {}))

    @staticmethod
    def _in_folders(
        table: Table, rows: DataFrame, partition_cols: list[str]
    ) -> DataFrameWriter:
        """Build a partitioned writer. Keyed tables are sorted by key so lookups can skip pages using statistics."""
        if table.dated_by:
            rows = rows.withColumn(_MONTH_PARTITION_COLUMN, month_key(table.dated_by))
            partition_cols = [*partition_cols, _MONTH_PARTITION_COLUMN]
        writer = (
            rows.sortWithinPartitions(table.key) if table.key else rows
        ).write.options(**COMPACT_WRITE_OPTIONS)
        return writer.partitionBy(*partition_cols) if partition_cols else writer
