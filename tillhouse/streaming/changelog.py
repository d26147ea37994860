"""A keyed changelog table that each micro-batch updates by writing only its changed keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, rank

from tillhouse.operators.joins import build_key_filter
from tillhouse.scratch import checkpoint
from tillhouse.sources import files
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import STREAM_BATCH_ID, Table


@dataclass(frozen=True)
class ChangeLog:
    """A table partitioned by `batch_id`, where a key's current rows come from the latest batch that wrote it.

    A full snapshot is written every `snapshot_every` batches, so a read never needs more than that many partitions.
    Files are sorted by key, so a lookup of a few keys reads only a few pages per file.
    """

    warehouse: Warehouse
    table: Table
    key: str
    snapshot_every: int = 50

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, which must include all rows for each changed key."""
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            changes = checkpoint(changes)
            changes = changes.unionByName(
                self.as_of(batch_id - 1).join(changes, self.key, "left_anti")
            )
        self.warehouse.replace_partition(
            self.table, batch_id, changes.sortWithinPartitions(self.key)
        )

    def as_of(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame:
        """Return the table state after the given batch, optionally filtered to `keys`."""
        batch_id_col = col(STREAM_BATCH_ID.name)
        changes = self.warehouse.read_or_empty(self.table)
        changes = changes.filter(
            batch_id_col.between(batch_id - batch_id % self.snapshot_every, batch_id)
        )
        if keys is not None:
            changes = build_key_filter(keys, self.key)(changes)
        recency_rank = rank().over(
            Window.partitionBy(self.key).orderBy(batch_id_col.desc())
        )
        return (
            changes.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", STREAM_BATCH_ID.name)
        )

    def current(self) -> DataFrame:
        """Return the table state after the latest committed batch."""
        batch_ids_desc = sorted(
            map(int, self.warehouse.partitions(self.table)), reverse=True
        )
        batch_folders = (
            (batch_id, self.warehouse.partition_folder(self.table, batch_id))
            for batch_id in batch_ids_desc
        )
        committed_ids = (
            batch_id
            for batch_id, folder in batch_folders
            if files.is_committed(self.warehouse.spark, folder)
        )
        return self.as_of(next(committed_ids, -1))
