"""Split raw data into load batches of consecutive rows, computed in parallel from `src_ord`.

`src_ord` increases monotonically within a source but has gaps, so a row's batch depends on how many rows precede it.
Batch boundaries are computed from this column alone, and the full rows get their batch through a lookup join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tillhouse.functions.numbers import integer_divide
from tillhouse.operators.joins import LookupTable, join_lookup
from tillhouse.operators.running import with_running_aggregates, sum_before
from tillhouse.scratch import checkpoint, materialize
from tillhouse.session import get_shuffle_partitions

BATCH_SIZE = 200_000


def batch_id_for_position(position: Column, batch_size: int) -> Column:
    """Return the 1-based batch ID for a 0-based row position."""
    return (integer_divide(position, batch_size) + 1).cast("int")


def _block_id(batch_size: int) -> Column:
    """Bucket `src_ord` into blocks that each hold at most eight batches' worth of rows."""
    return shiftright("src_ord", batch_size.bit_length() + 2)


@dataclass(frozen=True)
class Batches:
    """Batch boundaries for one raw table. `spans` has the first and last `src_ord` of each batch in each block."""

    spans: DataFrame
    size: int
    broadcast: bool = False

    @classmethod
    def of(cls, raw_df: DataFrame, batch_size: int = BATCH_SIZE) -> Batches:
        """Compute batch boundaries by counting rows per block, then sorting only blocks that span several batches."""
        if batch_size < 1:
            raise ValueError(f"A batch needs at least one row, not {batch_size}.")
        ordinals = raw_df.select("src_ord", _block_id(batch_size).alias("_block"))
        range_aggs = [
            F.min("src_ord").alias("first_ord"),
            F.max("src_ord").alias("last_ord"),
            count("*").alias("rows"),
        ]
        blocks = with_running_aggregates(
            ordinals.groupBy("_block").agg(*range_aggs),
            ["_block"],
            before=sum_before("rows"),
        )

        offset = col("before")
        is_single_batch = batch_id_for_position(
            offset, batch_size
        ) == batch_id_for_position(offset + col("rows") - 1, batch_size)
        single_batch_spans = (
            blocks.filter(is_single_batch)
            .withColumn("batch_id", batch_id_for_position(offset, batch_size))
            .drop("before")
        )
        position = (
            offset
            + F.row_number().over(Window.partitionBy("_block").orderBy("src_ord"))
            - 1
        )
        multi_batch_spans = (
            join_lookup(
                ordinals,
                blocks.filter(~is_single_batch).select("_block", "before"),
                "_block",
                "inner",
            )
            .withColumn("batch_id", batch_id_for_position(position, batch_size))
            .groupBy("_block", "batch_id")
            .agg(*range_aggs)
        )
        spans = LookupTable.of(
            single_batch_spans.unionByName(multi_batch_spans), materialize
        )
        return cls(spans.rows, batch_size, spans.fits_broadcast)

    def between(self, first_id: int, last_id: int) -> Batches:
        """Return the batches with IDs from `first_id` to `last_id`, inclusive."""
        return Batches(
            self.spans.filter(col("batch_id").between(first_id, last_id)),
            self.size,
            self.broadcast,
        )

    def last_id(self) -> int:
        """Return the highest batch ID, or 0 if there are no batches."""
        return self.spans.agg(F.max("batch_id")).first()[0] or 0

    def covers(self) -> Column:
        """Return a `src_ord` range predicate for these batches that can be pushed down to the scan."""
        first_ord, last_ord = self.spans.agg(
            F.min("first_ord"), F.max("last_ord")
        ).first()
        return col("src_ord").between(lit(first_ord), lit(last_ord))

    def raw_counts(self) -> DataFrame:
        """Return `batch_id` and `raw_count` for every batch."""
        return self.spans.groupBy("batch_id").agg(F.sum("rows").alias("raw_count"))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `batch_id` to rows derived from the raw table. Block size is bounded, so the join has no hot key."""
        in_span = (_block_id(self.size) == col("_block")) & expr(
            "src_ord >= first_ord AND src_ord <= last_ord"
        )
        spans = F.broadcast(self.spans) if self.broadcast else self.spans
        return df.join(spans, in_span).select(*df.columns, "batch_id")

    def number(
        self, df: DataFrame, clean: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Add `batch_id` and a 1-based `row_num_in_batch` in source order, with no gaps for dropped rows.

        Batches are assigned to partitions round-robin, since hash partitioning would distribute them unevenly. The
        optional `clean` runs after repartitioning, so it stays parallel even when the input has few partitions.
        """
        num_partitions = max(
            min(self.last_id(), get_shuffle_partitions(df.sparkSession)), 1
        )
        row_number = F.row_number().over(
            Window.partitionBy("batch_id").orderBy("src_ord")
        )
        repartitioned = self.assign(df).repartitionById(num_partitions, "batch_id")
        return (clean(repartitioned) if clean else repartitioned).withColumn(
            "row_num_in_batch", row_number
        )

    def store_numbered(
        self, df: DataFrame, store: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write the same result as `number`, shuffling only batches whose rows are interleaved across partitions.

        `store` overwrites a table with a DataFrame and returns the table. The input is read twice. If Spark partitions
        it differently the second time, as it may after losing an executor, all rows are shuffled and rewritten.
        """
        in_place = self.broadcast and self.last_id() > 1
        if not (
            in_place
            and store(self._number_in_place(df))
            .filter("row_num_in_batch IS NULL")
            .isEmpty()
        ):
            store(self.number(df))

    def _number_in_place(self, df: DataFrame) -> DataFrame:
        """Derive row numbers from the row counts per partition and batch, and each row's index in its partition.

        The `src_ord` ranges used do not overlap, so a row that moves to another partition matches none and gets null.
        """
        assigned = self.assign(df).withColumn("_task", spark_partition_id())
        range_aggs = [
            F.min("src_ord").alias("_first"),
            F.max("src_ord").alias("_last"),
            count("*").alias("_rows"),
        ]
        batch_window, partition_window = (
            Window.partitionBy(name).orderBy("_first") for name in ("batch_id", "_task")
        )
        overlaps = col("_first") <= lag("_last").over(batch_window)
        ranges = checkpoint(
            assigned.groupBy("_task", "batch_id")
            .agg(*range_aggs)
            .withColumn("_overlaps", overlaps)
        )
        interleaved_ids = F.broadcast(
            ranges.filter("_overlaps").select("batch_id").distinct()
        )

        offset = (
            F.sum("_rows").over(batch_window)
            - F.sum("_rows").over(partition_window)
            + 1
        )
        offsets = ranges.join(interleaved_ids, "batch_id", "left_anti").withColumn(
            "_start", offset
        )
        sorted_df = assigned.join(
            interleaved_ids, "batch_id", "left_anti"
        ).sortWithinPartitions("src_ord")
        indexed = sorted_df.withColumn(
            "_place", monotonically_increasing_id() % (1 << 33)
        )
        row_num_sql = "IF(src_ord BETWEEN _first AND _last, int(_start + _place), NULL) AS row_num_in_batch"
        numbered = join_lookup(indexed, offsets, ["_task", "batch_id"]).select(
            *df.columns, "batch_id", expr(row_num_sql)
        )
        if interleaved_ids.isEmpty():
            return numbered
        interleaved = Batches(
            self.spans.join(interleaved_ids, "batch_id", "left_semi"),
            self.size,
            self.broadcast,
        )
        return numbered.unionByName(interleaved.number(df))
