"""Split records into shards of nearly equal byte size using sampled splitters and only DataFrame functions.

Records are ordered by a hash of their key. A size-weighted sample gives the quantile boundaries of many small
ranges. Exact range sizes are then computed, and oversized ranges are resampled and split again. Consecutive ranges
are grouped into shards. Row numbers are assigned per range, so no single task has to process a whole shard.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    col,
    element_at,
    expr,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillhouse.scratch import materialize

RANGES_PER_SHARD = 50
RECORDS_PER_RANGE = 4_000_000

_SAMPLES_PER_RANGE = 16
_RANGES_PER_STRATUM = 8
_MAX_LONG = (1 << 63) - 1

# A record's sort key: hashes of its key, its identity, and a unique row ID that breaks ties between duplicates.
# A splitter is a prefix of a position.
Position = tuple[int, ...]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    key: Column,
    identity: Column,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Return each row as a `record` struct with its `size`, `shard` and `slot` in the shard (both contiguous from 0).

    A shard's byte size differs from the mean by at most one range: 1 / `ranges_per_shard` of the mean, or one record
    if that is larger. Records with the same key are adjacent and stay in one shard unless they alone exceed a range's
    capacity, in which case they are ordered and split by `identity`. The result is independent of input partitioning.

    Null keys compare equal, a size that is null or below 1 counts as 1, and duplicate rows each get a slot. Shards can
    be empty if there are few records or one exceeds the mean shard size. Smaller ranges are used if they would average
    more than `RECORDS_PER_RANGE` records. Only range boundaries and sizes are collected to the driver.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be positive")
    position = array(*map(xxhash64, (key, identity, monotonically_increasing_id())))
    weight = greatest(size.cast("long"), lit(1))
    records_df = materialize(
        df.select(
            struct("*").alias("record"),
            weight.alias("size"),
            position.alias("position"),
        )
    )

    ranges = _RangePartitioning.measured(records_df, [])
    total_records = sum(stats.records for stats in ranges.sizes)
    capacity = ranges.total / max(
        num_shards * ranges_per_shard, total_records / RECORDS_PER_RANGE
    )
    while oversized := [
        stats for stats in ranges.sizes if stats.bytes > capacity and stats.records > 1
    ]:
        ranges = _RangePartitioning.measured(
            records_df,
            sorted({*ranges.splitters, *ranges.splitters_within(oversized, capacity)}),
        )

    placement = _lookup_constant_row(ranges.homes(num_shards), col("range"))
    row_offset = row_number().over(Window.partitionBy("range").orderBy("position")) - 1
    return ranges.rows.select(
        "record",
        "size",
        placement[0].cast("int").alias("shard"),
        (placement[1] + row_offset).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by `shard` with each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class _RangePartitioning:
    """Rows assigned to a `range` by a list of splitters, with the exact size of each non-empty range."""

    rows: DataFrame
    splitters: list[Position]
    sizes: list[Row]

    @classmethod
    def measured(cls, df: DataFrame, splitters: list[Position]) -> _RangePartitioning:
        df = df.withColumn("range", _find_range_index(col("position"), splitters))
        same_key, same_identity = (
            expr(f"min(position[{part}]) = max(position[{part}])") for part in (0, 1)
        )
        prefix_length = when(~same_key, 1).when(~same_identity, 2).otherwise(3)
        sizes_df = df.groupBy("range").agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("records"),
            prefix_length.alias("telling_parts"),
        )
        return cls(df, splitters, sorted(sizes_df.collect()))

    @property
    def total(self) -> int:
        return sum(stats.bytes for stats in self.sizes)

    def splitters_within(self, oversized: list[Row], capacity: float) -> list[Position]:
        """Return splitters that divide the oversized ranges into subranges of about half the capacity.

        A range's keys are its positions truncated after the first component that varies. Keys are sampled with
        probability proportional to byte size and weighted to account for unsampled keys. Each heavy key gets its own
        range, as does the last key, which guarantees progress. Quantiles are computed in parallel over strata
        defined by the leading hash bits.
        """
        target_bytes = capacity / 2
        split_params = [None] * (len(self.splitters) + 1)
        for stats in oversized:
            stratum_bits = max(
                int(stats.bytes / target_bytes / _RANGES_PER_STRATUM).bit_length(), 1
            )
            split_params[stats.range] = stats.telling_parts, 64 - stratum_bits
        key = F.slice(
            "position", 1, _lookup_constant_row(split_params, col("range"))[0]
        ).alias("key")
        key_sizes_df = (
            self.rows.select("range", key, "size")
            .dropna()
            .groupBy("range", "key")
            .agg(F.sum("size").alias("size"))
        )

        bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
        uniform_draw = pmod(xxhash64("key", lit(len(self.splitters))), lit(1 << 40)) / (
            1 << 40
        )
        weight = greatest(col("size"), lit(bytes_per_sample))
        shift_bits = _lookup_constant_row(split_params, col("range"))[1].cast("int")
        stratum = call_function("shiftright", element_at("key", -1), shift_bits)
        running_total = F.sum(weight).over(
            Window.partitionBy("range", stratum).orderBy("key")
        )
        quantiles_df = (
            key_sizes_df.filter(uniform_draw * bytes_per_sample < col("size"))
            .withColumn(
                "cuts",
                ceil(running_total / target_bytes)
                > ceil((running_total - weight) / target_bytes),
            )
            .filter("cuts")
            .select("key", col("size") > target_bytes)
        )
        max_keys_df = (
            self.rows.select("range", key)
            .dropna()
            .groupBy("range")
            .agg(F.max("key"), lit(False))
            .drop("range")
        )

        split_keys = quantiles_df.union(max_keys_df).collect()
        return [tuple(key) for key, _ in split_keys] + [
            (*key, _MAX_LONG, _MAX_LONG) for key, is_heavy in split_keys if is_heavy
        ]

    def homes(self, num_shards: int) -> list[tuple[int, int]]:
        """Return `(shard, first slot)` for each range, assigning it to the shard that contains its middle byte."""
        placements = [(0, 0)] * (len(self.splitters) + 1)
        shard_counts = Counter()
        byte_offset = 0
        total_bytes = self.total
        for stats in self.sizes:
            shard = (2 * byte_offset + stats.bytes) * num_shards // (2 * total_bytes)
            placements[stats.range] = shard, shard_counts[shard]
            shard_counts[shard] += stats.records
            byte_offset += stats.bytes
        return placements


def _lookup_constant_row(table: list, index: Column) -> Column:
    """Look up a row of a constant integer table, or null if out of bounds. Spark parses it once, during planning."""
    return get(from_json(lit(json.dumps(table)), "array<array<long>>"), index)


def _find_range_index(position: Column, splitters: list[Position]) -> Column:
    """Count the splitters at or before `position` using binary search."""
    steps = lit([1 << bit for bit in reversed(range(len(splitters).bit_length() + 1))])

    def advance_search(count: Column, step: Column) -> Column:
        return when(
            _lookup_constant_row(splitters, count + step - 1) <= position, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance_search)
