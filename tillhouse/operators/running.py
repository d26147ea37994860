"""Running aggregates over a whole table or groups of any size, without a single-task sort.

A window that is unpartitioned, or partitioned by a skewed key, sends all or most rows to one task. This module splits
the ordered rows into slices, evaluates a window per slice, and merges in the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillhouse.scratch import checkpoint

# Ordinals that differ only in their lowest 20 bits share a slice. They are unique, so a slice has at most 2^20 rows.
_ORDINAL_SLICE_BITS = 20


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows, excluding the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(
        self, partition_cols: Sequence[str], order: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(desc if self.backwards else asc, order)
        )
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column | str) -> RunningAggregate:
    """Return a running sum over the preceding rows; zero for the first row."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
    )


def sum_after(value: Column | str) -> RunningAggregate:
    """Return a running sum over the following rows; zero for the last row."""
    return replace(sum_before(value), backwards=True)


def rows_before() -> RunningAggregate:
    """Return a running count of the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Return a running maximum over the preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Return a running minimum over the following rows; null for the last row."""
    return RunningAggregate(value, F.min, least, backwards=True)


def with_running_aggregates(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, computed in ascending `order` within each group. Null keys form their own group.

    `order` must have no ties within a group. Slices are the partitions of a range shuffle. Their boundaries come
    from sampling, so they are checkpointed before use.
    """
    sliced_df = checkpoint(
        rows.repartitionByRange(*within, *order).withColumns(
            {
                "_group": struct(*within) if within else lit(0),
                "_slice": spark_partition_id(),
            }
        )
    )
    slice_keys = ["_group", "_slice"]
    totals, offset_aggs = _aggregate_slices(sliced_df, slice_keys, measures)
    offsets = totals.select(
        *slice_keys,
        *(
            agg.over(["_group"], ["_slice"]).alias(name)
            for name, agg in offset_aggs.items()
        ),
    )
    # Only groups that cross a slice boundary have offsets, so at most two rows per partition are broadcast.
    boundary_offsets = broadcast(offsets.dropna(how="all", subset=list(offset_aggs)))
    return _apply_slice_offsets(
        sliced_df.join(boundary_offsets, slice_keys, "left"),
        slice_keys,
        order,
        measures,
    )


def with_running_aggregates_by_ordinal(
    rows: DataFrame, ordinal_col: str, **measures: RunningAggregate
) -> DataFrame:
    """Like `with_running_aggregates` over the whole table, ordered by a unique integer column that may have gaps.

    Slices are derived from the ordinal alone, so the rows are shuffled once and never materialized, but read twice.
    """
    sliced_df = rows.withColumn("_span", shiftright(ordinal_col, _ORDINAL_SLICE_BITS))
    totals, offset_aggs = _aggregate_slices(sliced_df, ["_span"], measures)
    offsets = with_running_aggregates(totals, ["_span"], **offset_aggs).select(
        "_span", *offset_aggs
    )
    return _apply_slice_offsets(
        sliced_df.join(offsets, "_span"), ["_span"], [ordinal_col], measures
    )


def _aggregate_slices(
    sliced_df: DataFrame,
    slice_keys: Sequence[str],
    measures: dict[str, RunningAggregate],
) -> tuple[DataFrame, dict[str, RunningAggregate]]:
    """Return the per-slice totals and the running aggregates that accumulate them into slice offsets."""
    totals = sliced_df.groupBy(*slice_keys).agg(
        *(m.aggregate(m.value).alias(f"_total_{name}") for name, m in measures.items())
    )
    return totals, {
        f"_carry_{name}": replace(m, value=f"_total_{name}")
        for name, m in measures.items()
    }


def _apply_slice_offsets(
    rows: DataFrame,
    slice_keys: Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    result_cols = {
        name: m.merge(m.over(slice_keys, order), col(f"_carry_{name}"))
        for name, m in measures.items()
    }
    return rows.withColumns(result_cols).drop(
        *slice_keys, *(f"_carry_{name}" for name in measures)
    )
