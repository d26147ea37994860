"""Row and null count profiling. Counts are computed in one pass, one row per group, and are additive across groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from tillhouse.functions import total_amount
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.functions.text import quoted
from tillhouse.operators.batches import Batches
from tillhouse.operators.rows import union_with_labels
from tillhouse.tables import Table


def null_counts(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for `null_counts`, an array with the null count of each column."""
    return expr(
        f"array({', '.join(f'count(1) - count({quoted(name)})' for name in columns)}) AS null_counts"
    )


def explode_null_counts(
    counts_df: DataFrame, columns: Sequence[str], row_count_col: str
) -> DataFrame:
    """Explode `null_counts` to one row per column, with `null_ratio` relative to `row_count_col` (0.0 if no rows)."""
    position = col("_place")
    return (
        counts_df.select("*", posexplode("null_counts").alias("_place", "null_count"))
        .withColumns(
            {
                "column_name": get(lit(list(columns)), position),
                "column_no": position + 1,
                "null_ratio": zeroifnull(try_divide("null_count", row_count_col)),
            }
        )
        .drop("_place", "null_counts")
    )


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell, with `column_name`, the `value` as a string and a `weight` of 1.

    Each column also gets one null row with weight 0, so it appears in the profile even when the input is empty.
    """
    strings_df = df.selectExpr(
        "1 AS weight",
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in columns),
    )
    padded_df = strings_df.unionByName(
        df.sparkSession.sql("SELECT 0 AS weight"), allowMissingColumns=True
    )
    return padded_df.unpivot("weight", list(columns), "column_name", "value")


def audit_records(staged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of `raw_count`, `clean_count`, `removed_count` and `null_counts` for a load that drops no rows."""
    row_count = count("*")
    removed_count = lit(0).cast("bigint").alias("removed_count")
    return staged_df.agg(
        row_count.alias("raw_count"),
        row_count.alias("clean_count"),
        removed_count,
        null_counts(columns),
    )


def audit_batches(
    batches: Batches, staged_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return raw, clean, removed and null counts per `batch_id`, including batches whose rows were all dropped."""
    staged_counts = staged_df.groupBy("batch_id").agg(
        count("*").alias("kept"), null_counts(columns)
    )
    return (
        batches.raw_counts()
        .join(staged_counts, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "raw_count",
            "zeroifnull(kept) AS clean_count",
            "raw_count - zeroifnull(kept) AS removed_count",
            f"coalesce(null_counts, array_repeat(0L, {len(columns)})) AS null_counts",
        )
    )


def merge_audits(audits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum batch audits into a run-level audit, so ratios are computed over all rows instead of averaged over batches."""
    count_exprs = [
        f"zeroifnull(sum({name})) AS {name}"
        for name in ("raw_count", "clean_count", "removed_count")
    ]
    null_counts_sql = ", ".join(
        f"zeroifnull(sum(null_counts[{index}]))" for index in range(len(columns))
    )
    return audits.selectExpr(*count_exprs, f"array({null_counts_sql}) AS null_counts")


def compute_table_totals(dfs_by_table: dict[Table, DataFrame]) -> DataFrame:
    """Return `table_name`, `row_count` and `total_amount` per table. The amount is null for tables without one."""

    def compute_totals(table: Table, df: DataFrame) -> DataFrame:
        amount = (
            total_amount(table.amount) if table.amount else lit(None).cast(AMOUNT_TYPE)
        )
        return df.agg(count("*").alias("row_count"), amount.alias("total_amount"))

    return union_with_labels(
        "table_name",
        {table.name: compute_totals(table, df) for table, df in dfs_by_table.items()},
    )
