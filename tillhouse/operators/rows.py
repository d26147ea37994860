"""Row-level transformations shared by all loads."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    inline,
    isnotnull,
    lit,
    localtimestamp,
    struct,
)

from tillhouse.functions import normalize_string
from tillhouse.functions.text import quoted
from tillhouse.tables import LINEAGE_COLUMNS, Table

_LOAD_METADATA_COLUMNS = (
    "transaction_sk",
    "src_ord",
    "load_time",
    "first_batch",
    *LINEAGE_COLUMNS,
)


class MissingColumnError(ValueError):
    """Raised when an input is missing a column required by the target table."""


def conform_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name, in schema order, and cast them to its types. NaN is converted to null."""
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    missing_cols = [name for name in table.columns if name.lower() not in dtypes]
    if missing_cols:
        raise MissingColumnError(
            f"{table.name} needs the columns {', '.join(missing_cols)}"
        )

    def nan_to_null(name: str) -> str:
        return (
            f"nanvl({quoted(name)}, NULL)"
            if dtypes[name.lower()] in ("float", "double")
            else quoted(name)
        )

    return df.selectExpr(
        *(
            f"CAST({nan_to_null(f.name)} AS {f.type}) AS {quoted(f.name)}"
            for f in table.fields
        )
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    null_cols_sql = ", ".join(
        f"CAST(NULL AS {field.type}) AS {quoted(field.name)}" for field in table.fields
    )
    return spark.sql(f"SELECT {null_cols_sql} LIMIT 0")


def normalize_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply `normalize_string` to each of the given columns."""
    return df.withColumns({name: normalize_string(name) for name in columns})


def block_filter_pushdown(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Prevent predicate pushdown past this point, for all filters or only those on `columns`.

    Catalyst pushes a filter through a projection by inlining the projected expressions. When those parse strings,
    the scan cannot use the filter and every row is parsed several times. A generator blocks the pushdown, but Spark
    also loses partitioning information, except for columns that bypass the generator.
    """
    if columns is None:
        return df.select(inline(array(struct("*"))))
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(struct(*columns)))).select(
        *map(quoted, df.columns)
    )


def drop_incomplete_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any required column."""
    return df.dropna(subset=list(required_cols))


def stamp_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add a `load_time` column with the given local time, defaulting to the query start time."""
    timestamp = (
        lit(load_time.isoformat()).cast("timestamp_ntz")
        if load_time
        else localtimestamp()
    )
    return df.withColumn("load_time", timestamp)


def drop_lineage_columns(df: DataFrame) -> DataFrame:
    """Drop any lineage and load metadata columns that are present."""
    return df.drop(*_LOAD_METADATA_COLUMNS)


def dedup_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`. Rows with a null key are dropped.

    Defaults to source order, or to ordering by all columns if there is no `src_ord`, so the result is
    deterministic. Spark keeps one row per key in each task before the shuffle.
    """
    if not order_by:
        order_by = (
            ["src_ord"]
            if "src_ord" in df.columns
            else [asc_nulls_last(name) for name in df.columns]
        )
    return top_n_per_group(
        df.filter(isnotnull(key)), [key], order_by, 1, "_place"
    ).drop("_place")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so a large group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(label_col: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
