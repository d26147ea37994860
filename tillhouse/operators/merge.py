"""Upsert records into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from tillhouse.functions.text import quoted


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace entire target rows with the matching source rows and insert unmatched ones. Keys must be unique.

    A source row is ignored if its `version_cols` sort before the target row's, nulls first. Adds two columns:
    `outcome` (`inserted`, `updated`, `unchanged` or `untouched`) and, for updated rows, `changed_columns`.
    """
    value_cols = [name for name in target_df.columns if name != key]
    diff_sql = ", ".join(
        f"IF(old.{quoted(name)} <=> new.{quoted(name)}, NULL, '{name}')"
        for name in value_cols
        if name not in version_cols
    )
    old_version, new_version = (
        struct(*(f"{side}.{name}" for name in version_cols)) for side in ("old", "new")
    )
    outcome = (
        when(isnull("old"), "inserted")
        .when(
            isnull("new") | (new_version < old_version if version_cols else lit(False)),
            "untouched",
        )
        .when(col("differences") == "", "unchanged")
        .otherwise("updated")
    )
    return (
        target_df.select(key, struct(*value_cols).alias("old"))
        .join(source_df.select(key, struct(*value_cols).alias("new")), key, "full")
        .withColumn("differences", expr(f"concat_ws(',', {diff_sql})"))
        .withColumn("outcome", outcome)
        .withColumn("kept", expr("IF(outcome = 'untouched', old, new)"))
        .selectExpr(
            key,
            "kept.*",
            "outcome",
            "IF(outcome = 'updated', differences, NULL) AS changed_columns",
        )
    )
