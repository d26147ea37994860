"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillhouse.operators.running import with_running_aggregates, sum_after, sum_before

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    rows: DataFrame, value: str, within: Sequence[str], **quantiles: Fraction
) -> DataFrame:
    """Return each group's `value_count` n and, for each quantile q, the value at ascending rank ceil(q * n).

    Spark's exact percentiles hold all of a group's values in one task's memory. This instead counts each distinct
    value and computes a distributed running total over the counts.
    """
    value_counts = rows.groupBy(*within, value).agg(count("*").alias("_rows"))
    ranked = with_running_aggregates(
        value_counts,
        [value],
        within,
        _below=sum_before("_rows"),
        _above=sum_after("_rows"),
    )
    cumulative_count = col("_below") + col("_rows")
    total_count = cumulative_count + col("_above")
    quantile_exprs = [
        F.min(
            when(
                cumulative_count * q.denominator >= total_count * q.numerator,
                col(value),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(*within).agg(
        F.sum("_rows").alias("value_count"), *quantile_exprs
    )
