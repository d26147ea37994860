"""Deterministic offset pagination for the fact table, which has no primary key."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
)

from tillhouse.operators.running import with_running_aggregates, sum_before
from tillhouse.plans.model import open_model

PAGE_SIZE = 200_000
# All other fact columns are derived from these, so rows that tie on this sort key are identical.
PAGE_ORDER = [
    "transaction_date",
    "customer_id",
    "article_id",
    "price",
    "sales_channel_id",
]


def get_fact_page(
    fact_df: DataFrame, offset: int | None = None, size: int = PAGE_SIZE
) -> DataFrame:
    """Return rows `offset + 1` to `offset + size`, numbered in `row_no`. The offset defaults to the table's midpoint.

    Daily row counts determine which days overlap the page. Only those days are reread and sorted, so a deep page
    costs no more than the first. Duplicate rows are ranked as one group and expanded only within the page bounds.
    """
    if size < 1 or (offset or 0) < 0:
        raise ValueError(
            "A page needs an offset of at least 0 and a size of at least 1."
        )
    daily_counts = sorted(
        fact_df.groupBy(unix_date("transaction_date")).count().collect()
    )
    day_offsets = [0, *accumulate(row_count for _, row_count in daily_counts)]
    offset = day_offsets[-1] // 2 if offset is None else offset
    page_days = [
        (day, start)
        for (day, row_count), start in zip(daily_counts, day_offsets)
        if offset - row_count < start < offset + size
    ]
    if not page_days:
        return fact_df.limit(0).selectExpr("0L AS row_no", "*")

    (first_day, base_offset), (last_day, _) = page_days[0], page_days[-1]
    start_date = date_from_unix_date(lit(first_day))
    end_date = date_from_unix_date(lit(last_day))
    row_counts_df = (
        fact_df.filter(col("transaction_date").between(start_date, end_date))
        .groupBy(*fact_df.columns)
        .count()
    )
    ranked_df = with_running_aggregates(
        row_counts_df, PAGE_ORDER, before=sum_before("count")
    )
    first_row_no = greatest(col("before") + base_offset, lit(offset)) + 1
    last_row_no = least(col("before") + col("count") + base_offset, lit(offset + size))
    return ranked_df.filter(first_row_no <= last_row_no).select(
        explode(sequence(first_row_no, last_row_no)).alias("row_no"), *fact_df.columns
    )


def page_rows(
    spark: SparkSession, folder: str, offset: int | None = None, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of the fact table, from its midpoint by default. Consecutive pages have no overlaps or gaps."""
    return get_fact_page(open_model(spark, folder).fact, offset, size)
