"""Approximate aggregations using fixed-size sketches, for when exact results would shuffle too much data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    length,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from tillhouse.functions import normalize_string
from tillhouse.operators.joins import enrich_articles
from tillhouse.operators.months import RetainedMonthRange
from tillhouse.operators.profiles import unpivot_columns
from tillhouse.operators.rows import block_filter_pushdown, union_with_labels
from tillhouse.plans.marts import sales_aggregates
from tillhouse.plans.model import open_model
from tillhouse.scratch import checkpoint
from tillhouse.sources.extracts import SOURCE_COLUMNS, read_sources
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import LINE_COUNT, Field, Table

# HyperLogLog sketches with 2^14 registers take at most 16 KiB and have a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

DAILY_CUSTOMERS = Table(
    "daily_customers",
    (Field("transaction_date", "date"), LINE_COUNT, Field("sketch", "binary")),
)


def approx_distinct(column: str) -> Column:
    """Return a HyperLogLog distinct count aggregate, which is exact at low cardinality and unaffected by duplicates."""
    return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))


def approx_sales_mart(fact: DataFrame) -> DataFrame:
    """Build the sales mart with approximate distinct counts, shuffling sketches instead of IDs."""
    return fact.groupBy("transaction_ym", "sales_channel_id").agg(
        *sales_aggregates(),
        approx_distinct("customer_id").alias("approx_customers"),
        approx_distinct("article_id").alias("approx_articles"),
    )


def daily_customer_sketches(
    fact: DataFrame, month_range: RetainedMonthRange
) -> DataFrame:
    """Build the `DAILY_CUSTOMERS` rows: a transaction count and customer sketch for every day in `month_range`."""
    date_spine = fact.sparkSession.range(1).select(
        month_range.each_day().alias("transaction_date")
    )
    gap_filled = fact.select("transaction_date", "customer_id").unionByName(
        date_spine, allowMissingColumns=True
    )
    return gap_filled.groupBy("transaction_date").agg(
        count("customer_id").alias("transaction_count"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )


def trailing_customers(
    daily_sketches: DataFrame, periods: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Estimate distinct customers over rolling windows ending on each day, using only the daily sketches.

    Dates are split into blocks of the window length. Each window is then a suffix of one block plus a prefix of
    the next, so each day needs three sketch merges regardless of window length.
    """
    exploded = (
        daily_sketches.withColumn("period", explode(lit(list(periods))))
        .withColumn("day", unix_date("transaction_date"))
        .withColumn("block", floor(col("day") / col("period")))
    )
    block_window = Window.partitionBy("period", "block")
    merged = exploded.withColumns(
        {
            "since_start": hll_union_agg("sketch").over(block_window.orderBy("day")),
            "until_end": hll_union_agg("sketch").over(
                block_window.orderBy(desc("day"))
            ),
        }
    )
    period_window = Window.partitionBy("period").orderBy("day")
    suffix = struct("block", "until_end")
    window_starts = [
        when(col("period") == days, lag(suffix, days - 1).over(period_window))
        for days in periods
    ]
    window_sketch = expr(
        "IF(start.block = block, since_start, hll_union(start.until_end, since_start))"
    )
    estimates = merged.withColumn(
        "start", coalesce(*window_starts, first(suffix).over(period_window))
    ).withColumn("customers", hll_sketch_estimate(window_sketch))
    return estimates.groupBy("transaction_date", "transaction_count").agg(
        *(
            F.max(when(col("period") == days, col("customers"))).alias(
                f"customers_{days}d"
            )
            for days in periods
        )
    )


def price_distribution(fact: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of selling price per month and product group."""
    amount = col("price_amount")
    enriched = enrich_articles(
        fact.select("transaction_ym", "article_id", amount),
        articles,
        ["product_group_name"],
    )
    quantiles = percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return enriched.groupBy("transaction_ym", "product_group_name").agg(
        count("*").alias("transaction_count"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def heavy_hitters(fact: DataFrame, support: float = 0.001) -> DataFrame:
    """Return the customer and article IDs that appear in at least a `support` fraction of fact rows.

    The first pass builds a bounded frequent-items summary with no false negatives. The second counts only those
    candidates, so the long tail of IDs is never shuffled.
    """
    columns = ["customer_id", "article_id"]
    ids = fact.select(*columns)
    summary = (
        ids.freqItems(columns, support * 0.9)
        .toDF(*columns)
        .unpivot([], columns, "column_name", "keys")
    )
    # The summary holds about 1 / support keys per column, regardless of fact table size.
    candidates = summary.selectExpr("column_name", "explode(keys) AS id").selectExpr(
        "*", "id AS key_value"
    )
    matched = ids.unpivot([], columns, "column_name", "id").join(
        broadcast(candidates), ["column_name", "id"], "left"
    )
    counts = checkpoint(
        matched.groupBy("column_name", "key_value").agg(
            count("*").alias("approx_count")
        )
    )
    total = (counts.agg(F.sum("approx_count")).first()[0] or 0) // len(columns)
    hot_keys = counts.filter(
        isnotnull("key_value")
        & (col("approx_count") >= math.ceil(round(total * support, 6)))
    )
    return hot_keys.withColumn("total_rows", lit(total).cast("bigint"))


def column_cardinality(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column's normalized values: non-null count, min and max length, and approximate distinct count."""
    values = block_filter_pushdown(
        unpivot_columns(raw_df, columns).withColumn("value", normalize_string("value"))
    )
    return values.groupBy("column_name").agg(
        count("value").alias("filled_count"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
        approx_distinct("value").alias("approx_distinct"),
    )


def approx_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly sales mart, using approximate distinct customer and article counts for speed."""
    return approx_sales_mart(open_model(spark, folder).fact)


def approx_rolling_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active customers over the trailing week, month and year from persisted daily sketches."""
    model = open_model(spark, folder)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(DAILY_CUSTOMERS, daily_customer_sketches(model.fact, model.kept))
    return trailing_customers(warehouse.read(DAILY_CUSTOMERS))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate selling price quantiles per product group and month."""
    model = open_model(spark, folder)
    return price_distribution(model.fact, model.articles)


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find skewed customer and article keys in the fact table, such as shared accounts and staple products."""
    return heavy_hitters(open_model(spark, folder).fact)


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate cardinality and exact string lengths per source column, for table sizing and validation."""
    sources = read_sources(spark, folder)
    profiles = {
        name: column_cardinality(sources[name], columns)
        for name, columns in SOURCE_COLUMNS.items()
    }
    return union_with_labels("table_name", profiles)
