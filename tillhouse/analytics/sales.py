"""Sales analytics over time, by product hierarchy and by customer segment."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping,
    grouping_id,
    isnotnull,
    lag,
    last,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from tillhouse.functions import month_key, month_number, month_start, total_amount
from tillhouse.functions.numbers import integer_divide
from tillhouse.operators.joins import enrich_articles
from tillhouse.operators.keys import KeyEncoding
from tillhouse.operators.months import RetainedMonthRange
from tillhouse.operators.rows import top_n_per_group
from tillhouse.plans.amendments import customer_amendments
from tillhouse.plans.marts import (
    customer_count,
    sales_aggregates,
    sales_rollup_aggregates,
)
from tillhouse.plans.model import open_model
from tillhouse.scratch import checkpoint, materialize
from tillhouse.sources.extracts import read_extract

HIERARCHY_COLUMNS = [
    "index_group_name",
    "index_name",
    "section_name",
    "department_name",
]
STATUS_COLUMNS = ["club_member_status", "fashion_news_frequency"]
VALID_AGE_RANGE = (1, 120)


def daily_trend(fact: DataFrame, month_range: RetainedMonthRange) -> DataFrame:
    """Compute sales per channel for every day in `month_range`, with rolling 7-day, 28-day and month-to-date totals."""
    group_cols = ["transaction_date", "sales_channel_id"]
    sales = checkpoint(
        fact.groupBy(*group_cols).agg(*sales_aggregates(), customer_count())
    )
    date_spine = (
        sales.select("sales_channel_id")
        .distinct()
        .withColumn("transaction_date", month_range.each_day())
    )
    daily_sales = (
        sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *sales_rollup_aggregates(), F.sum("customer_count").alias("customer_count")
        )
        .fillna(0, ["transaction_count", "customer_count", "total_sales_amount"])
    )
    sales_sum = F.sum("total_sales_amount")
    channel_window = Window.partitionBy("sales_channel_id").orderBy("transaction_date")
    mtd_window = Window.partitionBy(
        "sales_channel_id", trunc("transaction_date", "month")
    ).orderBy("transaction_date")
    return daily_sales.select(
        *group_cols,
        "transaction_count",
        "customer_count",
        "total_sales_amount",
        sales_sum.over(channel_window.rowsBetween(-6, 0)).alias("amount_7d"),
        sales_sum.over(channel_window.rowsBetween(-27, 0)).alias("amount_28d"),
        sales_sum.over(mtd_window).alias("amount_mtd"),
    )


def group_growth(
    fact: DataFrame, articles: DataFrame, month_range: RetainedMonthRange
) -> DataFrame:
    """Compute each product group's sales, share of total, and MoM and YoY growth for every month in `month_range`."""
    by_article = fact.groupBy(
        month_number("transaction_date").alias("month"), "article_id"
    ).agg(*sales_aggregates())
    enriched = by_article.join(
        articles.select("article_id", "product_group_name"), "article_id", "left"
    )
    sales = checkpoint(
        enriched.groupBy("month", "product_group_name").agg(*sales_rollup_aggregates())
    )
    month_spine = (
        sales.select("product_group_name")
        .distinct()
        .withColumn("month", month_range.each_month())
    )
    monthly_sales = (
        sales.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("month", "product_group_name")
        .agg(*sales_rollup_aggregates())
        .fillna(0, ["total_sales_amount"])
    )
    amount = col("total_sales_amount")
    month_totals = sales.groupBy("month").agg(F.sum(amount).alias("month_amount"))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return try_divide(numerator.cast("double"), denominator.cast("double"))

    def compute_growth(lag_months: int) -> Column:
        prev_amount = lag(amount, lag_months).over(
            Window.partitionBy("product_group_name").orderBy("month")
        )
        return safe_divide(amount - prev_amount, F.abs(prev_amount))

    return monthly_sales.join(month_totals, "month", "left").select(
        month_key(month_start(col("month"))).alias("transaction_ym"),
        "product_group_name",
        amount,
        safe_divide(amount, col("month_amount")).alias("month_share"),
        compute_growth(1).alias("growth_on_month"),
        compute_growth(12).alias("growth_on_year"),
    )


def change_bridge(
    fact: DataFrame, articles: DataFrame, month_range: RetainedMonthRange
) -> DataFrame:
    """Decompose each product group's monthly YoY sales change into additive gained, lost, volume and price effects.

    Articles sold in only one of the two months count as gained or lost. For the rest, the volume effect is the change
    in units at the prior-year average price, rounded to cents per article, and the price effect is the remainder.
    Both months must be within `month_range`.
    """
    month, is_current = col("month"), col("later")
    sales = fact.groupBy(
        month_number("transaction_date").alias("month"), "article_id"
    ).agg(*sales_aggregates())
    sales_by_period = sales.withColumn("later", explode(lit([True, False])))
    measures = (
        ("pieces", "transaction_count", "dec(14)"),
        ("amount", "total_sales_amount", "dec(22,2)"),
    )
    period_aggs = [
        F.sum(when(in_period, col(source_col)).otherwise(0))
        .cast(data_type)
        .alias(f"{name}_{period}")
        for period, in_period in (("before", ~is_current), ("now", is_current))
        for name, source_col, data_type in measures
    ]
    yoy_sales = (
        sales_by_period.withColumn(
            "month", when(is_current, month).otherwise(month + 12)
        )
        .filter(month.between(month_range.first_month + 12, month_range.last_month))
        .groupBy("month", "article_id")
        .agg(*period_aggs)
        .join(articles.select("article_id", "product_group_name"), "article_id", "left")
    )
    prev_amount, curr_amount, prev_qty, curr_qty = map(
        col, ("amount_before", "amount_now", "pieces_before", "pieces_now")
    )
    is_gained, is_lost = prev_qty == 0, curr_qty == 0
    # Decimal division would cause double rounding. Truncating to three decimal places preserves the rounded cents.
    thousandths = integer_divide(
        (prev_amount * (curr_qty - prev_qty)).cast("dec(32,2)") * 1000, prev_qty
    )
    volume_effect = F.round(thousandths * Decimal("0.001"), 2)

    def sum_if(condition: Column, amount: Column) -> Column:
        return total_amount(when(condition, amount).otherwise(0))

    return yoy_sales.groupBy(
        month_key(month_start(month)).alias("transaction_ym"), "product_group_name"
    ).agg(
        total_amount(prev_amount).alias("previous_amount"),
        total_amount(curr_amount).alias("total_sales_amount"),
        sum_if(is_gained, curr_amount).alias("gained_effect"),
        sum_if(is_lost, -prev_amount).alias("lost_effect"),
        sum_if(~is_gained & ~is_lost, volume_effect).alias("volume_effect"),
        sum_if(~is_gained & ~is_lost, curr_amount - prev_amount - volume_effect).alias(
            "price_effect"
        ),
    )


def hierarchy_rollup(fact: DataFrame, articles: DataFrame) -> DataFrame:
    """Roll up monthly sales to each product hierarchy `depth` (0 is the grand total), with exact distinct counts.

    A plain rollup with two distinct counts would shuffle every row fifteen times. Article counts are additive because
    each article has one hierarchy path. Each customer's paths are sorted, and the customer is counted only from the
    depth at which a path diverges from the previous one. Both produce small additive aggregates to roll up.
    """
    leaf_cols = ["transaction_ym", *HIERARCHY_COLUMNS]
    transactions = materialize(
        fact.select("transaction_ym", "customer_id", "article_id", "price_amount")
    )
    sales = (
        transactions.groupBy("transaction_ym", "article_id")
        .agg(*sales_aggregates())
        .join(articles.select("article_id", *HIERARCHY_COLUMNS), "article_id", "left")
        .groupBy(*leaf_cols)
        .agg(
            *sales_rollup_aggregates(),
            count("*").alias("article_count"),
            lit(0).alias("from_depth"),
        )
    )
    encoded = KeyEncoding.of(transactions, "customer_id").encode(
        transactions.drop("price_amount")
    )
    enriched = enrich_articles(encoded, articles, HIERARCHY_COLUMNS)
    prev_path = lag(struct(*HIERARCHY_COLUMNS)).over(
        Window.partitionBy("transaction_ym", "customer_id").orderBy(*HIERARCHY_COLUMNS)
    )
    depth_cases = " ".join(
        f"WHEN NOT {name} <=> previous.{name} THEN {depth}"
        for depth, name in enumerate(HIERARCHY_COLUMNS, 1)
    )
    buyer_counts = (
        enriched.select("customer_id", *leaf_cols)
        .distinct()
        .withColumn("previous", prev_path)
        .groupBy(
            *leaf_cols,
            expr(f"CASE WHEN previous IS NULL THEN 0 {depth_cases} END AS from_depth"),
        )
        .agg(count("*").alias("customer_count"))
    )
    level_cols = [
        expr(f"IF(depth >= {depth}, {name}, NULL) AS {name}")
        for depth, name in enumerate(HIERARCHY_COLUMNS, 1)
    ]
    count_aggs = [
        F.sum(name).alias(name)
        for name in ("transaction_count", "customer_count", "article_count")
    ]
    return (
        sales.unionByName(buyer_counts, allowMissingColumns=True)
        .withColumn(
            "depth", explode(sequence("from_depth", lit(len(HIERARCHY_COLUMNS))))
        )
        .groupBy("transaction_ym", "depth", *level_cols)
        .agg(
            *count_aggs, total_amount("total_sales_amount").alias("total_sales_amount")
        )
    )


def segment_cube(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Cube yearly sales by age band, status and channel; `total_mask` bits 4, 2 and 1 mark those rolled up.

    Each customer has one age band and one status, so only cross-channel totals could double-count. Flagging each
    customer's first channel makes those additive too, so the cube runs over a small pre-aggregated input.
    """
    year_col = "transaction_year"
    segment_cols = ["age_band", "club_member_status", "sales_channel_id"]
    age = col("age")
    is_first = (
        row_number().over(
            Window.partitionBy("customer_id", year_col).orderBy("sales_channel_id")
        )
        == 1
    )
    segment_totals = (
        fact.groupBy("customer_id", year_col, "sales_channel_id")
        .agg(*sales_aggregates())
        .join(
            customers.select("customer_id", "age", "club_member_status"),
            "customer_id",
            "left",
        )
        .withColumns(
            {
                "age_band": when(age.between(*VALID_AGE_RANGE), age - age % 10),
                "is_first": is_first,
            }
        )
        .groupBy(year_col, *segment_cols)
        .agg(
            *sales_rollup_aggregates(),
            count("*").alias("in_channel"),
            count_if("is_first").alias("in_any"),
        )
    )
    buyer_count = when(grouping("sales_channel_id") == 1, F.sum("in_any")).otherwise(
        F.sum("in_channel")
    )
    return (
        segment_totals.cube(year_col, *segment_cols)
        .agg(
            grouping_id().cast("int").alias("total_mask"),
            buyer_count.alias("customer_count"),
            *sales_rollup_aggregates(),
        )
        .filter(isnotnull(year_col))
        .select(
            year_col,
            "total_mask",
            *segment_cols,
            "transaction_count",
            "customer_count",
            "total_sales_amount",
        )
    )


def sales_by_status(
    fact: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by membership status and newsletter setting as of the start of each purchase date.

    Purchases and updates are each reduced to one row per customer and day, then unioned into a timeline on which
    the last known setting is forward-filled. This avoids joining each purchase to all of that customer's updates.
    """
    setting = struct(*STATUS_COLUMNS).alias("setting")
    effective_date = expr(
        "date_add(date(changed_at), int(changed_at > CAST(date(changed_at) AS TIMESTAMP_NTZ)))"
    )
    changes = (
        customer_amendments(updates)
        .filter(isnotnull("changed_at"))
        .withColumn("day", effective_date)
    )
    latest = top_n_per_group(
        changes,
        ["customer_id", "day"],
        [desc("changed_at"), desc("update_ord")],
        1,
        "place",
    )
    timeline = (
        fact.groupBy("customer_id", col("transaction_date").alias("day"))
        .agg(*sales_aggregates())
        .unionByName(
            latest.select("customer_id", "day", setting), allowMissingColumns=True
        )
        .unionByName(customers.select("customer_id", setting), allowMissingColumns=True)
    )
    is_purchase = isnotnull("transaction_count")
    fill_window = (
        Window.partitionBy("customer_id")
        .orderBy("day", is_purchase)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "setting", last("setting", ignorenulls=True).over(fill_window)
        )
        .filter(is_purchase)
        .select("*", "setting.*")
        .groupBy(month_key("day").alias("transaction_ym"), *STATUS_COLUMNS)
        .agg(*sales_rollup_aggregates(), customer_count())
        .select(
            "transaction_ym",
            *STATUS_COLUMNS,
            "transaction_count",
            "customer_count",
            "total_sales_amount",
        )
    )


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily sales per channel, with rolling and month-to-date totals."""
    model = open_model(spark, folder)
    return daily_trend(model.fact, model.kept)


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales per product group, with share of total and month-over-month and year-over-year growth."""
    model = open_model(spark, folder)
    return group_growth(model.fact, model.articles, model.kept)


def sales_change_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each product group's year-over-year sales change to gained and lost articles, volume and price."""
    model = open_model(spark, folder)
    return change_bridge(model.fact, model.articles, model.kept)


def product_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales at every product hierarchy level, with exact distinct customer and article counts."""
    model = open_model(spark, folder)
    return hierarchy_rollup(model.fact, model.articles)


def customer_segment_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly sales by age band, membership status and channel, with all subtotals."""
    model = open_model(spark, folder)
    return segment_cube(model.fact, model.customers)


def sales_by_status_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales by customers' membership status and newsletter setting as of the purchase date."""
    model = open_model(spark, folder)
    return sales_by_status(
        model.fact, model.customers, read_extract(spark, folder, "customer_updates")
    )
