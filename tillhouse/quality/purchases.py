"""Data quality audits of accepted purchase lines: date gaps, late arrivals, duplicates and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    last_day,
    trunc,
    when,
)

from tillhouse.functions import month_key, total_amount
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.months import get_date_bounds
from tillhouse.operators.quantiles import MEDIAN, exact_quantiles
from tillhouse.operators.running import max_before, with_running_aggregates_by_ordinal
from tillhouse.plans.cleaning import clean_lines
from tillhouse.plans.model import open_model
from tillhouse.plans.star import with_fact_columns
from tillhouse.scratch import checkpoint, materialize
from tillhouse.sources.extracts import read_purchases


def compute_month_coverage(staged: DataFrame) -> DataFrame:
    """Return row count, amount and trading days for each month in the staged range. Boundary months are not `kept`."""
    daily_aggs = count("*").alias("rows"), total_amount().alias("amount")
    daily_totals = (
        with_fact_columns(staged).groupBy("transaction_date").agg(*daily_aggs)
    )
    monthly_totals = checkpoint(
        daily_totals.groupBy(trunc("transaction_date", "month").alias("month")).agg(
            F.sum("rows").alias("staged_rows"),
            total_amount("amount").alias("staged_amount"),
            count("*").cast("int").alias("days_with_sales"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    calendar = (
        get_date_bounds(monthly_totals, "month")
        .withColumn(
            "step",
            expr(
                "explode(sequence(0, int(round(months_between(max_date, min_date)))))"
            ),
        )
        .withColumn("month", add_months("min_date", "step"))
    )
    return (
        calendar.join(monthly_totals, "month", "left")
        .fillna(0, ["staged_rows", "staged_amount", "days_with_sales"])
        .select(
            month_key("month").alias("transaction_ym"),
            "staged_rows",
            "staged_amount",
            "days_with_sales",
            expr("day(last_day(month)) - days_with_sales AS days_without_sales"),
            "first_date",
            "last_date",
            expr("month > min_date AND month < max_date AS kept"),
        )
    )


def compute_arrival_lag(staged: DataFrame) -> DataFrame:
    """Summarize late arrivals by month, comparing each line with the latest date seen before it in `src_ord` order."""
    dates = materialize(staged.select("src_ord", "t_dat"))
    arrivals = with_running_aggregates_by_ordinal(
        dates, "src_ord", seen=max_before("t_dat")
    )
    days_late = datediff(greatest("seen", "t_dat"), "t_dat")
    return arrivals.groupBy(month_key("t_dat").alias("transaction_ym")).agg(
        count("*").alias("line_count"),
        count_if(days_late > 0).alias("late_count"),
        count_if(days_late > 7).alias("over_week_count"),
        count_if(col("seen") > last_day("t_dat")).alias("after_close_count"),
        F.max(days_late).alias("max_days_late"),
    )


def find_duplicate_lines(fact: DataFrame) -> DataFrame:
    """Return each group of duplicate fact rows with its `quantity` and the amount deduplication would remove."""
    line_cols = [
        "transaction_date",
        "customer_id",
        "article_id",
        "price",
        "sales_channel_id",
    ]
    duplicates = (
        fact.groupBy(*line_cols, "price_amount")
        .agg(count("*").alias("quantity"))
        .filter("quantity > 1")
    )
    surplus_amount = col("price_amount") * (col("quantity") - 1).cast("decimal(19,0)")
    return duplicates.select(
        *line_cols, "quantity", surplus_amount.cast(AMOUNT_TYPE).alias("surplus_amount")
    )


def find_price_outliers(
    fact: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Return fact rows whose price is non-positive, or more than `factor` times above or below the article's median.

    The median is computed over positive prices and used only for articles with at least `min_sales` of them.
    """
    amount = col("price_amount")
    median = col("median_amount")
    medians = exact_quantiles(
        fact.filter(amount > 0), "price_amount", ["article_id"], median_amount=MEDIAN
    )
    reliable_medians = medians.filter(col("value_count") >= min_sales).drop(
        "value_count"
    )
    too_high = amount > median * factor
    too_low = amount * factor < median
    outlier_type = (
        when(amount <= 0, "not_positive")
        .when(too_high, "high")
        .when(too_low, "low")
        .alias("problem")
    )
    return (
        join_lookup(fact, reliable_medians, "article_id")
        .select(
            "transaction_date",
            "customer_id",
            "article_id",
            "sales_channel_id",
            amount,
            median,
            outlier_type,
        )
        .dropna(subset=["problem"])
    )


def boundary_month_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the monthly completeness of staged purchases and what trimming the first and last months removes."""
    return compute_month_coverage(open_model(spark, folder).staged_lines)


def late_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the arrival lag of purchase lines, which indicates how long a month must stay open for late data."""
    return compute_arrival_lag(clean_lines(read_purchases(spark, folder)))


def repeated_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts of duplicate purchase lines, which may be multi-unit purchases or data loaded twice."""
    return find_duplicate_lines(open_model(spark, folder).fact)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Report purchase lines whose price is non-positive or far from the article's median. Loads do no range check."""
    return find_price_outliers(open_model(spark, folder).fact)
