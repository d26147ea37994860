"""Demand forecasting and price elasticity per product group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    lag,
    least,
    lit,
    ln,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillhouse.functions import week_start
from tillhouse.operators.joins import enrich_articles
from tillhouse.operators.months import RetainedMonthRange
from tillhouse.plans.model import open_model
from tillhouse.scratch import checkpoint

_BASELINE_DAYS = 28
# 52 weeks, so that weekdays line up.
_SEASONAL_LAG_DAYS = 364
# Additive smoothing for the numerator and denominator, which keeps ratios close to 1 when sales are sparse.
_PRIOR_UNITS = 100
_MIN_VARIANCE = 1e-12


def forecast_demand(
    fact: DataFrame,
    articles: DataFrame,
    month_range: RetainedMonthRange,
    horizon: int = 28,
) -> DataFrame:
    """Forecast each group's units sold for the last `horizon` days from earlier data, alongside the actuals.

    The forecast is the product of the group's recent daily average, its seasonal factor from a year earlier and a
    weekday factor based on all sales. The seasonal factor is omitted with less than a year of history.
    """
    if not 0 < horizon <= _SEASONAL_LAG_DAYS - _BASELINE_DAYS // 2:
        raise ValueError(
            f"Cannot forecast {horizon} days ahead from the same season a year earlier."
        )
    day, days_ahead = col("day"), col("ahead")
    history_days = datediff(month_range.end, month_range.start) + 1 - horizon
    # Day 0 is the last day of history, so the forecast days are 1, 2, ...
    daily_sales = checkpoint(
        enrich_articles(
            fact.select("transaction_date", "article_id"),
            articles,
            ["product_group_name"],
        )
        .groupBy(
            "product_group_name",
            (datediff("transaction_date", month_range.end) + horizon).alias("day"),
        )
        .count()
    )
    units_by_weekday = dict(
        daily_sales.filter(day <= 0).groupBy(pmod(day, 7)).sum("count").collect()
    )
    smoothed_units = [
        units_by_weekday.get(weekday, 0) + _PRIOR_UNITS for weekday in range(7)
    ]
    weekday_factor = get(
        lit([7 * units / sum(smoothed_units) for units in smoothed_units]),
        days_ahead % 7,
    )

    def sum_units(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    def sum_trailing_units(last_day: Column | int) -> Column:
        return sum_units(day.between(last_day - _BASELINE_DAYS + 1, last_day))

    baseline = try_divide(
        sum_trailing_units(0), least(history_days, lit(_BASELINE_DAYS))
    )
    last_year_ratio = (
        sum_trailing_units(days_ahead - _SEASONAL_LAG_DAYS + _BASELINE_DAYS // 2)
        + _PRIOR_UNITS
    ) / (sum_trailing_units(-_SEASONAL_LAG_DAYS) + _PRIOR_UNITS)
    seasonal_factor = when(
        history_days >= _SEASONAL_LAG_DAYS + _BASELINE_DAYS, last_year_ratio
    ).otherwise(1.0)
    return (
        daily_sales.withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .groupBy("product_group_name", "ahead")
        .agg(
            sum_units(day == days_ahead).alias("actual_count"),
            (baseline * seasonal_factor * weekday_factor).alias("forecast_count"),
            F.min(day).alias("first_day"),
        )
        .filter("first_day <= 0")
        .withColumn("transaction_date", date_add(month_range.end, days_ahead - horizon))
        .select(
            "product_group_name", "transaction_date", "actual_count", "forecast_count"
        )
    )


def estimate_price_elasticities(
    fact: DataFrame, articles: DataFrame, min_observations: int = 30
) -> DataFrame:
    """Per group, fit an OLS regression of articles' week-over-week log change in units on log change in mean price."""
    article_window = Window.partitionBy("article_id").orderBy("week")

    def log_change(col_name: str) -> Column:
        return ln(col(col_name) / lag(col_name).over(article_window))

    weekly_changes = (
        fact.filter("price_amount > 0")
        .groupBy("article_id", week_start("transaction_date").alias("week"))
        .agg(
            count("*").alias("quantity"),
            (F.sum("price_amount").cast("double") / count("*")).alias("price"),
        )
        .withColumns(
            {
                "x": log_change("price"),
                "y": log_change("quantity"),
                "gap": datediff("week", lag("week").over(article_window)),
            }
        )
        .filter("gap = 7")
    )
    has_price_variance = var_pop("x") >= _MIN_VARIANCE
    return (
        weekly_changes.join(
            articles.select("article_id", "product_group_name"), "article_id", "left"
        )
        .groupBy("product_group_name")
        .agg(
            count("*").alias("observation_count"),
            when(has_price_variance, regr_slope("y", "x")).alias("elasticity"),
            when(has_price_variance, regr_intercept("y", "x")).alias("intercept"),
        )
        .filter(col("observation_count") >= min_observations)
    )


def forecast_group_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily units sold per product group for the last four weeks, using only earlier data."""
    model = open_model(spark, folder)
    return forecast_demand(model.fact, model.articles, model.kept)


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of weekly article sales for each product group."""
    model = open_model(spark, folder)
    return estimate_price_elasticities(model.fact, model.articles)
