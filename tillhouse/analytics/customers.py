"""Customer analytics: RFM scores, cohort retention, channel transitions and lifetime profiles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    first,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.functions import month_key, month_number, month_start, total_amount
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.operators.joins import enrich_articles
from tillhouse.operators.months import RetainedMonthRange
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.plans.marts import sales_aggregates, sales_rollup_aggregates
from tillhouse.plans.model import open_model
from tillhouse.scratch import checkpoint

SCORE_LEVELS = 5


def compute_rfm_metrics(fact: DataFrame, month_range: RetainedMonthRange) -> DataFrame:
    """Compute `recency_days` (as of the end of `month_range`), `basket_count` and `total_sales_amount` per buyer."""
    return fact.groupBy("customer_id").agg(
        datediff(month_range.end, F.max("transaction_date")).alias("recency_days"),
        count_distinct("transaction_date").alias("basket_count"),
        total_amount().alias("total_sales_amount"),
    )


def rfm_scores(fact: DataFrame, month_range: RetainedMonthRange) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the fraction of customers with a strictly worse value, so ties score equally.

    At least a fifth of customers rank lower if and only if a value exceeds the first quintile. Twelve cut points
    therefore determine all scores, which avoids joining a ranking back to the customers.
    """
    customers = checkpoint(compute_rfm_metrics(fact, month_range))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("basket_count"),
        "spend_score": col("total_sales_amount"),
    }
    values = customers.select(
        *(metric.cast(AMOUNT_TYPE).alias(name) for name, metric in metrics.items())
    )
    fractions = {
        f"cut_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    quintiles = exact_quantiles(
        values.unpivot([], list(metrics), "score", "merit"),
        "merit",
        ["score"],
        **fractions,
    )
    cut_points = {
        row.score: [row[name] for name in fractions] for row in quintiles.collect()
    }

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > cut_point).cast("int")
                for cut_point in cut_points.get(name, [])
            ),
            lit(1),
        )

    return customers.withColumns({name: compute_score(name) for name in metrics})


def cohorts(fact: DataFrame, month_range: RetainedMonthRange) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by month of first purchase."""
    month = col("month")
    activity = (
        fact.groupBy("customer_id", month_number("transaction_date").alias("month"))
        .agg(total_amount().alias("amount"))
        .withColumn("cohort", F.min(month).over(Window.partitionBy("customer_id")))
        .groupBy("cohort", (month - col("cohort")).alias("active_at"))
        .agg(count("*").alias("customers"), total_amount("amount").alias("amount"))
    )
    # Fill gaps by exploding each active month over the inactive months that follow it.
    cohort_window = Window.partitionBy("cohort").orderBy("active_at")
    next_active = coalesce(
        lead("active_at").over(cohort_window),
        month_range.last_month + 1 - col("cohort"),
    )
    cohort_months = activity.withColumns(
        {
            "cohort_ym": month_key(month_start(col("cohort"))),
            "cohort_size": first("customers").over(cohort_window),
            "cumulative_amount": F.sum("amount").over(cohort_window),
            "until": next_active - 1,
        }
    ).withColumn("months_since", explode(sequence("active_at", "until")))
    return cohort_months.selectExpr(
        "cohort_ym",
        "months_since",
        "cohort_size",
        "IF(months_since = active_at, customers, 0) AS active_customers",
        "IF(months_since = active_at, customers, 0) / cohort_size AS retention",
        "IF(months_since = active_at, amount, 0) AS total_sales_amount",
        "cumulative_amount",
    )


def channel_transitions(fact: DataFrame, month_range: RetainedMonthRange) -> DataFrame:
    """Count customers per month by previous and current state: shop, online, both, other, idle or new.

    To avoid a row per customer per idle month, customers are pre-aggregated by transition and next active month.
    Only that small result is exploded over the months in between.
    """
    in_shop, online = (
        bool_or(col("sales_channel_id").eqNullSafe(channel)) for channel in (1, 2)
    )
    state = (
        when(in_shop & online, "both")
        .when(in_shop, "shop")
        .when(online, "online")
        .otherwise("other")
    )
    month = col("month")
    window = Window.partitionBy("customer_id").orderBy("month")
    prev_active = lag(month).over(window)
    prev_state = lag("state").over(window)
    from_state = (
        when(isnull(prev_active), "new")
        .when(prev_active < month - 1, "idle")
        .otherwise(prev_state)
    )
    transitions = (
        fact.groupBy("customer_id", month_number("transaction_date").alias("month"))
        .agg(state.alias("state"), total_amount().alias("amount"))
        .withColumns(
            {
                "before": from_state,
                "next_active": lead(month, 1, month_range.last_month + 1).over(window),
            }
        )
        .groupBy("month", "before", "state", "next_active")
        .agg(count("*").alias("customers"), total_amount("amount").alias("amount"))
        .withColumn("months_on", expr("explode(sequence(0, next_active - month - 1))"))
    )
    return transitions.groupBy(
        month_key(month_start(month + col("months_on"))).alias("transaction_ym"),
        expr(
            "CASE months_on WHEN 0 THEN before WHEN 1 THEN state ELSE 'idle' END AS from_state"
        ),
        expr("IF(months_on = 0, state, 'idle') AS to_state"),
    ).agg(
        F.sum("customers").alias("customer_count"),
        total_amount(expr("IF(months_on = 0, amount, 0)")).alias("total_sales_amount"),
    )


def purchase_profiles(
    fact: DataFrame, articles: DataFrame, customers: DataFrame
) -> DataFrame:
    """Profile each customer in the dimension or fact: activity, spend, median purchase gap and top product group."""
    day = col("transaction_date")
    # The collected array is bounded because a customer has at most one gap per calendar day.
    sorted_gaps = sort_array(collect_list("gap"))
    activity = (
        fact.groupBy("customer_id", day)
        .agg(*sales_aggregates())
        .withColumn(
            "gap",
            datediff(
                day, lag(day).over(Window.partitionBy("customer_id").orderBy(day))
            ),
        )
        .groupBy("customer_id")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            count("*").alias("basket_count"),
            *sales_rollup_aggregates(),
            get(sorted_gaps, shiftright(size(sorted_gaps) - 1, 1)).alias(
                "median_gap_days"
            ),
        )
    )
    customer_articles = fact.groupBy("customer_id", "article_id").agg(
        count("*").alias("lines"), (F.min(day) < F.max(day)).alias("again")
    )
    group_sort_key = when(
        isnotnull("product_group_name"), struct(-col("lines"), "product_group_name")
    )
    preferences = (
        enrich_articles(customer_articles, articles, ["product_group_name"], probe=fact)
        .groupBy("customer_id", "product_group_name")
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("articles"),
            count_if("again").alias("again"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("articles").alias("article_count"),
            F.sum("again").alias("rebought_articles"),
            F.min(group_sort_key)
            .getField("product_group_name")
            .alias("favourite_group"),
        )
    )
    totals = [
        "transaction_count",
        "basket_count",
        "article_count",
        "rebought_articles",
        "total_sales_amount",
    ]
    return (
        activity.join(preferences, "customer_id")
        .join(
            customers.select("customer_id", lit(True).alias("in_dimension")),
            "customer_id",
            "full",
        )
        .fillna({"in_dimension": False, **dict.fromkeys(totals, 0)})
        .select(
            "customer_id",
            "in_dimension",
            "first_date",
            "last_date",
            *totals,
            "median_gap_days",
            "favourite_group",
        )
    )


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer with purchases from 1 to 5 on recency, frequency and spend."""
    model = open_model(spark, folder)
    return rfm_scores(model.fact, model.kept)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and spend for each first-purchase cohort."""
    model = open_model(spark, folder)
    return cohorts(model.fact, model.kept)


def customer_flow_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly channel transition counts, including new, reactivated and lapsed customers."""
    model = open_model(spark, folder)
    return channel_transitions(model.fact, model.kept)


def customer_purchase_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one lifetime profile per customer: activity, spend, median purchase gap and favourite product group."""
    model = open_model(spark, folder)
    return purchase_profiles(model.fact, model.articles, model.customers)
