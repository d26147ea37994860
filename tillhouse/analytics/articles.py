"""Article performance analytics: best sellers, ABC classification, markdowns and product families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from tillhouse.functions import (
    ascii_lower,
    month_key,
    month_number,
    month_start,
    total_amount,
    week_start,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.running import (
    rows_before,
    with_running_aggregates,
    sum_after,
    sum_before,
)
from tillhouse.plans.marts import sales_aggregates
from tillhouse.plans.model import open_model
from tillhouse.scratch import checkpoint, materialize

# Cumulative sales percentages. An article gets the first class whose threshold higher-ranked articles have not reached.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def best_sellers(fact: DataFrame, articles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N articles per month and product group, with their prior-month rank even if outside the top N."""
    monthly_sales = (
        fact.groupBy(month_number("transaction_date").alias("month"), "article_id")
        .agg(*sales_aggregates())
        .join(
            articles.select("article_id", "product_group_name", "prod_name"),
            "article_id",
            "left",
        )
    )
    order_by = [-col("total_sales_amount"), -col("transaction_count"), "article_id"]
    ranked = with_running_aggregates(
        monthly_sales, order_by, ["month", "product_group_name"], better=rows_before()
    )
    prev_month_window = (
        Window.partitionBy("article_id").orderBy("month").rangeBetween(-1, -1)
    )
    return (
        ranked.withColumn("sales_rank", (col("better") + 1).cast("int"))
        .withColumn("previous_rank", F.max("sales_rank").over(prev_month_window))
        .filter(col("sales_rank") <= top_n)
        .select(
            month_key(month_start(col("month"))).alias("transaction_ym"),
            "product_group_name",
            "sales_rank",
            "article_id",
            "prod_name",
            "transaction_count",
            "total_sales_amount",
            "previous_rank",
        )
    )


def abc_classes(fact: DataFrame, articles: DataFrame) -> DataFrame:
    """Rank articles by sales and classify them as A, B or C by cumulative share, or N if sales are not positive."""
    amount = col("total_sales_amount")
    zero_sales = articles.select("article_id", lit(0).alias("price_amount"))
    by_article = (
        fact.select("article_id", "price_amount")
        .unionByName(zero_sales)
        .groupBy("article_id")
    )
    positive_amount = when(amount > 0, amount)
    ranked = with_running_aggregates(
        by_article.agg(total_amount().alias("total_sales_amount")),
        [-amount, "article_id"],
        better=rows_before(),
        before=sum_before(positive_amount),
        after=sum_after(positive_amount),
    )
    preceding_sum = col("before")
    total = preceding_sum + amount + col("after")
    class_cases = [
        when(preceding_sum * 100 < total * percent, label)
        for label, percent in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "article_id",
        amount,
        when(amount > 0, col("better") + 1).alias("sales_rank"),
        try_divide(
            (preceding_sum + positive_amount).cast("double"), total.cast("double")
        ).alias("cumulative_share"),
        coalesce(when(amount <= 0, "N"), *class_cases, lit("C")).alias("abc_class"),
    )


def weekly_markdowns(fact: DataFrame) -> DataFrame:
    """Compute each article's weekly modal price and its markdown from the running maximum of that price."""
    price_counts = (
        fact.filter("price_amount > 0")
        .groupBy(
            "article_id",
            week_start("transaction_date").alias("week_start"),
            "price_amount",
        )
        .count()
    )
    weekly_prices = price_counts.groupBy("article_id", "week_start").agg(
        F.sum("count").alias("transaction_count"),
        F.max(struct("count", "price_amount"))
        .getField("price_amount")
        .alias("usual_amount"),
    )
    article_window = Window.partitionBy("article_id").orderBy("week_start")
    return weekly_prices.withColumn(
        "full_amount", F.max("usual_amount").over(article_window)
    ).withColumns(
        {
            "markdown": expr(
                "double(full_amount - usual_amount) / double(full_amount)"
            ),
            "weeks_on_sale": (
                datediff("week_start", F.min("week_start").over(article_window)) / 7
            ).cast("int"),
        }
    )


def article_families(articles: DataFrame) -> DataFrame:
    """Group articles into connected components by shared product code, or shared name and type.

    Articles with the same code collapse into one node, and nodes that share a name connect to one representative.
    The graph therefore has at most one edge per article, regardless of skew in codes or names.
    """
    node = coalesce(
        concat(lit("code "), "product_code"), concat(lit("article "), "article_id")
    )
    keys = ["prod_name", "product_type_name"]
    members = checkpoint(
        articles.select(
            "article_id",
            "product_code",
            node.alias("node"),
            *(ascii_lower(k).alias(k) for k in keys),
        )
    )
    representatives = (
        members.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
    )
    edges = join_lookup(
        members, representatives.filter("b != last"), keys, "inner"
    ).selectExpr("node AS a", "b")
    assignments = materialize(
        join_lookup(members, connected_components(edges), "node").selectExpr(
            "article_id", "product_code", "coalesce(component, node) AS family"
        )
    )
    family_stats = assignments.groupBy("family").agg(
        F.min("article_id").alias("family_id"),
        count("*").alias("family_size"),
        count_distinct("product_code").alias("product_count"),
    )
    return join_lookup(assignments, family_stats, "family").drop(
        "family", "product_code"
    )


def top_articles_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling articles per product group and month, with their prior-month rank."""
    model = open_model(spark, folder)
    return best_sellers(model.fact, model.articles)


def article_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ABC classification of all articles by cumulative sales share, including those with no sales."""
    model = open_model(spark, folder)
    return abc_classes(model.fact, model.articles)


def article_markdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's weekly price and markdown, derived from transactions because there is no price list."""
    return weekly_markdowns(open_model(spark, folder).fact)


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group colour variants, and reissues sold under other product codes, into product families."""
    return article_families(open_model(spark, folder).articles)
