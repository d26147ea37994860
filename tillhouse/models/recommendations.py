"""Recommend the articles each customer is likely to buy next.

Fashion trends change within weeks while customer preferences are stable, so the two are modelled separately: section
affinity from a customer's full history, and article popularity within each section from recent buyers. An article's
score is the product of the two. Customers are never cross joined with articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    datediff,
    desc,
    explode,
    expr,
    flatten,
    get,
    isnull,
    lit,
    nullif,
    sequence,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import LookupTable, join_lookup
from tillhouse.operators.keys import SkewedKeys, KeyEncoding
from tillhouse.operators.rows import top_n_per_group, union_all
from tillhouse.operators.running import max_before, rows_before, with_running_aggregates
from tillhouse.plans.model import open_model
from tillhouse.scratch import materialize, temporary_tables

HOLDOUT_DAYS = 28
_HALF_LIFE_DAYS = 14
_OVERALL = "overall"


def recommend(history: DataFrame, articles: DataFrame, top_n: int = 12) -> DataFrame:
    """Return each customer's `top_n` highest-scoring unpurchased articles, with `rec_rank` and `score`.

    `history` has `customer_id`, `article_id` and `days_ago` for each purchase; only articles in it are candidates. If
    a customer's sections yield too few, the list is padded with overall best sellers, which get negative scores.
    Scores decrease down each ranking, so only its first `top_n` unpurchased articles can qualify, and the score of
    the last one is a lower bound for pruning candidates from the other rankings.
    """
    with temporary_tables(history.sparkSession) as store:
        purchases = store(
            history.select("customer_id", "article_id", "days_ago").dropna(
                subset="customer_id"
            )
        )
        encoding = KeyEncoding.of(purchases, "customer_id")
        recency = F.min("days_ago").alias("days_ago")
        latest_purchases = store(
            encoding.encode(purchases).groupBy("customer_id", "article_id").agg(recency)
        )
        rankings = LookupTable.of(
            _build_popularity_rankings(latest_purchases, articles), store
        )
        summaries = materialize(
            _summarize_customer_rankings(latest_purchases, rankings, top_n)
        )
        max_ranks = summaries.groupBy("chart").agg(
            F.max(array_max("unowned")).alias("reach")
        )
        truncated = join_lookup(rankings.rows, max_ranks, "chart", "inner").filter(
            "place <= reach"
        )
        top_articles = LookupTable.of(
            truncated.select("chart", "place", "article_id", "appeal"), materialize
        )

    customer_window = Window.partitionBy("customer_id")
    join_keys = ["chart", "place"]
    score = when(col("chart") == _OVERALL, -1.0 - col("place")).otherwise(
        col("taste") * col("appeal")
    )
    candidates = (
        join_lookup(
            summaries.withColumn("place", get("unowned", top_n - 1)),
            top_articles,
            join_keys,
        )
        .withColumn("taste", col("bought") / F.max("bought").over(customer_window))
        .withColumn("to_beat", F.max(score).over(customer_window))
        .select(
            "customer_id",
            "chart",
            "taste",
            "to_beat",
            explode("unowned").alias("place"),
        )
    )
    scored = (
        join_lookup(candidates, top_articles, join_keys, "inner")
        .filter(isnull("to_beat") | (score >= col("to_beat")))
        .groupBy("customer_id", "article_id")
        .agg(F.max(score).alias("score"))
    )
    recommendations = top_n_per_group(
        scored, ["customer_id"], [desc("score"), "article_id"], top_n, "rec_rank"
    )
    return encoding.decode(
        recommendations.select("customer_id", "rec_rank", "article_id", "score")
    )


def _build_popularity_rankings(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Rank sold articles by time-decayed demand, both within their section and overall.

    Each row has the ranking name (`chart`), rank (`place`), share of demand (`appeal`) and ranking size (`length`).
    """
    section = concat_ws(" ", lit("section"), nullif("section_name", lit("")))
    entries = materialize(
        purchases.groupBy("article_id")
        .agg(
            _deterministic_sum(
                F.pow(lit(0.5), col("days_ago") / _HALF_LIFE_DAYS)
            ).alias("demand")
        )
        .join(articles.select("article_id", "section_name"), "article_id", "left")
        .select(
            "article_id",
            "demand",
            explode(array(section, lit(_OVERALL))).alias("chart"),
        )
    )
    totals = entries.groupBy("chart").agg(
        _deterministic_sum(col("demand")).alias("total"), count("*").alias("length")
    )
    ranked = with_running_aggregates(
        entries, [-col("demand"), "article_id"], ["chart"], place=rows_before()
    )
    demand_share = zeroifnull(try_divide("demand", "total")).alias("appeal")
    rankings = join_lookup(ranked, totals, "chart", "inner", probe=entries)
    return rankings.select("article_id", "chart", "place", demand_share, "length")


def _deterministic_sum(weight: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and ties are preserved."""
    return F.sum(weight.cast("decimal(28,12)")).cast("double")


def _summarize_customer_rankings(
    purchases: DataFrame, rankings: LookupTable, top_n: int
) -> DataFrame:
    """Return one row per customer and ranking they bought from.

    Each row has the number of articles purchased (`bought`) and the first `top_n` unpurchased ranks (`unowned`).
    """
    skewed_keys = SkewedKeys.of(purchases, "customer_id")
    partition_cols = ["customer_id", "chart"]
    regular_df, skewed_df = (
        join_lookup(key_filter(purchases), rankings, "article_id", "inner").select(
            *partition_cols, "place", "length"
        )
        for key_filter in (skewed_keys.outside, skewed_keys.within)
    )
    aggregates = {"owned": rows_before(), "previous": max_before("place")}
    window_exprs = {
        name: aggregate.over(partition_cols, ["place"])
        for name, aggregate in aggregates.items()
    }
    parts = regular_df.repartition("customer_id").withColumns(
        window_exprs
    ), with_running_aggregates(skewed_df, ["place"], partition_cols, **aggregates)
    return union_all(
        _find_top_unpurchased_ranks(purchased_ranks, top_n) for purchased_ranks in parts
    )


def _find_top_unpurchased_ranks(purchased_ranks: DataFrame, top_n: int) -> DataFrame:
    """Collect at most `top_n` unpurchased ranks from the gaps before each purchased rank and after the last."""

    def get_gap_ranks(
        previous_rank: str, stop_rank: str, purchased_count: str
    ) -> Column:
        first = expr(f"coalesce({previous_rank} + 1, 0)")
        last = expr(f"least({stop_rank}, {purchased_count} + {top_n}) - 1")
        return when(first <= last, sequence(first, last))

    summaries = purchased_ranks.groupBy("customer_id", "chart", "length").agg(
        count("*").alias("bought"),
        F.max("place").alias("lowest"),
        collect_list(get_gap_ranks("previous", "place", "coalesce(owned, 0)")).alias(
            "gaps"
        ),
    )
    unpurchased_ranks = concat(
        flatten("gaps"), coalesce(get_gap_ranks("lowest", "length", "bought"), array())
    )
    return summaries.select(
        "customer_id", "chart", "bought", sort_array(unpurchased_ranks).alias("unowned")
    )


def recommend_articles(
    spark: SparkSession, folder: str, held_out_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Recommend the top twelve articles for each customer, holding out the last four weeks by default."""
    model = open_model(spark, folder)
    history = model.fact.withColumn(
        "days_ago", datediff(model.kept.end, "transaction_date") - held_out_days
    )
    return recommend(history.filter("days_ago >= 0"), model.articles)
