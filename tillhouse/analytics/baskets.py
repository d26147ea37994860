"""Market basket analysis. A basket is all of a customer's purchases on one day, with no cap on basket size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    greatest,
    lit,
    struct,
)

from tillhouse.functions import month_key, total_amount
from tillhouse.functions.numbers import integer_divide
from tillhouse.operators.graphs import symmetrize_edges, connected_components, page_rank
from tillhouse.operators.joins import enrich_articles, join_lookup
from tillhouse.operators.keys import KeyEncoding
from tillhouse.operators.pairs import OverlapThreshold, overlapping_pairs
from tillhouse.operators.quantiles import MEDIAN, exact_quantiles
from tillhouse.plans.model import open_model
from tillhouse.scratch import checkpoint, materialize, temporary_tables
from tillhouse.session import run_concurrently, estimate_task_count

BASKET_KEY = ["customer_id", "transaction_date"]
# Customers with more articles than this carry little signal per pair, so they are probed instead of generating pairs.
_HEAVY_BUYER_THRESHOLD = 16
_ITEMS_PER_MINING_TASK = 2_000_000


def _ceil_share(count: Column, share: Fraction) -> Column:
    """Return `ceil(count * share)` using exact integer arithmetic."""
    return integer_divide(
        count * share.numerator + (share.denominator - 1), share.denominator
    )


def _materialize_distinct_purchases(fact: DataFrame, *columns: str) -> DataFrame:
    """Materialize the distinct rows of `columns`, with `customer_id` encoded as a compact key."""
    with temporary_tables(fact.sparkSession) as materialize_temp:
        transactions = materialize_temp(fact.select(*columns))
        return materialize(
            KeyEncoding.of(transactions, "customer_id").encode(transactions).distinct()
        )


def materialize_basket_items(fact: DataFrame) -> DataFrame:
    """Materialize the distinct articles (`item`) of each basket (`group`) for reuse."""
    return _materialize_distinct_purchases(fact, *BASKET_KEY, "article_id").select(
        col("article_id").alias("item"), struct(*BASKET_KEY).alias("group")
    )


def basket_summary(fact: DataFrame) -> DataFrame:
    """Compute monthly basket counts, composition, and exact median and 90th-percentile basket value."""
    channel = col("sales_channel_id")
    by_article = fact.groupBy(*BASKET_KEY, "article_id").agg(
        F.count("*").alias("lines"),
        total_amount().alias("value"),
        F.min(channel).alias("low"),
        F.max(channel).alias("high"),
    )
    baskets = materialize(
        by_article.groupBy(*BASKET_KEY)
        .agg(
            F.sum("lines").alias("lines"),
            total_amount("value").alias("value"),
            (F.count("*") == 1).alias("single_article"),
            (F.min("low") < F.max("high")).alias("multi_channel"),
        )
        .withColumn("transaction_ym", month_key("transaction_date"))
        .drop(*BASKET_KEY)
    )
    monthly_stats = baskets.groupBy("transaction_ym").agg(
        F.count("*").alias("basket_count"),
        count_if("single_article").alias("single_article_baskets"),
        count_if("multi_channel").alias("multi_channel_baskets"),
        avg("lines").alias("avg_lines"),
        F.max("lines").alias("max_lines"),
    )
    quantiles = exact_quantiles(
        baskets,
        "value",
        ["transaction_ym"],
        median_value=MEDIAN,
        p90_value=Fraction(9, 10),
    )
    return monthly_stats.join(quantiles.drop("value_count"), "transaction_ym")


def bought_together(fact: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return article pairs co-occurring in at least `min_baskets` baskets, with lift and per-direction confidence."""
    basket_items = materialize_basket_items(fact)
    pairs, total_baskets = run_concurrently(
        fact.sparkSession,
        lambda: overlapping_pairs(basket_items, OverlapThreshold.at_least(min_baskets)),
        basket_items.select("group.*").distinct().count,
    )
    return pairs.selectExpr(
        "item_a AS article_a",
        "item_b AS article_b",
        "shared AS pair_baskets",
        "size_a AS baskets_a",
        "size_b AS baskets_b",
        "shared / size_a AS confidence_a",
        "shared / size_b AS confidence_b",
        f"double(shared) * {total_baskets} / (double(size_a) * size_b) AS lift",
    )


def affinity_groups(
    fact: DataFrame, min_baskets: int = 3, min_confidence: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Group sold articles into connected components of pairs that meet `min_baskets` and `min_confidence` both ways."""

    def min_overlap(size: Column) -> Column:
        return greatest(lit(min_baskets), _ceil_share(size, min_confidence))

    basket_items = materialize_basket_items(fact)
    threshold = OverlapThreshold(
        lambda size_a, size_b: min_overlap(greatest(size_a, size_b)),
        min_overlap,
        min_baskets,
    )
    edges = checkpoint(
        overlapping_pairs(basket_items, threshold).selectExpr(
            "item_a AS a", "item_b AS b"
        )
    )
    degrees = symmetrize_edges(edges).groupBy(col("a").alias("node")).count()
    members = checkpoint(
        basket_items.selectExpr("item AS node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .selectExpr(
            "node AS article_id",
            "coalesce(component, node) AS component",
            "zeroifnull(count) AS link_count",
        )
    )
    groups = members.groupBy("component").agg(
        F.min("article_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(members, groups, "component").select(
        "article_id", "group_id", "group_size", "link_count"
    )


def basket_anchors(
    fact: DataFrame, min_baskets: int = 2, iterations: int = 20
) -> DataFrame:
    """Run PageRank over article pairs that share at least `min_baskets` baskets, weighted by co-occurrence count."""
    pairs = overlapping_pairs(
        materialize_basket_items(fact), OverlapThreshold.at_least(min_baskets)
    )
    edges = pairs.selectExpr("item_a AS a", "item_b AS b", "shared AS weight")
    return page_rank(edges, iterations).withColumnRenamed("node", "article_id")


def frequent_product_type_sets(
    fact: DataFrame,
    articles: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Mine frequent itemsets of up to `max_size` product types and return them with their support.

    Uses PrefixSpan on single-itemset sequences because, unlike FP-growth, it can cap the itemset size. Otherwise,
    a point-of-sale account that buys twenty types every day would produce a million frequent itemsets.
    """
    type_col = "product_type_name"
    enriched = enrich_articles(
        fact.select(*BASKET_KEY, "article_id"), articles, [type_col]
    )
    basket_types = materialize(enriched.select(*BASKET_KEY, type_col).distinct())
    total_baskets = basket_types.select(*BASKET_KEY).distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))

    # Collect only frequent types to bound the array size per basket.
    frequent_types = (
        basket_types.groupBy(type_col)
        .count()
        .filter(col("count") >= min_count)
        .select(type_col)
    )
    baskets = checkpoint(
        join_lookup(basket_types, frequent_types, type_col, "inner")
        .repartition(estimate_task_count(basket_types), *BASKET_KEY)
        .groupBy(*BASKET_KEY)
        .agg(array(collect_list(type_col)).alias("sequence"))
        .select("sequence")
    )
    support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    prefix_span = PrefixSpan(
        minSupport=support,
        maxPatternLength=max_size,
        maxLocalProjDBSize=_ITEMS_PER_MINING_TASK,
    )
    itemsets = prefix_span.findFrequentSequentialPatterns(baskets).selectExpr(
        "sort_array(sequence[0]) AS types", "freq"
    )
    return itemsets.selectExpr(
        *(f"get(types, {i}) AS type_{i + 1}" for i in range(max_size)),
        "size(types) AS set_size",
        "freq AS basket_count",
        f"try_divide(freq, {total_baskets}) AS support",
    )


def similar_by_buyers(
    fact: DataFrame, min_buyers: int = 5, min_similarity: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Return all article pairs whose buyer sets have a Jaccard similarity of at least `min_similarity`."""
    overlap_ratio = min_similarity / (1 + min_similarity)
    threshold = OverlapThreshold(
        needed=lambda size_a, size_b: _ceil_share(size_a + size_b, overlap_ratio),
        least=lambda size: _ceil_share(size, min_similarity),
        min_size=min_buyers,
    )
    buyers = _materialize_distinct_purchases(fact, "article_id", "customer_id").toDF(
        "item", "group"
    )
    return overlapping_pairs(
        buyers, threshold, large=_HEAVY_BUYER_THRESHOLD
    ).selectExpr(
        "item_a AS article_a",
        "item_b AS article_b",
        "size_a AS buyers_a",
        "size_b AS buyers_b",
        "shared AS shared_buyers",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def basket_summary_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct baskets from transactions and return their count, size and value per month."""
    return basket_summary(open_model(spark, folder).fact)


def articles_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-purchased article pairs with confidence and lift, for cross-selling."""
    return bought_together(open_model(spark, folder).fact)


def article_affinity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Identify outfits as connected components of frequently co-purchased articles."""
    return affinity_groups(open_model(spark, folder).fact)


def article_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank articles by centrality in the co-purchase graph to identify anchor products."""
    return basket_anchors(open_model(spark, folder).fact)


def frequent_type_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of up to four product types bought in the same basket."""
    model = open_model(spark, folder)
    return frequent_product_type_sets(model.fact, model.articles)


def similar_articles_by_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return article pairs with similar buyer sets, as candidates for related-product recommendations."""
    return similar_by_buyers(open_model(spark, folder).fact)
