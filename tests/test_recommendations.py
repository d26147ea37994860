"""Recommendations are complete even though candidates are never shuffled."""

from __future__ import annotations

from tests.shuffles import get_shuffled_columns
from tests.support import collect_sorted_rows
from tillhouse.models.recommendations import recommend


def test_every_customer_gets_twelve_unpurchased_articles_without_shuffling_candidates(
    spark,
):
    history_df = spark.range(90_000).selectExpr(
        "string(id % 3000) AS customer_id",
        "string(pmod(xxhash64(id), 80)) AS article_id",
        "int(id % 61) AS days_ago",
    )
    recommendations_df = recommend(
        history_df,
        spark.range(80).selectExpr("string(id) AS article_id", "'all' AS section_name"),
    )
    assert not any(
        "article_id" in columns for columns in get_shuffled_columns(recommendations_df)
    )
    unpurchased_df = recommendations_df.join(
        history_df, ["customer_id", "article_id"], "left_anti"
    )
    assert collect_sorted_rows(unpurchased_df.groupBy("rec_rank").count()) == [
        (rank, 3000) for rank in range(1, 13)
    ]


def test_reseller_is_recommended_its_few_unpurchased_articles(spark):
    articles_df = spark.range(40_000).selectExpr(
        "id", "string(id) AS article_id", "string(id % 3) AS section_name"
    )
    history_df = articles_df.selectExpr(
        "IF(id % 9000 = 7, 'private', 'reseller') AS customer_id",
        "article_id",
        "0 AS days_ago",
    )
    recommendations_df = recommend(history_df, articles_df).filter(
        "customer_id = 'reseller'"
    )
    assert collect_sorted_rows(recommendations_df, "article_id") == sorted(
        (str(article_id),) for article_id in range(7, 40_000, 9000)
    )
