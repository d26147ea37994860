"""Test that the article similarity search uses integer-encoded customer IDs."""

from __future__ import annotations

from tests.support import collect_sorted_rows
from tillhouse.analytics import baskets


def test_similarity_search_uses_encoded_customer_ids(spark, monkeypatch):
    input_schemas = []
    original_overlapping_pairs = baskets.overlapping_pairs

    def spy_overlapping_pairs(members_df, *args, **kwargs):
        input_schemas.append(dict(members_df.dtypes))
        return original_overlapping_pairs(members_df, *args, **kwargs)

    monkeypatch.setattr(baskets, "overlapping_pairs", spy_overlapping_pairs)
    fact_df = spark.range(20).selectExpr(
        "string(id % 2) AS article_id", "sha2(string(id % 5), 256) AS customer_id"
    )
    assert collect_sorted_rows(baskets.similar_by_buyers(fact_df)) == [
        ("0", "1", 5, 5, 5, 1.0)
    ]
    assert input_schemas == [{"item": "string", "group": "bigint"}]
