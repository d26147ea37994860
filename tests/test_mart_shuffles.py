"""Test that marts shuffle transactions without long customer ID strings and aggregate hot keys correctly."""

from __future__ import annotations

import pytest

from tests.shuffles import shuffles_as_text
from tests.support import make_df, collect_sorted_rows
from tillhouse.plans.marts import article_mart, customer_mart
from tillhouse.tables import DIM_ARTICLES, DIM_CUSTOMERS


@pytest.mark.parametrize(
    ("mart", "dimension", "other", "attribute"),
    [
        (article_mart, DIM_ARTICLES, "customer", "prod_name"),
        (customer_mart, DIM_CUSTOMERS, "article", "club_member_status"),
    ],
)
def test_counts_are_exact_for_hot_and_regular_keys(
    spark, mart, dimension, other, attribute
):
    fact_df = spark.range(50_000).selectExpr(
        "'2023-04' AS transaction_ym",
        f"IF(id < 4, string(id % 2), 'busy') AS {dimension.key}",
        f"string(id % 700) AS {other}_id",
        "CAST(2 AS DECIMAL(18,2)) AS price_amount",
    )
    mart_df = mart(
        fact_df,
        make_df(
            spark,
            dimension.schema,
            [{dimension.key: key, attribute: key} for key in ("0", "busy")],
        ),
    )
    assert not shuffles_as_text(mart_df, "customer_id", beside="article_id")
    metrics = collect_sorted_rows(
        mart_df,
        dimension.key,
        attribute,
        "transaction_count",
        f"{other}_count",
        "total_sales_amount",
    )
    assert metrics == [
        ("0", "0", 2, 2, 4),
        ("1", None, 2, 2, 4),
        ("busy", "busy", 49_996, 700, 99_992),
    ]
