"""Test that basket keys use encoded customer IDs instead of long strings."""

from __future__ import annotations

from tests.support import collect_sorted_rows
from tillhouse.analytics.baskets import materialize_basket_items


def test_basket_key_is_encoded_customer_id_and_date(spark):
    fact_df = spark.range(60).selectExpr(
        "sha2(string(id % 5), 256) AS customer_id",
        "date_add(DATE '2023-04-01', int(id % 2)) AS transaction_date",
        "string(id % 3) AS article_id",
    )
    basket_items_df = materialize_basket_items(fact_df)
    assert (
        dict(basket_items_df.dtypes)["group"]
        == "struct<customer_id:bigint,transaction_date:date>"
    )
    assert (
        collect_sorted_rows(basket_items_df.groupBy("group").count(), "count")
        == [(3,)] * 10
    )
