"""The product hierarchy rollup counts distinct customers using compact encoded keys."""

from __future__ import annotations

from tests.shuffles import shuffles_as_text
from tillhouse.analytics.sales import product_hierarchy_rollup


def test_customer_ids_are_not_shuffled_with_department_names(spark, folders):
    assert not shuffles_as_text(
        product_hierarchy_rollup(spark, folders["awkward"]),
        "customer_id",
        "department_name",
    )
