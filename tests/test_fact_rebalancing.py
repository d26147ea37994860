"""Test that IDs are packed before fact rows are repartitioned by month. IDs are synthetic."""

from __future__ import annotations

from tests.shuffles import get_plan_text
from tests.support import make_df, collect_sorted_rows
from tillhouse.plans.layout import apply_fact_layout
from tillhouse.scratch import materialize
from tillhouse.tables import FACT_TRANSACTIONS


def test_rebalance_packs_ids_before_shuffle_and_preserves_rows(spark):
    rows = [
        {"customer_id": customer_id, "transaction_ym": "2023-04"}
        for customer_id in ("0a", "0a", "0A", "a", "", None)
    ]
    fact_df = materialize(make_df(spark, FACT_TRANSACTIONS.schema, rows))
    plan = get_plan_text(apply_fact_layout(fact_df))
    assert plan.index("unhex(customer_id") < plan.index("REBALANCE")
    assert apply_fact_layout(fact_df).dtypes == fact_df.dtypes and collect_sorted_rows(
        apply_fact_layout(fact_df)
    ) == collect_sorted_rows(fact_df)
