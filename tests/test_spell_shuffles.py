"""Shopping sessions (spells) are joined on packed IDs without collisions between customers. All IDs are synthetic."""

from __future__ import annotations

from tests.shuffles import get_plan_text
from tests.support import make_df, collect_sorted_rows
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.streaming.changelog import ChangeLog
from tillhouse.streaming.customers import keep_shopping_spells, shopping_spells
from tillhouse.streaming.landing import run_available_now, read_parquet_stream


def test_stored_sessions_are_merged_with_new_purchases_on_packed_ids(
    spark, warehouse, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing")
    plans = []
    original_publish = ChangeLog.publish

    def publish_spy(log, changes_df, batch_id):
        plans.append(get_plan_text(changes_df))
        original_publish(log, changes_df, batch_id)

    monkeypatch.setattr(ChangeLog, "publish", publish_spy)
    for purchases in ([(10, "0a"), (20, "0a"), (10, "0A"), (20, "0A")], [(15, "0a")]):
        rows = [
            (day, f"2023-04-{day}", customer_id, "1", "0.01", "1")
            for day, customer_id in purchases
        ]
        make_df(spark, SCHEMAS["raw_transactions"], rows).write.mode("append").parquet(
            landing_dir
        )
        run_available_now(
            keep_shopping_spells(
                warehouse, read_parquet_stream(spark, landing_dir, "raw_transactions")
            )
        )
    assert "unhex(customer_id" in plans[-1]
    sessions_df = shopping_spells(warehouse).current()
    assert collect_sorted_rows(sessions_df, "customer_id", "transaction_count") == [
        ("0A", 1),
        ("0A", 1),
        ("0a", 3),
    ]
