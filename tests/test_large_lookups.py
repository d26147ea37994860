"""Test joins against lookup tables that are too large to broadcast."""

from __future__ import annotations

from tests.shuffles import get_plan_text
from tests.support import make_df, collect_sorted_rows
from tillhouse.operators import joins


def test_uses_sort_merge_join_only_when_lookup_exceeds_per_task_hash_limit(
    spark, like_a_cluster, monkeypatch
):
    df = make_df(spark, "id int", [(1,), (1,), (2,), (None,)])
    lookup_df = make_df(spark, "id int, name string", [(1, "a")])
    joined_df = joins.join_lookup(df, lookup_df, "id")
    assert "Sort" not in get_plan_text(joined_df)
    assert collect_sorted_rows(joined_df) == [
        (None, None),
        (1, "a"),
        (1, "a"),
        (2, None),
    ]
    monkeypatch.setattr(joins, "_HASHED_BYTES_PER_TASK", 0)
    assert "SortMergeJoin" in get_plan_text(joins.join_lookup(df, lookup_df, "id"))
