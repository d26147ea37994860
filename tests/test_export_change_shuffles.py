"""Test that diffing two fact tables does not shuffle a long string ID with every row."""

from __future__ import annotations

from tests.shuffles import shuffles_as_text
from tests.support import make_df, collect_sorted_rows
from tillhouse.plans.export_changes import diff_table
from tillhouse.tables import FACT_TRANSACTIONS


def test_diff_compares_encoded_ids_and_reports_original_ids(spark):
    snapshot_ids = ["a", "a", "b", None], ["a", "b", "B", None, None, None]
    old_df, new_df = (
        make_df(spark, FACT_TRANSACTIONS.schema, [{"customer_id": key} for key in ids])
        for ids in snapshot_ids
    )
    changes_df = diff_table(FACT_TRANSACTIONS, old_df, new_df)
    assert not shuffles_as_text(changes_df, "customer_id", beside="article_id")
    expected = [(None, "inserted", 2), ("B", "inserted", 1), ("a", "deleted", 1)]
    assert (
        collect_sorted_rows(changes_df, "customer_id", "change", "copies") == expected
    )
