"""Test that a commit's rows are cleaned with one task per batch, even when a single task reads the input."""

from __future__ import annotations

from tests.shuffles import get_plan_text, get_shuffled_columns
from tests.support import collect_sorted_rows
from tillhouse.operators.batches import Batches
from tillhouse.plans.cleaning import clean_lines
from tillhouse.sources.extracts import read_purchases


def test_rows_are_cleaned_after_single_shuffle(spark, folders):
    raw_df = read_purchases(spark, folders["awkward"])
    batches = Batches.of(raw_df, 20)
    batched_df = batches.number(raw_df, clean_lines)
    plan = get_plan_text(batched_df)
    assert plan.index("Generate") < plan.index("Exchange")
    assert sum("price" in columns for columns in get_shuffled_columns(batched_df)) == 1
    assert collect_sorted_rows(batched_df) == collect_sorted_rows(
        batches.number(clean_lines(raw_df))
    )
