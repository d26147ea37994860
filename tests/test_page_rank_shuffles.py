"""PageRank iterates on numeric node IDs, regardless of the original node labels."""

from __future__ import annotations

import pytest

from tests.shuffles import shuffles_as_text
from tests.support import make_df, collect_sorted_rows
from tillhouse.operators.graphs import page_rank


def test_scores_are_aggregated_by_numeric_id_and_returned_by_label(spark):
    ranks_df = page_rank(
        make_df(
            spark, "a string, b string, weight int", [("x", "y", 1), ("y", "z", 3)]
        ),
        1,
        damping=1,
    )
    assert not shuffles_as_text(ranks_df, "node", beside="sum")
    assert dict(collect_sorted_rows(ranks_df, "node", "score")) == pytest.approx(
        {"x": 1 / 12, "y": 2 / 3, "z": 1 / 4}
    )
