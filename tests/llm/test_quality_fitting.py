"""Check that fitting the quality model does not collect the training sample to the driver."""

from __future__ import annotations

import pickle

from tests.llm.corpus import make_documents_df, prose
from tillhouse.llm.quality import fit_quality_model


def test_only_vote_counts_and_weights_are_collected(spark, monkeypatch):
    docs = make_documents_df(spark, map(prose, range(100)))
    collected = []
    original_collect = type(docs).collect
    monkeypatch.setattr(
        type(docs),
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    model = fit_quality_model(docs)
    assert len(pickle.dumps(collected)) < 2 * model.weights.nbytes
    assert model.scores([prose(100)])[0] > 0.9
