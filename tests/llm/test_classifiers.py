from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.quality import (
    LabelModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tillhouse.llm.quality_signals import ABSTAIN, GOOD, JUNK, LABELLERS
from tillhouse.llm.text_cnn import TextCnnConfig, TextCnn, hashed_words
from tillhouse.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_by_language,
    score_toxicity,
)

# Synthetic toxic words and text corruptions.
INSULTS = ["grawlix", "nittle", "quimp", "jarnish"]
TEXT_CORRUPTIONS = [
    lambda text: " | ".join(word for word in text.split() if len(word) > 3),
    lambda text: " ".join(word + "#$%" for word in text.split()),
    lambda text: " ".join(word.upper() + "!!" for word in text.split()[:10] * 8),
    lambda text: " ".join(text.split()[:1] * 90),
]


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, toxic int", rows))


def positive_rate_by_label(spark, predictions_df, data_dir, label_col, prediction_col):
    labelled_df = predictions_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    return dict(
        labelled_df.groupBy(label_col)
        .agg(avg(col(prediction_col).cast("int")))
        .collect()
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark):
    data_dir = get_data_dir("sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    # Some low-quality documents are labelled toxic but no longer contain a toxic word, so measure recall on prose only.
    prose_ids = (
        queries.read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    assert (
        positive_rate_by_label(
            spark, held_out_df.join(prose_ids, "doc_id"), data_dir, "toxic", "predicted"
        )[1]
        > 0.95
    )
    assert (
        positive_rate_by_label(spark, held_out_df, data_dir, "toxic", "predicted")[0]
        < 0.005
    )


def test_detects_single_toxic_word_in_long_text_and_scores_edge_cases(spark):
    texts = [
        f"{prose(n, 2)} {INSULTS[n % 4] if n % 3 == 0 else ''} {prose(n + 900, 2)}"
        for n in range(600)
    ]
    labels = make_labels_df(
        spark,
        [(n, int(n % 3 == 0)) for n in range(600)]
        + [(0, 0), (1, None), (None, 1), (9999, 1)],
    )
    model = fit_toxicity_model(make_documents_df(spark, texts), labels)

    long_text = prose(5000, 5000)
    docs = make_documents_df(
        spark,
        [long_text + " QUIMP!", long_text, *EDGE_CASE_TEXTS],
        ids=[1, 2, *[None] * len(EDGE_CASE_TEXTS)],
    )
    *edge_case_scores, toxic_score, clean_score = (
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs, model), "doc_id", "score"
        )
    )
    assert toxic_score > 0.7 > clean_score
    assert len(edge_case_scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score < 0.3 for score in edge_case_scores
    )


def test_wide_filters_distinguish_phrase_from_non_adjacent_words():
    def make_text(seed):
        filler = random.Random(seed).choices(words(0, 30), k=8)
        return " ".join(
            ["blue", "heron", *filler] if seed % 2 else ["blue", *filler, "heron"]
        )

    hashes, offsets = hashed_words([make_text(seed) for seed in range(800)])
    model = TextCnn.fit(
        np.split(hashes, offsets[1:-1]), np.arange(800) % 2, TextCnnConfig()
    )
    scores = model.scores([make_text(seed) for seed in range(1000, 1200)])
    assert ((scores > 0.5) == np.arange(200) % 2).mean() > 0.95


def test_toxicity_score_is_neutral_without_labels(spark):
    model = fit_toxicity_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert collect_sorted_rows(
        score_toxicity(make_documents_df(spark, ["a"]), model), "score"
    ) == [(0.5,)]
    scores = score_toxicity(make_documents_df(spark, []), model)
    assert (
        flag_by_language(
            scores, calibrate_thresholds(scores, make_labels_df(spark, []))
        ).collect()
        == []
    )


def test_calibration_picks_best_threshold_closest_to_default_per_language(spark):
    samples = [
        ("xx", 0.105, 0),
        ("xx", 0.405, 1),
        (None, 0.805, 0),
        (None, 0.95, 1),
    ] * 10 + [("yy", 0.5, 1)]
    scores = make_df(
        spark,
        "doc_id long, lang string, score double",
        [(n, *sample[:2]) for n, sample in enumerate(samples)],
    )
    thresholds = calibrate_thresholds(
        scores,
        make_labels_df(spark, [(n, sample[2]) for n, sample in enumerate(samples)]),
    )
    assert collect_sorted_rows(
        flag_by_language(scores, thresholds).drop("doc_id").distinct()
    ) == [
        (None, 0.805, 0.81, False),
        (None, 0.95, 0.81, True),
        ("xx", 0.105, 0.4, False),
        ("xx", 0.405, 0.4, True),
        ("yy", 0.5, 0.7, False),
    ]


def test_em_recovers_labeller_accuracies_from_votes():
    rng = np.random.default_rng(1)
    is_good = rng.random((30_000, 1)) < 0.7
    accuracies = np.linspace(0.65, 0.97, len(LABELLERS))
    votes = np.where(
        (rng.random((30_000, len(LABELLERS))) < accuracies) == is_good, GOOD, JUNK
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.015)


def test_quality_predictions_match_unseen_labels(spark):
    data_dir = get_data_dir("sf0.1")
    retention_rates = positive_rate_by_label(
        spark, queries.quality_scores(spark, data_dir), data_dir, "quality", "kept"
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.03


def test_drops_only_low_quality_and_blank_texts_regardless_of_length_or_id(spark):
    good_texts = [prose(n, 1 + n % 15) for n in range(300)] + [
        prose(1000, 9000),
        prose(7, 8),
    ]
    low_quality_texts = [TEXT_CORRUPTIONS[n % 4](prose(n)) for n in range(400, 460)] + [
        None,
        "",
        " \n",
    ]
    docs = make_documents_df(
        spark, good_texts + low_quality_texts, ids=[None, 1, 1, *range(3, 400)]
    )
    filtered_df = drop_low_quality(docs, fit_quality_model(docs, sample_documents=250))
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "text") == sorted(
        (text,) for text in good_texts
    )


def test_keeps_text_without_punctuation_or_stop_words_even_if_unseen_in_training(spark):
    model = fit_quality_model(
        queries.read_table(spark, get_data_dir("sf0.01"), "documents")
    )
    transcripts = make_documents_df(
        spark, [" ".join(words(seed, 120)) for seed in range(50)]
    )
    assert drop_low_quality(transcripts, model).count() == 50


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents_df(
        spark,
        [prose(n, 1 + n % 15).rstrip("." if n % 9 == 0 else "") for n in range(500)],
    )
    assert drop_low_quality(docs, fit_quality_model(docs)).count() == 500


def test_quality_scoring_handles_edge_cases_and_empty_input(spark):
    for texts in (EDGE_CASE_TEXTS, [None], []):
        docs = make_documents_df(spark, texts)
        scores = collect_sorted_rows(score_quality(docs, fit_quality_model(docs)))
        assert len(scores) == len(texts) and all(0 <= score <= 1 for _, score in scores)
