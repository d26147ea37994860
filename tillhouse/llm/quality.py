"""Weakly supervised text quality classification that needs no labelled examples.

Overlapping heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's accuracy
from their agreement (Dawid and Skene, 1979). The resulting probabilities are used as soft labels to train a linear
scorer on hashed features, which generalises to documents on which the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.llm.learning import Adagrad, sigmoid
from tillhouse.llm.quality_signals import (
    NUM_FEATURES,
    GOOD,
    JUNK,
    LABELLERS,
    TextSignals,
)
from tillhouse.llm.rows import document_key
from tillhouse.llm.tasks import pack, apply_text_udf, unpack

MIN_SCORE = 0.5
SAMPLE_DOCUMENTS = 10_000

# Prior pseudo-counts (junk, abstain, good) for each labeller on junk and on good documents. They prevent label
# switching, and stop a corpus with no junk from being forced into two classes.
_PRIOR_VOTES = np.array([[4.0, 2.0, 4.0], [0.2, 1.8, 8.0]])
_CONVERGENCE_TOLERANCE = 1e-7
_EPOCHS = 12
_MIN_STEPS = 400
_BATCH_DOCUMENTS = 64


@dataclass(frozen=True)
class LabelModel:
    """The class prior `good_share` and the per-class vote probabilities `vote_rates[is_good, labeller, vote]`."""

    good_share: float
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run EM to convergence on the distinct vote patterns and their document counts.

        EM is initialised by labelling every document flagged by `_is_likely_junk` as junk.
        """
        one_hot_votes = votes[:, :, None] == np.arange(3)
        p_good = 1.0 - _is_likely_junk(votes)
        while True:
            vote_counts = (
                np.einsum(
                    "cp,plv->clv",
                    np.array([1 - p_good, p_good]) * counts,
                    one_hot_votes,
                )
                + _PRIOR_VOTES[:, None]
            )
            model = cls(
                (p_good @ counts + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            p_good, previous_p_good = model.posterior(votes), p_good
            if (
                np.abs(p_good - previous_p_good) @ counts
                <= _CONVERGENCE_TOLERANCE * counts.sum()
            ):
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes.

        Abstentions are ignored; otherwise short documents would form their own class. Only documents flagged by
        `_is_likely_junk` can be classified as junk.
        """
        non_abstain_rates = self.vote_rates[:, :, [JUNK, GOOD]]
        log_p_given_junk, log_p_given_good = np.log(
            non_abstain_rates / non_abstain_rates.sum(axis=2, keepdims=True)
        )
        junk_vote_weights, good_vote_weights = (log_p_given_good - log_p_given_junk).T
        log_likelihood_ratio = (votes == JUNK) @ junk_vote_weights + (
            votes == GOOD
        ) @ good_vote_weights
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return np.where(
            _is_likely_junk(votes), sigmoid(prior_log_odds + log_likelihood_ratio), 1.0
        )

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint_junk = (1 - self.good_share) * self.vote_rates[0]
        joint_good = self.good_share * self.vote_rates[1]
        correct = joint_junk[:, JUNK] + joint_good[:, GOOD]
        incorrect = joint_junk[:, GOOD] + joint_good[:, JUNK]
        return dict(
            zip(
                (labeller.measure for labeller in LABELLERS),
                (correct / (correct + incorrect)).tolist(),
            )
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer and the label model that generated its training labels."""

    label_model: LabelModel
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        signals = TextSignals(texts)
        return np.where(
            signals.words.counts > 0,
            sigmoid(signals.features() @ self.weights + self.bias),
            0.0,
        )


def fit_quality_model(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> QualityModel:
    """Fit the label model on the votes of all documents, and the scorer on at most `sample_documents` of them.

    The driver collects one count per vote pattern, so the result is bounded by the number of possible patterns. The
    sample stays on the executors: a single task fits the scorer and returns only the weights.
    """
    spark = docs.sparkSession
    votes = apply_text_udf(
        spark, lambda texts: _pack_matrix_rows(TextSignals(texts).votes()), "binary"
    ).alias("votes")
    vote_patterns = sorted(docs.select(votes).groupBy("votes").count().collect())
    counts = np.array([doc_count for _, doc_count in vote_patterns], np.int64)
    flat_votes = np.frombuffer(b"".join(row.votes for row in vote_patterns), np.int8)
    label_model = LabelModel.fit(flat_votes.reshape(-1, len(LABELLERS)), counts)

    example = apply_text_udf(
        spark,
        lambda texts: _pack_matrix_rows(build_training_rows(texts, label_model)),
        "binary",
    )
    sample_key = pmod(xxhash64(document_key()), lit(1 << 40)) / (1 << 40)
    sampled_docs = docs.filter(sample_key * int(counts.sum()) < sample_documents)
    sample = (
        sampled_docs.select(sample_key.alias("luck"), example.alias("example"))
        .orderBy("luck")
        .limit(sample_documents)
    )
    sorted_sample = sample.repartition(1).sortWithinPartitions("luck")
    scorer_rows = sorted_sample.mapInArrow(_fit_on_sample, "scorer binary").collect()
    coefficients = (
        np.frombuffer(scorer_rows[0].scorer, np.float32)
        if scorer_rows
        else np.zeros(NUM_FEATURES + 1, np.float32)
    )
    return QualityModel(label_model, coefficients[:-1], coefficients[-1:])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the document's full text is good quality.

    Null, empty or blank text scores 0. Identical texts get the same score.
    """
    return docs.select("doc_id", _build_score_column(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that score at least `min_score`."""
    return docs.filter(_build_score_column(docs, model) >= min_score)


def _is_likely_junk(votes: np.ndarray) -> np.ndarray:
    """Flag rows with at least two junk votes, including one from a labeller that is not `circumstantial`."""
    junk_votes = votes == JUNK
    return (junk_votes.sum(axis=1) >= 2) & junk_votes[
        :, [not labeller.circumstantial for labeller in LABELLERS]
    ].any(axis=1)


def build_training_rows(texts: list[str], label_model: LabelModel) -> np.ndarray:
    """Build one row per text, holding its soft label followed by its features.

    As data augmentation, about one text in eight is reduced to its longer words, lower-cased and stripped of full stops
    and commas. The corpus may have no benign text of this form, and the scorer would then learn that a lack of short
    words and punctuation means junk.
    """
    signals = TextSignals(
        [_degrade_to_keywords(text) if len(text) % 8 == 0 else text for text in texts]
    )
    return np.column_stack(
        [label_model.posterior(signals.votes()), signals.features()]
    ).astype(np.float16)


def _degrade_to_keywords(text: str) -> str:
    return " ".join(
        word for token in text.lower().split() if len(word := token.strip(".,")) > 3
    )


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    return apply_text_udf(
        docs.sparkSession, lambda texts: pa.array(model.scores(texts)), "double"
    )


def _pack_matrix_rows(matrix: np.ndarray) -> pa.Array:
    return pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _fit_on_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the scorer and yield a single row holding its weights followed by its bias."""
    examples = [unpack(batch["example"], np.float16)[0] for batch in batches]
    rows = np.concatenate([np.empty(0, np.float16), *examples]).reshape(
        -1, 1 + NUM_FEATURES
    )
    yield pa.record_batch(
        {"scorer": [np.concatenate(_fit_scorer(rows[:, 1:], rows[:, 0])).tobytes()]}
    )


def _fit_scorer(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression on soft targets. With no training data, the model always predicts 0.5."""
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = np.zeros(1, np.float32)
    rng = np.random.default_rng(1)
    optimisers = Adagrad(weights, 0.3, 1.0), Adagrad(bias, 0.3, 1.0)
    for _ in range(
        max(_EPOCHS * len(targets) // _BATCH_DOCUMENTS, _MIN_STEPS)
        if len(targets)
        else 0
    ):
        batch_indices = rng.integers(len(targets), size=_BATCH_DOCUMENTS)
        batch = features[batch_indices].astype(np.float32)
        errors = sigmoid(batch @ weights + bias) - targets[batch_indices]
        for optimiser, gradient in zip(optimisers, (errors @ batch, errors.sum())):
            optimiser.step(gradient)
    return weights, bias
