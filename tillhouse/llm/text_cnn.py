"""A small convolutional text classifier in NumPy (Kim, 2014), using hashed embeddings of words and their stems."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.learning import Adagrad, sigmoid
from tillhouse.llm.tasks import lengths_to_offsets, find_run_starts
from tillhouse.llm.words import TokenizedTexts, plain_alphabet

_STEM_LETTERS = (4, 6)
_BATCH_SIZE = 32
_NOISY_OR_EM_STEPS = 10
# Smoothing pseudo-count: each word is assumed to occur in this many additional negative texts.
_NOISY_OR_SMOOTHING = 8


@dataclass(frozen=True)
class TextCnnConfig:
    """Model and training hyperparameters. `min_texts` is the minimum document frequency to embed a word or stem."""

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    min_texts: int = 3
    epochs: int = 5
    word_dropout: float = 0.2
    seed: int = 1


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of word and stem hashes per word, and the row offsets of each text."""
    tokens = TokenizedTexts.of(texts, plain_alphabet())
    return (
        np.column_stack([tokens.hashes(), *map(tokens.hashes, _STEM_LETTERS)]),
        tokens.bounds,
    )


class TextCnn:
    """A text CNN with embeddings, filters of several widths, global max pooling and a logistic output.

    With max pooling, one word can determine the score, so a harmless word must not get an insult's embedding through
    a hash collision. Each bucket therefore stores check bits of its word's hash; other words map to the all-zero row 0.
    """

    def __init__(self, config: TextCnnConfig) -> None:
        self.shape, self.span = config, max(config.widths)
        self.checks = np.zeros(config.buckets, np.uint32)
        self.embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
        # All filters span the widest window. Narrower filters are masked with zeros beyond their own width.
        self.widths = np.repeat(config.widths, config.filters_per_width)
        self.sees = (
            np.arange(self.span * config.dimensions)
            < self.widths[:, None] * config.dimensions
        )
        self.filters = np.zeros(self.sees.shape, np.float32)
        self.filter_bias, self.output = np.zeros((2, len(self.widths)), np.float32)
        self.output_bias = np.zeros(1, np.float32)

    @classmethod
    def fit(
        cls, texts: list[np.ndarray], labels: np.ndarray, config: TextCnnConfig
    ) -> TextCnn:
        """Train on `hashed_words` output with 0/1 labels. If a class is missing, predict the smoothed label mean."""
        model, num_positives = cls(config), labels.sum()
        if num_positives in (0, len(labels)):
            model.output_bias += np.log(
                (num_positives + 1) / (len(labels) - num_positives + 1)
            )
            return model

        rng = np.random.default_rng(config.seed)
        model._initialise(texts, labels, rng)
        dense_params = [
            model.filters,
            model.filter_bias,
            model.output,
            model.output_bias,
        ]
        optimisers = [Adagrad(weights, 0.1, 0.1) for weights in dense_params], Adagrad(
            model.embeddings, 0.1, 1.0
        )
        for _ in range(config.epochs):
            for batch in np.array_split(
                rng.permutation(len(texts)), -(-len(texts) // _BATCH_SIZE)
            ):
                hashes = np.concatenate([texts[index] for index in batch])
                token_ids, offsets = model._rows(
                    hashes, lengths_to_offsets(len(texts[index]) for index in batch)
                )
                token_ids[
                    rng.random(token_ids.shape, np.float32) < config.word_dropout
                ] = 0
                model._learn(token_ids, offsets, labels[batch], *optimisers)
        return model

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        token_ids, offsets = self._rows(*hashed_words(texts))
        pooled = np.maximum.reduceat(
            self.filters @ self._windows(token_ids).T, offsets[:-1], axis=1
        ).T
        return sigmoid(
            np.maximum(pooled + self.filter_bias, 0) @ self.output.astype(float)
            + self.output_bias
        )

    def _buckets(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = ((hashes >> 32) * np.uint64(self.shape.buckets - 1) >> 32).view(
            np.int64
        ) + 1
        return buckets, hashes.astype(np.uint32)

    def _rows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding indices and offsets, padding each text so it has a window and none crosses into the next."""
        buckets, check_bits = self._buckets(hashes)
        buckets *= self.checks.take(buckets) == check_bits
        pad_positions = np.repeat(offsets[1:], self.span)
        return np.insert(
            buckets, pad_positions, 0, axis=0
        ), offsets + self.span * np.arange(len(offsets))

    def _windows(self, token_ids: np.ndarray) -> np.ndarray:
        vectors = sum(self.embeddings.take(column, axis=0) for column in token_ids.T)
        num_windows = len(token_ids) - self.span + 1
        return np.hstack(
            [vectors[shift : shift + num_windows] for shift in range(self.span)]
        )

    def _initialise(
        self, texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Initialise one dimension of each embedding from `_fit_noisy_or`, and align each filter with one dimension.

        Gradients only reach the words selected by max pooling. With random initialisation, those would rarely include
        the one predictive word among hundreds. Different words activate different filters, so their contributions
        add up despite the pooling.
        """
        hashes, doc_freqs, word_probs = _fit_noisy_or(texts, labels)
        vocab_indices = np.flatnonzero(doc_freqs >= self.shape.min_texts)
        vocab_indices = vocab_indices[
            np.lexsort((-doc_freqs[vocab_indices], -word_probs[vocab_indices].round(2)))
        ]
        vocab_indices = vocab_indices[
            np.unique(self._buckets(hashes[vocab_indices])[0], return_index=True)[1]
        ]
        buckets, check_bits = self._buckets(hashes[vocab_indices])
        self.checks[buckets] = check_bits
        self.embeddings[buckets] = rng.normal(
            0, 0.01, (len(buckets), self.shape.dimensions)
        )
        self.embeddings[buckets, check_bits % self.shape.dimensions] = 5 * np.sqrt(
            word_probs[vocab_indices]
        )
        self.filters[:] = rng.normal(0, 0.1, self.filters.shape)
        self.filters[
            np.arange(len(self.widths)),
            np.arange(len(self.widths)) % self.shape.dimensions,
        ] += 1
        self.filters *= self.sees
        self.output[:], self.output_bias[:] = 1 / len(self.shape.widths), -6

    def _learn(
        self,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        dense_opts: list[Adagrad],
        sparse_opt: Adagrad,
    ) -> None:
        """Take one gradient step on a batch's log loss. Only each filter's max-pooled window receives a gradient."""
        windows = self._windows(token_ids)
        feature_maps = self.filters @ windows.T
        max_indices = np.array(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        pooled = np.maximum(
            feature_maps[np.arange(len(feature_maps)), max_indices] + self.filter_bias,
            0,
        )

        errors = sigmoid(pooled @ self.output + self.output_bias) - labels
        pool_grads = errors[:, None] * self.output * (pooled > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", pool_grads, windows[max_indices]) * self.sees
        )
        word_grads = (pool_grads[:, :, None] * self.filters).reshape(
            -1, self.shape.dimensions
        )
        unique_ids, inverse = np.unique(
            token_ids[(max_indices[:, :, None] + np.arange(self.span)).ravel()],
            return_inverse=True,
        )
        embedding_grads = np.zeros((len(unique_ids), self.shape.dimensions))
        np.add.at(embedding_grads, inverse, word_grads[:, None])

        sparse_opt.step(embedding_grads[unique_ids > 0], unique_ids[unique_ids > 0])
        for optimiser, grad in zip(
            dense_opts,
            [filter_grads, pool_grads.sum(axis=0), errors @ pooled, errors.sum()],
        ):
            optimiser.step(grad)


def _fit_noisy_or(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, their document frequencies, and the probability that each makes a text positive.

    Fits a noisy-OR model with EM. Like max pooling, it lets one word explain a text's label, so unrelated words in a
    heavily duplicated positive text do not get high probabilities.
    """
    doc_hashes = [
        ordered[find_run_starts(ordered)]
        for ordered in (np.sort(text, axis=None) for text in texts)
    ]
    hashes, doc_freqs = np.unique(np.concatenate(doc_hashes), return_counts=True)
    positives = [
        np.searchsorted(hashes, doc_hashes[index]) for index in np.flatnonzero(labels)
    ]
    word_indices = np.concatenate(positives)
    doc_indices = np.repeat(np.arange(len(positives)), list(map(len, positives)))
    word_probs = np.full(len(hashes), 1e-3)
    for _ in range(_NOISY_OR_EM_STEPS):
        doc_probs = 1 - 0.999 * np.exp(
            np.bincount(doc_indices, np.log1p(-word_probs)[word_indices])
        )
        word_probs *= np.bincount(
            word_indices, 1 / doc_probs[doc_indices], len(hashes)
        ) / (doc_freqs + _NOISY_OR_SMOOTHING)
    return hashes, doc_freqs, word_probs
