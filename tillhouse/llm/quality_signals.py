"""Surface-level text quality signals: heuristic labellers and hashed features."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillhouse.llm.tasks import lengths_to_offsets
from tillhouse.llm.words import TokenizedTexts, ngram_hashes, mix64, spaced_alphabet

JUNK, ABSTAIN, GOOD = range(3)
NUM_FEATURES = 2048

_SPACE, _SYMBOL, _STOP, _CLOSER, _DIGIT, _LOWER, _UPPER, _CASELESS = range(8)
# Sentence terminators, and the closing quotes and brackets that may follow them.
_STOPS = ".!?…。！？।؟"
_CLOSERS = "\"')]»”’」"
_MEASURE_BINS = 8


@dataclass(frozen=True)
class Labeller:
    """A labelling rule that votes once a measure reaches its `good` or `junk` threshold, and abstains in between.

    It also abstains on texts with fewer than `min_words` words, where the measure is unreliable. A `circumstantial`
    labeller only detects that a typical prose feature is missing, which is also true of valid text such as
    transcripts. The other labellers detect actual defects.
    """

    measure: str
    good: float
    junk: float
    min_words: int = 1
    circumstantial: bool = False


LABELLERS = (
    Labeller("symbol_share", good=0.07, junk=0.11),
    Labeller("capital_share", good=0.2, junk=0.5),
    Labeller("digit_share", good=0.2, junk=0.5),
    Labeller("wordless_share", good=0.1, junk=0.2),
    Labeller("cluttered_share", good=0.1, junk=0.3),
    Labeller("plain_word_share", good=0.8, junk=0.65, min_words=5),
    Labeller(
        "lower_case_pair_share", good=0.4, junk=0.25, min_words=8, circumstantial=True
    ),
    Labeller(
        "short_word_share", good=0.15, junk=0.08, min_words=20, circumstantial=True
    ),
    Labeller(
        "sentence_end_share", good=0.02, junk=0.005, min_words=30, circumstantial=True
    ),
    Labeller(
        "unfinished_line_share", good=0.1, junk=0.6, min_words=8, circumstantial=True
    ),
    Labeller("echo_share", good=0.1, junk=0.25, min_words=5),
    Labeller("top_word_share", good=0.15, junk=0.25, min_words=15),
    Labeller("repeated_trigram_share", good=0.25, junk=0.5),
    Labeller("repeated_line_share", good=0.35, junk=0.6),
)


@cache
def _build_character_classes() -> np.ndarray:
    class_by_category = {
        "Ll": _LOWER,
        "Lu": _UPPER,
        "Lt": _UPPER,
        "Nd": _DIGIT,
        "Zs": _SPACE,
    }
    class_by_category |= dict.fromkeys(["Lo", "Lm", "Mn", "Mc"], _CASELESS)
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (class_by_category.get(category, _SYMBOL) for category in categories), np.uint8
    )
    for characters, char_class in (
        (" \t\n\v\f\r", _SPACE),
        (_STOPS, _STOP),
        (_CLOSERS, _CLOSER),
    ):
        classes[list(map(ord, characters))] = char_class
    return classes


class TextSignals:
    """Signals for a batch of texts: the classes of each word's first and last characters, and per-text `measures`."""

    def __init__(self, texts: list[str]) -> None:
        words = self.words = TokenizedTexts.of(texts, spaced_alphabet())
        self.hashes = words.hashes()
        self.owners = words.owners
        self.lengths = words.ends - words.starts
        classes = _build_character_classes().take(words.points)
        self.first, self.second_last, self.last = (
            classes[offsets]
            for offsets in (words.starts, words.ends - 2, words.ends - 1)
        )
        self.measures = (
            self._character_measures(classes)
            | self._word_measures()
            | self._repetition_measures()
        )

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeller."""
        votes = np.full((len(self.words.counts), len(LABELLERS)), ABSTAIN, np.int8)
        for column, labeller in enumerate(LABELLERS):
            junk_score = (self.measures[labeller.measure] - labeller.good) / (
                labeller.junk - labeller.good
            )
            has_min_words = self.words.counts >= labeller.min_words
            votes[has_min_words & (junk_score <= 0), column] = GOOD
            votes[has_min_words & (junk_score >= 1), column] = JUNK
        return votes

    def features(self) -> np.ndarray:
        """Return hashed features per text: sqrt frequencies of words, shapes and shape bigrams, plus binned measures."""
        num_texts = len(self.words.counts)
        word_counts = np.maximum(self.words.counts, 1)
        shapes = mix64(
            ((np.minimum(self.lengths // 4, 3) * 8 + self.first) * 8 + self.second_last)
            * 8
            + self.last
        )
        within_text = self.owners[1:] == self.owners[:-1]
        hashes = np.concatenate(
            [self.hashes, shapes, ngram_hashes(shapes, 2)[within_text]]
        )
        flat_indices = np.concatenate(
            [self.owners, self.owners, self.owners[1:][within_text]]
        ) * NUM_FEATURES + _hash_to_feature_index(hashes)
        features = np.sqrt(
            np.bincount(flat_indices, minlength=num_texts * NUM_FEATURES).reshape(
                num_texts, -1
            )
            / word_counts[:, None]
        )

        length_bucket = np.digitize(word_counts, [8, 20])
        for measure_id, values in enumerate(self.measures.values(), 1):
            bins = (np.sqrt(np.nan_to_num(values, nan=4)) * _MEASURE_BINS).astype(
                np.int64
            )
            features[
                np.arange(num_texts),
                _hash_to_feature_index(
                    mix64(measure_id << 32 | length_bucket << 16 | bins)
                ),
            ] += 0.5
        return features

    def _share(self, word_mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_mask)[self.words.bounds]) / np.maximum(
            self.words.counts, 1
        )

    def _character_measures(self, classes: np.ndarray) -> dict[str, np.ndarray]:
        num_texts = len(self.words.counts)
        flat_indices = (
            np.repeat(np.arange(num_texts) * 8, np.diff(self.words.origins))
            + classes[1:]
        )
        class_counts = (
            np.bincount(flat_indices, minlength=num_texts * 8).reshape(num_texts, 8).T
        )
        non_space_counts = np.maximum(class_counts[_SYMBOL:].sum(axis=0), 1)
        # Heuristics based on space-separated, lower-case words do not apply to caseless scripts.
        self._if_cased = np.where(
            class_counts[_CASELESS] > class_counts[_LOWER] + class_counts[_UPPER],
            np.nan,
            1,
        )
        return {
            "symbol_share": class_counts[_SYMBOL:_DIGIT].sum(axis=0) / non_space_counts,
            "capital_share": class_counts[_UPPER]
            / np.maximum(class_counts[_LOWER:].sum(axis=0), 1),
            "digit_share": class_counts[_DIGIT] / non_space_counts,
        }

    def _word_measures(self) -> dict[str, np.ndarray]:
        first = self.first
        second_last = self.second_last
        last = self.last
        is_sentence_end = ((last == _STOP) & (second_last >= _CLOSER)) | (
            (last == _CLOSER) & (second_last == _STOP)
        )
        is_symbol_token = np.maximum(np.maximum(first, second_last), last) < _DIGIT
        has_trailing_symbols = (
            (last <= _STOP) & (second_last <= _STOP) & (second_last > _SPACE)
        )
        is_lower_case = (first == _LOWER) & (last == _LOWER)
        is_lower_case_pair = (
            is_lower_case
            & (np.roll(first, -1) == _LOWER)
            & (np.diff(self.owners, append=-1) == 0)
        )

        line_bounds = self._line_bounds()
        return {
            "wordless_share": self._share(is_symbol_token),
            "cluttered_share": self._share(has_trailing_symbols),
            "plain_word_share": self._share(
                ~is_symbol_token
                & ~has_trailing_symbols
                & ((last != _UPPER) | (self.lengths == 1))
            ),
            "lower_case_pair_share": self._share(is_lower_case_pair) * self._if_cased,
            "short_word_share": self._share(is_lower_case & (self.lengths <= 3))
            * self._if_cased,
            "sentence_end_share": self._share(is_sentence_end),
            "unfinished_line_share": self._share(
                np.repeat(~is_sentence_end[line_bounds[1:] - 1], np.diff(line_bounds))
            ),
        }

    def _repetition_measures(self) -> dict[str, np.ndarray]:
        hashes = self.hashes
        text_indices = self.owners
        word_counts = np.maximum(self.words.counts, 1)
        repeats_recent_word = np.zeros(len(hashes), bool)
        for lag in (1, 2):
            repeats_recent_word[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
                text_indices[lag:] == text_indices[:-lag]
            )
        top_word_counts = np.zeros(len(word_counts), np.int64)
        np.maximum.at(top_word_counts, *_count_hashes_per_text(text_indices, hashes))

        within_text = text_indices[2:] == text_indices[:-2]
        line_starts = self._line_bounds()[:-1]
        return {
            "echo_share": self._share(repeats_recent_word),
            "top_word_share": top_word_counts / word_counts,
            "repeated_trigram_share": self._repeated(
                text_indices[2:][within_text], ngram_hashes(hashes, 3)[within_text]
            ),
            "repeated_line_share": self._repeated(
                text_indices[line_starts], np.add.reduceat(hashes, line_starts)
            ),
        }

    def _line_bounds(self) -> np.ndarray:
        """Return the index of the first word of each non-blank line, followed by the total word count."""
        return np.unique(
            np.searchsorted(
                self.words.starts, np.flatnonzero(self.words.points == ord("\n"))
            )
        )

    def _repeated(self, text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        num_texts = len(self.words.counts)
        total, distinct = (
            np.bincount(indices, minlength=num_texts)
            for indices in (
                text_indices,
                _count_hashes_per_text(text_indices, hashes)[0],
            )
        )
        return (total - distinct) / np.maximum(total, 1)


def _count_hashes_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    distinct, counts = np.unique(
        text_indices << 48 | (hashes >> 16).view(np.int64), return_counts=True
    )
    return distinct >> 48, counts


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & NUM_FEATURES - 1
