"""Vectorized word tokenization and hashing for chunks of texts."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillhouse.llm.tasks import lengths_to_offsets

# An alphabet maps each code point to a symbol, or to 0 for word separators. This bit marks a single-character word.
_SINGLE_CHAR_WORD_FLAG = 1 << 21
# Kana and the CJK ideographs, which are written without spaces.
_UNSPACED_SCRIPTS = [(0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32400)]
# The constants of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@cache
def spaced_alphabet() -> np.ndarray:
    """Return an alphabet that splits on ASCII whitespace and lowercases A to Z."""
    symbols = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    symbols[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    symbols[list(b" \t\n\v\f\r")] = 0
    return symbols


@cache
def plain_alphabet() -> np.ndarray:
    """Return an alphabet for lowercased runs of Unicode letters, marks and digits. Each kana or ideograph is a word."""
    characters = map(chr, range(sys.maxunicode + 1))
    lowercased = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in characters
    )
    symbols = np.fromiter(lowercased, np.uint32)
    for start, end in _UNSPACED_SCRIPTS:
        script = symbols[start:end]
        script[script > 0] |= _SINGLE_CHAR_WORD_FLAG
    return symbols


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each n-gram of `width` consecutive hashes, indexed by start position."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    ngrams = np.full(num_ngrams, width, np.uint64)
    for shift in range(width):
        ngrams *= _GOLDEN
        ngrams += hashes[shift : shift + num_ngrams]
    return mix64(ngrams)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, concatenated with a newline after each text.

    Text `i` starts at `points[origins[i]]` and contains words `bounds[i]:bounds[i + 1]`. Each word spans
    `points[start:end]`.
    """

    points: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    _symbol_sums: np.ndarray
    _first_symbols: np.ndarray

    @classmethod
    def of(cls, texts: list[str], alphabet: np.ndarray) -> TokenizedTexts:
        points = code_points("\n".join(["", *texts, ""]))
        symbols = alphabet.take(points)
        in_word = symbols > 0
        is_single_char = symbols >= _SINGLE_CHAR_WORD_FLAG
        boundaries = (
            np.flatnonzero(
                (in_word[1:] != in_word[:-1]) | is_single_char[1:] | is_single_char[:-1]
            )
            + 1
        )
        starts = boundaries[in_word[boundaries]]
        ends = boundaries[in_word[boundaries - 1]]

        # A word's hash sums its (position, symbol) hashes, so prefix hashes can reuse the same cumulative sums.
        word_offsets = lengths_to_offsets(ends - starts)
        char_positions = np.arange(word_offsets[-1]) - np.repeat(
            word_offsets[:-1], ends - starts
        )
        prefix_sums = np.zeros(len(char_positions) + 1, np.uint64)
        np.cumsum(mix64(char_positions << 22 | symbols[in_word]), out=prefix_sums[1:])
        text_offsets = lengths_to_offsets(len(text) + 1 for text in texts) + 1
        return cls(
            points,
            text_offsets,
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
            prefix_sums,
            word_offsets,
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_length` characters."""
        starts = self._first_symbols[:-1]
        ends = self._first_symbols[1:]
        ends = (
            ends if prefix_length is None else np.minimum(ends, starts + prefix_length)
        )
        return mix64(
            self._symbol_sums[ends]
            - self._symbol_sums[starts]
            + np.uint64(prefix_length or 0)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
