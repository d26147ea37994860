"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

_SYLLABLES = [consonant + vowel for consonant in "bdklmnprstvz" for vowel in "aeiouéü"]
_STOP_WORDS = ["the", "of", "and", "a", "to", "in", "is"]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "doc",
    "block",
    "size",
    "digest",
    "score",
    "matches",
    "spans",
    "tag",
    "range",
    "a.b",
    "point",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "\x00",
    "\ufeffé\U0001f600 \u00a0\u2028 İß",
    "日本語の文。もう一つ。",
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed: int, num_sentences: int = 12) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for _ in range(num_sentences):
        content_words = words(rng.getrandbits(48), rng.randint(8, 16))
        sentence_words = [
            rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word
            for word in content_words
        ]
        parts += [" ".join(sentence_words).capitalize() + ".", rng.choice("   \n")]
    return "".join(parts[:-1])


def apply_random_edits(original: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of the word list with random insertions, deletions and substitutions."""
    rng, result = random.Random(seed), list(original)
    for new_word in words(rng.getrandbits(48), num_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice(
            [[], [new_word], [new_word, result[index]]]
        )
    return result


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition documents DataFrame with null metadata and extra columns with conflicting names."""
    texts = list(texts)
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    ).repartition(3)
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def compute_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]
