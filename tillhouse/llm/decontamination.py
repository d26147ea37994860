"""Finding benchmark items in documents, even where they were edited.

An item that may differ in k words is cut into k + 1 pieces. Any k edits leave one piece whole, so exact piece hits
find every candidate. The words around a hit are then verified with Myers's bit-parallel edit distance (1999).
Documents stay where they are; the items come to them, in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.tasks import bounds_of, text_bytes, text_chunks, text_column
from tillhouse.llm.words import Words, gram_hashes, plain_alphabet
from tillhouse.scratch import checkpoint

ITEM_BLOCK_BYTES = 32 << 20

_FILTER_SLOTS_PER_PIECE = 16
_MATCH = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_MATCHES = "array<struct<item_id: long, distance: int, start: int, end: int>>"


@dataclass(frozen=True)
class Tolerance:
    """An item matches with up to `error_percent` percent of its words inserted, deleted or replaced.

    Case, punctuation and spacing never count. Items of fewer than `min_words` words occur in any text by chance, and
    are not looked for.
    """

    error_percent: int = 25
    min_words: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100 or self.min_words < 1:
            raise ValueError(
                "error_percent must be from 0 to 99, and min_words at least 1"
            )

    def budget(self, words: int) -> int:
        return words * self.error_percent // 100


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """`doc_id` and its `matches` with the items (`item_id`, `text`) of a benchmark, sorted by item.

    A match has the `item_id`, the `distance` in words, and the `start` and `end` in code points of the item's closest
    occurrence; of equally close ones, the first. A null or empty text, of a document or an item, matches nothing.
    Repeated items count once, and a null `item_id` is reported as it is.
    """
    found = _with_matches(
        docs.select("doc_id", "text"), benchmark, tolerance, block_bytes
    )
    return found.select("doc.doc_id", "matches")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """The documents in which `find_benchmark_items` finds nothing."""
    return (
        _with_matches(docs, benchmark, tolerance, block_bytes)
        .filter(F.size("matches") == 0)
        .select("doc.*")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance, block_bytes: int
) -> DataFrame:
    """Documents as `doc` and `matches`, after one pass per block of items. No task holds two blocks at once."""
    found = docs.select(
        struct("*").alias("doc"), array().cast(_MATCHES).alias("matches")
    )
    for number, items in enumerate(_item_blocks(benchmark, block_bytes)):
        texts = (checkpoint(found) if number else found).select("*", "doc.text")
        found = texts.select(
            "doc",
            concat("matches", _matches_with(docs, items, tolerance)).alias("matches"),
        )
    return found.withColumn("matches", sort_array("matches"))


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """The distinct items, dealt by hash into as many blocks of about `block_bytes` as their measured size needs."""
    items = benchmark.select(col("item_id").cast("long"), text_bytes()).distinct()
    size = items.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(blocks)) == block
        ).toArrow()


def _matches_with(docs: DataFrame, items: pa.Table, tolerance: Tolerance) -> Column:
    index = docs.sparkSession.sparkContext.broadcast(_PieceIndex(items, tolerance))
    return text_column(
        docs.sparkSession, lambda texts: index.value.matches(texts), _MATCHES
    )


class _PieceIndex:
    """The words of a block of items, and their pieces sorted by hash."""

    def __init__(self, items: pa.Table, tolerance: Tolerance) -> None:
        self.tolerance = tolerance
        self.item_ids = items["item_id"].to_pylist()
        item_words = [np.empty(0, np.uint64)]
        for texts in text_chunks(items["text"]):
            words = Words.of(texts, plain_alphabet())
            item_words += np.split(words.hashes(), words.bounds[1:-1])
        self.words = np.concatenate(item_words)
        self.bounds = bounds_of(map(len, item_words[1:]))

        pieces = np.fromiter(
            self._pieces(),
            [("hash", "u8"), ("item", "i4"), ("offset", "i4"), ("width", "i4")],
        )
        pieces = pieces[np.argsort(pieces["hash"])]
        self.hashes = pieces["hash"].copy()
        self.origins = np.column_stack([pieces["item"], pieces["offset"]])
        self.widths = np.unique(pieces["width"]).tolist()
        self.occupied = np.zeros(
            1 << (len(pieces) * _FILTER_SLOTS_PER_PIECE).bit_length(), bool
        )
        self.occupied[self._slots(self.hashes)] = True

    def _pieces(self) -> Iterator[tuple]:
        for item in range(len(self.item_ids)):
            words = self._words_of(item)
            if len(words) >= self.tolerance.min_words:
                count = self.tolerance.budget(len(words)) + 1
                grams = {
                    width: gram_hashes(words, width)
                    for width in (len(words) // count, -(-len(words) // count))
                }
                for start, end in pairwise(
                    len(words) * piece // count for piece in range(count + 1)
                ):
                    yield grams[end - start][start], item, start, end - start

    def _words_of(self, item: int) -> np.ndarray:
        return self.words[self.bounds[item] : self.bounds[item + 1]]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self.occupied) - 1

    def matches(self, texts: list[str]) -> pa.Array:
        words = Words.of(texts, plain_alphabet())
        hashes = words.hashes()
        found = [[] for _ in texts]
        for (text, item), alignments in self._alignments(hashes, words.owners).items():
            pattern = self._words_of(item).tolist()
            budget = self.tolerance.budget(len(pattern))
            regions = _regions(
                alignments, len(pattern), budget, *words.bounds[text : text + 2]
            )
            closest = (
                (*closest_end(pattern, hashes[first:end].tolist()), first)
                for first, end in regions
            )
            distance, length, first = min(closest, key=lambda each: each[0])
            if distance <= budget:
                end, origin = first + length, words.origins[text]
                start = (
                    end
                    - closest_end(pattern[::-1], hashes[first:end][::-1].tolist())[1]
                )
                span = words.starts[start] - origin, words.ends[end - 1] - origin
                found[text].append((self.item_ids[item], distance, *span))
        return pa.array(found, pa.list_(_MATCH))

    def _alignments(
        self, hashes: np.ndarray, owners: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """By text and item, the words at which the item would start if one of its pieces is where it belongs."""
        alignments = defaultdict(set)
        for width in self.widths:
            grams = gram_hashes(hashes, width)
            places = np.flatnonzero(self.occupied[self._slots(grams)])
            firsts, ends = (
                np.searchsorted(self.hashes, grams[places], side)
                for side in ("left", "right")
            )
            for place, first, end in np.column_stack([places, firsts, ends])[
                ends > firsts
            ].tolist():
                for item, offset in self.origins[first:end].tolist():
                    alignments[owners[place], item].add(place - offset)
        return alignments


def _regions(
    alignments: set[int], length: int, budget: int, first: int, end: int
) -> list[list[int]]:
    """The stretches of the words `first` to `end` that can hold a match. Overlapping ones are joined and read once."""
    regions: list[list[int]] = []
    for start in sorted(alignments):
        region = [max(start - budget, first), min(start + length + budget, end)]
        if regions and region[0] <= regions[-1][1]:
            regions[-1][1] = region[1]
        else:
            regions.append(region)
    return regions


def closest_end(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """The least edit distance between a pattern and any stretch of a text, and where the first such stretch ends.

    A column of the distance table is held as two bit vectors, of the rows where it rises and where it falls.
    """
    rows_of: dict = defaultdict(int)
    for row, symbol in enumerate(pattern):
        rows_of[symbol] |= 1 << row
    all_rows = (1 << len(pattern)) - 1
    last_row = 1 << len(pattern) - 1
    rises, falls, distance = all_rows, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        equal = rows_of.get(symbol, 0)
        same_diagonal = ((equal & rises) + rises ^ rises) | equal | falls
        grew = falls | ~(same_diagonal | rises)
        shrank = rises & same_diagonal
        if grew & last_row:
            distance += 1
        elif shrank & last_row:
            distance -= 1
            best = min(best, (distance, end))
        grew <<= 1
        rises = (shrank << 1 | ~(same_diagonal | grew)) & all_rows
        falls = grew & same_diagonal & all_rows
    return best
