"""Corpus-wide deduplication of lines and paragraphs.

Each unit is normalised and hashed, digests are grouped globally, and only the first occurrence is kept. Long units
are hashed per sentence, because a whole-line hash would miss a duplicate passage embedded in a longer line.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.rows import (
    document_key,
    replace_spans,
    skew_join,
    text_or_empty,
    working_tables,
)
from tillhouse.llm.tasks import map_texts
from tillhouse.scratch import materialize

# Unit separators, including any trailing blank lines.
_SEPARATOR_PATTERNS = {
    "line": re.compile(r"\n(?:\s*\n)?"),
    "paragraph": re.compile(r"\n\s*\n"),
}
_SENTENCE_END = re.compile(r"[.!?。！？](?:\s+|(?<![.!?]))")
_UNIT_ARROW_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "start": pa.int32(),
        "length": pa.int32(),
        "break_length": pa.int32(),
        "opens": pa.bool_(),
        "stands_alone": pa.bool_(),
    }
)
_UNIT_SCHEMA = "digest binary, start int, length int, break_length int, opens boolean, stands_alone boolean"


@dataclass(frozen=True)
class UnitConfig:
    """Text splitting settings, and the minimum lengths that rule out coincidental duplicates.

    `kind` is `line` or `paragraph`. Units over `longest` characters are split into sentences. A duplicate line or
    paragraph is removed if it has at least `min_whole_chars` normalised characters. Other duplicates are removed only
    as part of a run of consecutive duplicate units spanning at least `min_stretch_chars` characters.
    """

    kind: str = "line"
    longest: int = 120
    min_whole_chars: int = 16
    min_stretch_chars: int = 50

    def __post_init__(self) -> None:
        if self.kind not in _SEPARATOR_PATTERNS:
            raise ValueError(f"kind must be one of {', '.join(_SEPARATOR_PATTERNS)}")

    def of(self, text: str) -> Iterator[tuple]:
        start = 0
        for end, next_start in [
            *(match.span() for match in _SEPARATOR_PATTERNS[self.kind].finditer(text)),
            (len(text),) * 2,
        ]:
            offsets = [start]
            if end - start > self.longest:
                offsets += [
                    offset
                    for match in _SENTENCE_END.finditer(text, start, end)
                    if (offset := match.end()) < end
                ]
            for unit_start, unit_end in pairwise([*offsets, end]):
                if normalised := normalise_unit(text[unit_start:unit_end]):
                    is_standalone = (
                        len(offsets) == 1 and len(normalised) >= self.min_whole_chars
                    )
                    digest = xxhash.xxh3_128_digest(normalised.encode())
                    break_length = next_start - end if unit_end == end else 0
                    yield digest, unit_start, unit_end - unit_start, break_length, unit_start == start, is_standalone
            start = next_start


def normalise_unit(unit: str) -> str:
    """Apply NFKC normalisation and case folding, and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def remove_repeated_units(
    docs: DataFrame, config: UnitConfig = UnitConfig(), rank: Column | str = "doc_id"
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the `removed` spans (original code point offsets, end exclusive).

    Keeps the first occurrence of each unit in the document with the lowest `rank` (nulls last). Ties are broken by the
    lower `doc_id`, then by text hash. Removing a line also removes its line break.

    Null text is returned as an empty string, and blank lines never count as duplicates. Rows with the same `doc_id`
    and text are treated as one document and get the same result.
    """
    rank = col(rank) if isinstance(rank, str) else rank
    document = struct(
        rank.isNull().alias("unranked"), rank.alias("rank"), document_key().alias("key")
    )
    schema = f"document {docs.select(document).dtypes[0][1]}, {_UNIT_SCHEMA}"

    def split_into_units(documents: pa.Array, texts: list[str]) -> dict[str, pa.Array]:
        units = pa.array(
            [list(config.of(text)) for text in texts], pa.list_(_UNIT_ARROW_TYPE)
        )
        text_indices = np.repeat(np.arange(len(texts)), units.value_lengths())
        return {
            "document": documents.take(text_indices),
            **dict(zip(_UNIT_ARROW_TYPE.names, units.flatten().flatten())),
        }

    with working_tables(docs.sparkSession) as store:
        occurrences = store(map_texts(docs, document, split_into_units, schema))
        removal_spans = materialize(
            _build_removal_spans(
                _find_duplicate_occurrences(occurrences), config.min_stretch_chars
            )
        )

    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    removed = coalesce("removed", array())
    deduplicated_text = replace_spans(col("text"), removed, lambda span: lit(""))
    return texts.join(removal_spans, "key", "left").select(
        "key.doc_id", deduplicated_text.alias("text"), removed.alias("removed")
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    first_occurrences = (
        occurrences.groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min(struct("document", "start")).alias("earliest"),
        )
        .filter("copies > 1")
        .selectExpr(
            "digest",
            "earliest.document.key AS kept_key",
            "earliest.start AS kept_start",
        )
    )
    units = occurrences.withColumn("key", col("document.key")).drop("document")
    duplicates = skew_join(units, first_occurrences, "digest").filter(
        "key != kept_key OR start != kept_start"
    )
    return duplicates.selectExpr(
        "key", "start", "start + length AS end", "break_length", "opens", "stands_alone"
    )


def _build_removal_spans(duplicates: DataFrame, min_chars: int) -> DataFrame:
    """Build each document's `removed` spans from standalone duplicates and duplicate runs of at least `min_chars`."""
    next_start = col("end") + col("break_length")
    run_window = Window.partitionBy("key", "stretch")

    def assign_run_ids(units: DataFrame) -> DataFrame:
        doc_window = Window.partitionBy("key").orderBy("start")
        with_gap_flag = units.withColumn(
            "detached", col("start") > lag(next_start).over(doc_window)
        )
        return with_gap_flag.withColumn(
            "stretch", count_if("detached").over(doc_window)
        )

    with_run_length = assign_run_ids(duplicates).withColumn(
        "chars", F.max("end").over(run_window) - F.min("start").over(run_window)
    )
    end = when(min_by("opens", "start"), F.max(next_start)).otherwise(F.max("end"))
    return (
        assign_run_ids(
            with_run_length.filter(col("stands_alone") | (col("chars") >= min_chars))
        )
        .groupBy("key", "stretch")
        .agg(F.min("start").alias("start"), end.alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )
