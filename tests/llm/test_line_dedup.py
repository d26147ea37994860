from __future__ import annotations

import random

from pyspark.sql.functions import col, when

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, words
from tests.support import collect_sorted_rows
from tillhouse.llm.line_dedup import UnitConfig, remove_repeated_units

FOOTER = "All rights reserved by nobody"


def test_line_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    lines = ["\U0001f600 " + " ".join(words(seed, 5)) for seed in range(400)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(150)]
    texts.append("\n".join(rng.choices(lines, k=20_000)))

    seen, expected = set(), []
    for text in texts:
        unique_lines = [
            line
            for line in text.splitlines(True)
            if not (line.strip() in seen or seen.add(line.strip()))
        ]
        expected.append("".join(unique_lines))
    result = collect_sorted_rows(remove_repeated_units(make_documents_df(spark, texts)))
    assert [text for _, text, _ in result] == expected
    for original, (_, text, removed_spans) in zip(texts, result):
        offsets = [
            0,
            *(offset for span in removed_spans for offset in span),
            len(original),
        ]
        assert (
            "".join(
                original[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            == text
        )


def test_normalizes_case_width_and_whitespace_and_keeps_short_lines(spark):
    texts = [f"Yes.\n{FOOTER}", "Yes.\n  ALL  rights reserved by Ｎobody\r\n\nEnd"]
    assert collect_sorted_rows(
        remove_repeated_units(make_documents_df(spark, texts))
    ) == [(0, texts[0], []), (1, "Yes.\nEnd", [(5, 40)])]


def test_removes_duplicate_passage_within_long_line_and_keeps_line_break(spark):
    passage, first, second = (prose(seed, 7).replace("\n", " ") for seed in range(3))
    texts = [f"{first} {passage}", f"{second} {passage}\nNext line"]
    result = collect_sorted_rows(
        remove_repeated_units(make_documents_df(spark, texts)), "doc_id", "text"
    )
    assert result == [(0, texts[0]), (1, f"{second} \nNext line")]


def test_paragraph_deduplication_requires_full_match(spark):
    texts = [f"{FOOTER}\nfirst", f"{FOOTER}\nsecond\n\n{FOOTER}\nfirst\n\nlast"]
    result = collect_sorted_rows(
        remove_repeated_units(make_documents_df(spark, texts), UnitConfig("paragraph")),
        "doc_id",
        "text",
    )
    assert result == [(0, texts[0]), (1, f"{FOOTER}\nsecond\n\nlast")]


def test_keeps_line_with_lowest_rank_with_nulls_last_and_id_tiebreak(spark):
    rank = when(col("doc_id") > 1, 5).when(col("doc_id") == 1, 9)
    result = remove_repeated_units(make_documents_df(spark, [FOOTER] * 4), rank=rank)
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (0, ""),
        (1, ""),
        (2, FOOTER),
        (3, ""),
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_ranks_last(spark):
    result = remove_repeated_units(
        make_documents_df(spark, [FOOTER] * 5, ids=[None, 4, 4, 6, 6])
    )
    fully_removed = "", [(0, len(FOOTER))]
    assert collect_sorted_rows(result) == [
        (None, *fully_removed),
        (4, FOOTER, []),
        (4, FOOTER, []),
        (6, *fully_removed),
        (6, *fully_removed),
    ]


def test_edge_case_texts_are_unchanged_and_empty_input_returns_no_rows(spark):
    result = collect_sorted_rows(
        remove_repeated_units(make_documents_df(spark, EDGE_CASE_TEXTS * 2))
    )
    assert result == [
        (doc_id, text or "", []) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    assert remove_repeated_units(make_documents_df(spark, [])).collect() == []
