from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.decontamination import (
    find_best_match_end,
    drop_contaminated,
    find_benchmark_items,
)

QUESTION = "Which river flows through the made-up town of Ülm?"


def make_benchmark_df(spark, items):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", items))


def reference_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (symbol != pattern_symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_edited_items_match_brute_force(spark, block_bytes):
    items = [words(size, size) for size in (5, 8, 13, 16, 31, 70, 100)]
    tokenized_docs = []
    for seed in range(200, 320):
        item = items[seed % len(items)]
        tokenized_docs.append(
            words(seed, seed % 9)
            + apply_random_edits(item, seed % (len(item) // 2), seed)
            + words(seed + 500, seed % 4)
        )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, doc_words in enumerate(tokenized_docs)
        for item_id, item in enumerate(items)
        if (distance := reference_best_match(item, doc_words)[0]) <= len(item) // 4
    ]
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_items(
        make_documents_df(spark, map(" ".join, tokenized_docs)),
        benchmark,
        block_bytes=block_bytes,
    )
    assert 30 < len(expected) < 110
    assert (
        collect_sorted_rows(
            matches_df.selectExpr("doc_id", "inline(matches)"),
            "doc_id",
            "item_id",
            "distance",
        )
        == expected
    )


def test_locates_reformatted_item_at_end_of_long_text(spark):
    prefix = prose(1, 9000) + " \U0001f600 "
    reformatted = "WHICH river\nflows, through “the” made up town of üLM"
    benchmark = make_benchmark_df(
        spark, [(4, QUESTION), (4, QUESTION), (None, "東京は日本の首都です")]
    )
    docs = make_documents_df(
        spark, [f"{prefix}{reformatted}! {QUESTION}", "はい、東京は日本の首都です。"]
    )
    expected = [
        (0, [(4, 0, len(prefix), len(prefix + reformatted))]),
        (1, [(None, 0, 3, 13)]),
    ]
    assert collect_sorted_rows(find_benchmark_items(docs, benchmark)) == expected


def test_only_contaminated_rows_are_dropped(spark):
    clean_texts = [*EDGE_CASE_TEXTS, prose(1), QUESTION[:25], QUESTION[25:]]
    docs = make_documents_df(
        spark, [*clean_texts, QUESTION, QUESTION], ids=[None, 1] * 7
    ).coalesce(1)
    decontaminated_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, QUESTION), (2, None), (3, ""), (4, "the")])
    )
    assert decontaminated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(decontaminated_df, "text") == collect_sorted_rows(
        make_documents_df(spark, clean_texts), "text"
    )


def test_empty_tables(spark):
    assert collect_sorted_rows(
        find_benchmark_items(
            make_documents_df(spark, [QUESTION]), make_benchmark_df(spark, [])
        )
    ) == [(0, [])]
    assert collect_sorted_rows(
        find_benchmark_items(
            make_documents_df(spark, [QUESTION]), make_benchmark_df(spark, [(1, "")])
        )
    ) == [(0, [])]
    assert (
        collect_sorted_rows(
            find_benchmark_items(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
            )
        )
        == []
    )
