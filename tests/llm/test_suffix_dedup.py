from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import collect_sorted_rows
from tillhouse.llm import sorted_runs
from tillhouse.llm.sorted_runs import common_prefixes, decode_front_coded, merge_runs
from tillhouse.llm.suffix_dedup import remove_repeated_strings


def brute_force_dedup(texts, length):
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[n : n + length]
        for content in contents
        for n in range(len(content) - length + 1)
    )
    for doc_id, content in enumerate(contents):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if counts[content[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        yield doc_id, len(content), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def collect_merged_runs(runs):
    strings = [string for run in runs for string in run]
    lcp_array = [lcp for run in runs for lcp in common_prefixes(run)]
    assert (
        decode_front_coded(
            lcp_array, [string[lcp:] for string, lcp in zip(strings, lcp_array)]
        )
        == strings
    )
    bounds = list(accumulate(map(len, runs), initial=0))
    return [
        (strings[index], lcp) for index, lcp in merge_runs(strings, lcp_array, bounds)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=6).map(str.encode), max_size=6).map(sorted),
        max_size=9,
    )
)
def test_merge_yields_sorted_order_and_common_prefix_lengths(runs):
    ordered = sorted(string for run in runs for string in run)
    assert collect_merged_runs(runs) == [
        (b, len(os.path.commonprefix([a, b]))) for a, b in zip([b"", *ordered], ordered)
    ]


def test_merge_does_not_rescan_known_prefixes(monkeypatch):
    rng = random.Random(1)
    original_common_prefix = sorted_runs.common_prefix
    matched_lengths = []
    runs = [
        sorted(b"p" * 300 + bytes(rng.choices(b"ab", k=20)) for _ in range(50))
        for _ in range(13)
    ]
    strings = sum(runs, [])
    lcp_array = sum(map(common_prefixes, runs), [])

    def spy_common_prefix(a, b, known=0):
        matched_lengths.append(original_common_prefix(a, b, known) - known)
        return original_common_prefix(a, b, known)

    monkeypatch.setattr(sorted_runs, "common_prefix", spy_common_prefix)
    lcp_increase = sum(
        lcp for _, lcp in merge_runs(strings, lcp_array, range(0, 651, 50))
    ) - sum(lcp_array)
    assert sum(matched_lengths) == lcp_increase


@pytest.mark.parametrize("crowded_anchor", [20_000, 3])
def test_passage_dedup_matches_brute_force(spark, crowded_anchor):
    rng = random.Random(2)
    passage = prose(0, 20)
    long_text = prose(1, 2500)
    texts = [
        prose(seed, 3) + passage[rng.randrange(400) :][: rng.randrange(150, 500)]
        for seed in range(2, 90)
    ]
    digits = "".join(rng.choices("0123456789", k=900))
    texts += [
        f"{delimiter}{digits[:199]}{delimiter}{digits[300:500]}{delimiter}"
        for delimiter in "<>"
    ]
    texts += [digits[600:], digits[600:750], digits[750:]]
    texts += ["a" * 200, "b" * 201, "xyz" * 500, "é" * 150 + "è", "é" * 151]
    texts += [long_text, long_text[58_000:63_000], long_text[-300:], *EDGE_CASE_TEXTS]
    result = remove_repeated_strings(
        make_documents_df(spark, texts), crowded_anchor=crowded_anchor
    )
    assert collect_sorted_rows(result) == list(brute_force_dedup(texts, 200))


@pytest.mark.parametrize(
    ("length", "crowded_anchor"), [(6, 20_000), (13, 20_000), (14, 400), (25, 40)]
)
def test_binary_alphabet_dedup_matches_brute_force(spark, length, crowded_anchor):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [length, 8], k=rng.randrange(120)))
        for _ in range(200)
    ]
    result = remove_repeated_strings(
        make_documents_df(spark, texts), length, crowded_anchor
    )
    assert collect_sorted_rows(result) == list(brute_force_dedup(texts, length))


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    a, b = prose(1), prose(2)
    result = remove_repeated_strings(
        make_documents_df(spark, [a, a, b, None], ids=[1, 1, 1, None])
    )
    assert collect_sorted_rows(result, "doc_id", "kept") == [
        (None, b""),
        (1, b""),
        (1, b""),
        (1, b.encode()),
    ]


def test_text_is_shuffled_once(spark):
    result = remove_repeated_strings(make_documents_df(spark, [prose(1)] * 2))
    result.collect()
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(make_documents_df(spark, [])).collect() == []
