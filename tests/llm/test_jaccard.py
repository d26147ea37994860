from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    compute_component_ids,
    words,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import jaccard
from tillhouse.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups


def brute_force_groups(texts, percent=75, width=5):
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[n : n + width])
                for n in range(max(len(tokens) - width + 1, 1))
            }
            if tokens
            else set()
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (m, n)
        for (m, a), (n, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    return list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            compute_component_ids(len(texts), edges),
        )
    )


def collect_duplicate_groups(docs, **options):
    return collect_sorted_rows(
        find_near_duplicate_groups(docs, **options),
        "doc_id",
        "n_shingles",
        "component_id",
    )


def test_duplicates_transitive_chains_and_edge_cases_match_brute_force(spark):
    chain = words(1, 400)
    long_text = words(2, 60_000)
    boilerplate = words(3, 70)
    texts = [
        " ".join(apply_random_edits(words(seed % 5, 120), seed % 7, seed))
        for seed in range(10, 160)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        " ".join(words(seed, 4 + seed % 20) + boilerplate) for seed in range(200, 240)
    ]
    texts += [
        " ".join(long_text),
        " ".join(long_text[:50_000]),
        " ".join(long_text[:30_000]),
    ]
    texts += [
        "One two",
        "oNE\t\vTWO ",
        "one two two",
        "É",
        "é",
        "a a a a a a a a",
        "a a a a a",
        *EDGE_CASE_TEXTS * 2,
    ]
    assert collect_duplicate_groups(
        make_documents_df(spark, texts)
    ) == brute_force_groups(texts)


@pytest.mark.parametrize("percent", [60, 75])
def test_finds_edges_not_covered_by_central_groups(spark, percent):
    rng = random.Random(percent)
    texts = [" ".join(rng.sample(words(0, 30), rng.randint(3, 8))) for _ in range(700)]
    actual = collect_duplicate_groups(
        make_documents_df(spark, texts), min_percent=percent, shingle_words=1, tile=7
    )
    assert actual == brute_force_groups(texts, percent, 1)


def test_similarity_threshold_is_inclusive(spark):
    first, second = words(1, 104), words(2, 104)
    texts = [" ".join(tokens) for tokens in (first, first[:79], second, second[:78])]
    assert collect_duplicate_groups(make_documents_df(spark, texts)) == [
        (0, 100, 0),
        (1, 75, 0),
        (2, 100, 2),
        (3, 74, 3),
    ]


def test_large_duplicate_group_needs_few_verifications_per_document(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard._PrefixJoin._verified
    monkeypatch.setattr(
        jaccard._PrefixJoin,
        "_verified",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_verify(join, pairs),
    )
    texts = [
        " ".join(apply_random_edits(words(0, 200), seed % 4, seed))
        for seed in range(3000)
    ]
    assert {
        component
        for _, _, component in collect_duplicate_groups(make_documents_df(spark, texts))
    } == {0}
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (" ".join(words(seed, 30)) for seed in range(4))
    docs = make_documents_df(
        spark, [a, a, a, b, c, d, None, ""], ids=[7, 7, None, 7, None, -1, 8, 9]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == {
        (7, a),
        (7, b),
        (None, c),
        (-1, d),
        (8, None),
        (9, ""),
    }
    assert deduplicated_df.count() == 6


def test_empty_input_returns_no_groups(spark):
    assert collect_duplicate_groups(make_documents_df(spark, [])) == []


def test_deduplication_shuffles_documents_once(spark, like_a_cluster):
    docs = spark.range(4).selectExpr("id AS doc_id", "string(id) AS text")
    assert (
        drop_near_duplicates(docs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
