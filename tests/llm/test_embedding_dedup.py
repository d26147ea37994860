from __future__ import annotations

import math

import numpy as np

from tests.llm.corpus import compute_component_ids, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.embedding_dedup import ForestConfig, find_near_duplicate_vectors


def collect_duplicate_groups(spark, rows, **options):
    vectors = with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>, label int", rows)
    )
    return collect_sorted_rows(
        find_near_duplicate_vectors(vectors.repartition(3), **options)
    )


def make_vector_rows(vectors, labels):
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


def brute_force_groups(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = compute_component_ids(
        len(unit_vectors), np.argwhere(adjacency).tolist()
    )
    return list(
        zip(range(len(unit_vectors)), adjacency.sum(axis=1).tolist(), components)
    )


def test_pairs_near_threshold_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.tile(rng.normal(size=(1000, 48)), (3, 1)) + rng.normal(
        0, 0.14, (3000, 48)
    )
    labels = rng.integers(0, 2, 3000)
    expected = brute_force_groups(vectors, labels)
    assert 500 < sum(degree for _, degree, _ in expected) < 2500
    assert (
        collect_duplicate_groups(spark, make_vector_rows(vectors, labels)) == expected
    )


def test_dense_cluster_counts_are_exact_across_distributed_splits_and_tiles(spark):
    rng = np.random.default_rng(2)
    dense_cluster = rng.normal(size=32) + rng.normal(0, 0.12, (200, 32))
    vectors = np.concatenate(
        [
            rng.normal(size=(400, 32)),
            dense_cluster,
            dense_cluster[:5].repeat(20, axis=0),
        ]
    )
    labels = np.zeros(len(vectors), int)
    forest = ForestConfig(leaf_size=20, task_size=190, tile_size=60)
    assert collect_duplicate_groups(
        spark, make_vector_rows(vectors, labels), forest=forest
    ) == brute_force_groups(vectors, labels)


def test_local_and_distributed_tree_splits_agree_and_never_overcount(spark):
    rng = np.random.default_rng(3)
    vectors = np.tile(rng.normal(size=(400, 32)), (2, 1)) + rng.normal(
        0, 0.12, (800, 32)
    )
    labels = np.zeros(800, int)
    local_result, distributed_result = (
        collect_duplicate_groups(
            spark,
            make_vector_rows(vectors, labels),
            forest=ForestConfig(trees=1, leaf_size=10, spill=0.1, task_size=size),
        )
        for size in (1000, 300)
    )
    exact_result = brute_force_groups(vectors, labels)
    assert local_result == distributed_result != exact_result
    assert all(
        approx_row[1] <= exact_row[1]
        for approx_row, exact_row in zip(local_result, exact_result)
    )


def test_invalid_vectors_never_match_but_rows_with_null_or_duplicate_ids_do(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)
    ] + [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None)]
    unmatched_rows += [(32, [1.0, 1.0], 2), (33, [1.0, 1.0, 0.0], 1)]
    matched_rows = [
        (None, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    expected = [(vec_id, 3, 2) for vec_id, _, _ in matched_rows] + [
        (vec_id, 0, vec_id) for vec_id, _, _ in unmatched_rows
    ]
    assert collect_duplicate_groups(spark, unmatched_rows + matched_rows) == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(spark, []) == []
