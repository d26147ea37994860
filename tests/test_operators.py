"""Test the distributed operators against brute-force results on skewed data."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import ceil, expr, spark_partition_id

from tests.support import make_df, collect_sorted_rows
from tillhouse.operators import joins
from tillhouse.operators.batches import Batches
from tillhouse.operators.constraints import ConstraintError, enforce
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.months import trim_boundary_months
from tillhouse.operators.pairs import OverlapThreshold, overlapping_pairs
from tillhouse.operators.quantiles import MEDIAN, exact_quantiles
from tillhouse.operators.rows import (
    MissingColumnError,
    conform_schema,
    dedup_by_key,
    stamp_load_time,
)
from tillhouse.operators.running import (
    max_before,
    min_after,
    with_running_aggregates,
    with_running_aggregates_by_ordinal,
    sum_before,
)
from tillhouse.tables import Field, Table

pytestmark = pytest.mark.usefixtures("like_a_cluster")

rng = random.Random(3)
ORDINALS = sorted(
    [
        -(2**63),
        *rng.sample(range(-(2**23), 2**23), 200),
        *range(2**40, 2**40 + 98),
        2**63 - 1,
    ]
)
ROWS = [
    (ordinal, rng.choice(["hot", "hot", None, *"abc"]), rng.randint(-9, 9))
    for ordinal in ORDINALS
]
SCHEMA = "src_ord bigint, key string, value int"
PEOPLE = Table(
    "people", (Field("id", max_length=3), Field("age", "int", required=True)), key="id"
)


def test_running_aggregates_span_buckets_within_each_group(spark):
    aggregates = {
        "total": sum_before("value"),
        "high": max_before("value"),
        "low": min_after("value"),
    }
    expected = []
    for ordinal, key, value in ROWS:
        preceding = [v for o, k, v in ROWS if k == key and o < ordinal]
        following = [v for o, k, v in ROWS if k == key and o > ordinal]
        expected.append(
            (
                ordinal,
                key,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert (
        collect_sorted_rows(
            with_running_aggregates(
                make_df(spark, SCHEMA, ROWS), ["src_ord"], ["key"], **aggregates
            )
        )
        == expected
    )


def test_running_aggregates_by_ordinal_handle_arbitrary_gaps(spark):
    result_df = with_running_aggregates_by_ordinal(
        make_df(spark, SCHEMA, ROWS), "src_ord", total=sum_before("value")
    )
    assert collect_sorted_rows(result_df) == [
        (*row, sum(v for _, _, v in ROWS[:index])) for index, row in enumerate(ROWS)
    ]


@pytest.mark.parametrize("size", [1, 7, 300])
def test_batch_size_counts_rows_not_ordinals(spark, size):
    df = make_df(spark, SCHEMA, ROWS)
    batched_df = Batches.of(df, size).assign(df.filter("value > 0"))
    assert collect_sorted_rows(batched_df) == [
        (*row, index // size + 1) for index, row in enumerate(ROWS) if row[2] > 0
    ]


def test_quantiles_are_exact(spark):
    groups = {key: sorted(v for _, k, v in ROWS if k == key) for _, key, _ in ROWS}
    expected = {
        (k, len(v), v[(len(v) - 1) // 2], v[(9 * len(v) - 1) // 10])
        for k, v in groups.items()
    }
    result_df = exact_quantiles(
        make_df(spark, SCHEMA, ROWS),
        "value",
        ["key"],
        median=MEDIAN,
        p90=Fraction(9, 10),
    )
    assert set(collect_sorted_rows(result_df)) == expected


def test_salted_join_distributes_a_skewed_key_and_preserves_all_rows(spark):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, nullif(id, 7)) AS key"
    )
    lookup_df = spark.range(-1, 20_000).selectExpr("id AS key", "id * 2 AS doubled")
    skewed_keys_df = joins.find_skewed_keys(df, ["key"], rows_per_shard=500)
    assert collect_sorted_rows(skewed_keys_df, "key") == [(-1,)]
    actual = (
        joins.salted_join(df, lookup_df, ["key"], "left", skewed_keys_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = df.join(lookup_df, "key", "left").collect()
    assert Counter((row.key, row.doubled) for row in actual) == Counter(
        map(tuple, expected)
    )
    assert len({row.task for row in actual if row.key == -1}) > 2


def test_only_tables_within_the_size_threshold_are_broadcast(spark, monkeypatch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.LookupTable.of(
        make_df(spark, "key int, text string", [(1, "short")])
    ).fits_broadcast
    assert not joins.LookupTable.of(
        make_df(spark, "key int, text string", [(1, "long" * 300)])
    ).fits_broadcast


@pytest.mark.parametrize(
    ("overlap", "qualifies"),
    [
        (OverlapThreshold.at_least(3), lambda a, b, shared: shared >= 3),
        (
            OverlapThreshold(
                lambda a, b: ceil((a + b) / 5), lambda size: ceil(size / 4), 1
            ),
            lambda a, b, shared: 4 * shared >= a + b - shared,
        ),
    ],
    ids=["count", "share"],
)
def test_large_group_pruning_and_tiling_preserve_all_pairs(spark, overlap, qualifies):
    group_rng = random.Random(4)
    groups = [
        group_rng.sample(range(40), size)
        for size in [40, 30, 30, 20, 12, 12, 9, 9, 7, 6, *[3] * 25]
    ]
    item_groups = {
        item: {group_id for group_id, group in enumerate(groups) if item in group}
        for item in range(40)
    }
    pairs = [
        (
            a,
            b,
            len(item_groups[a]),
            len(item_groups[b]),
            len(item_groups[a] & item_groups[b]),
        )
        for a, b in combinations(range(40), 2)
    ]
    memberships_df = make_df(
        spark,
        "item int, group int",
        [(item, group) for item in item_groups for group in item_groups[item]],
    )
    assert collect_sorted_rows(
        overlapping_pairs(memberships_df, overlap, large=5, tile=8)
    ) == [p for p in pairs if qualifies(*p[2:])]


def test_one_huge_group_does_not_cause_a_pair_explosion(spark):
    huge_group_df = spark.range(200_000).selectExpr("id AS item", "-1L AS group")
    small_groups_df = spark.range(200_000).selectExpr("id AS item", "id DIV 2 AS group")
    pairs_df = overlapping_pairs(
        huge_group_df.union(small_groups_df), OverlapThreshold.at_least(2)
    )
    assert collect_sorted_rows(
        pairs_df.groupBy("shared", expr("item_b - item_a")).count()
    ) == [(2, 1, 100_000)]


def test_connected_components_handle_path_and_star_graphs(spark):
    edges = [
        *((n, n + 1) for n in range(25)),
        *((100, n) for n in range(101, 160)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        make_df(spark, "a int, b int", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(26)),
        list(range(100, 160)),
        [200, 201],
    ]


def test_page_rank_is_unchanged_when_a_hub_is_sharded(spark):
    edges = [*((0, n, n) for n in range(1, 12)), (1, 2, 5), (20, 21, 1)]
    directed_edges = [*edges, *((b, a, weight) for a, b, weight in edges)]
    out_weights = {
        node: sum(w for a, _, w in directed_edges if a == node)
        for node, _, _ in directed_edges
    }
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(6):
        contributions = {
            node: sum(
                scores[a] * w / out_weights[a]
                for a, b, w in directed_edges
                if b == node
            )
            for node in out_weights
        }
        scores = {
            node: 0.15 / len(out_weights) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    ranks_df = page_rank(
        make_df(spark, "a int, b int, weight int", edges),
        iterations=6,
        links_per_shard=3,
    )
    assert dict(collect_sorted_rows(ranks_df, "node", "score")) == pytest.approx(scores)


@pytest.mark.parametrize(
    ("days", "kept"),
    [
        (
            [
                date(2020, 1, 1),
                date(2020, 1, 31),
                date(2020, 2, 1),
                date(2020, 2, 29),
                date(2020, 3, 31),
            ],
            slice(2, 4),
        ),
        ([date(2020, 12, 31), date(2021, 1, 1)], slice(0)),
        ([date(9999, 12, 31)], slice(0)),
    ],
)
def test_boundary_months_are_trimmed_even_when_complete(spark, days, kept):
    trimmed_df = trim_boundary_months(
        make_df(spark, "t_dat date", [(day,) for day in days])
    )
    assert [day for (day,) in collect_sorted_rows(trimmed_df)] == days[kept]


def test_conform_schema_matches_columns_by_name_and_converts_nan_to_null(spark):
    df = make_df(
        spark, "extra int, AGE double, id string", [(1, math.nan, "a"), (2, 25.0, "b")]
    )
    assert collect_sorted_rows(conform_schema(df, PEOPLE)) == [("a", None), ("b", 25)]
    with pytest.raises(MissingColumnError, match="age"):
        conform_schema(df.drop("AGE"), PEOPLE)


def test_deduplication_is_deterministic_without_source_order(spark):
    df = make_df(
        spark, "id string, age int", [("a", None), ("a", 9), ("a", 3), (None, 1)]
    )
    load_time = datetime(2024, 5, 6, 7, 8)
    assert collect_sorted_rows(stamp_load_time(dedup_by_key(df, "id"), load_time)) == [
        ("a", 3, load_time)
    ]


@pytest.mark.parametrize(
    "rows",
    [[("a", 1), ("a", 1)], [(None, 1)], [("a", None)]],
    ids=["repeated", "no key", "null"],
)
def test_primary_key_and_not_null_constraints_are_always_enforced(spark, rows):
    with pytest.raises(ConstraintError):
        enforce(make_df(spark, PEOPLE.schema, rows), PEOPLE)


def test_max_length_counts_characters_and_fails_only_in_strict_mode(spark):
    enforce(make_df(spark, PEOPLE.schema, [("🧵🧵🧵", 1)]), PEOPLE, strict=True)
    enforce(make_df(spark, PEOPLE.schema, [("abcd", 1)]), PEOPLE)
    with pytest.raises(ConstraintError, match="max_length"):
        enforce(make_df(spark, PEOPLE.schema, [("abcd", 1)]), PEOPLE, strict=True)
