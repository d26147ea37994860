from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql.functions import col, octet_length

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.sharding import assign_shards, write_shards


def collect_shard_assignments(spark, rows, num_shards, partitions=3):
    records_df = with_conflicting_columns(
        make_df(spark, "id long, topic long, bytes long", rows).repartition(partitions)
    )
    result = assign_shards(
        records_df, num_shards, col("bytes"), col("topic"), col("id")
    )
    return collect_sorted_rows(
        result, "shard", "slot", "size", "record.id", "record.topic"
    )


def assert_balanced_and_contiguous(assignments, num_shards):
    slots, sizes = defaultdict(list), [0] * num_shards
    for shard, slot, size, *_ in assignments:
        slots[shard].append(slot)
        sizes[shard] += size
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    mean_size = sum(sizes) / num_shards
    assert max(abs(size - mean_size) for size in sizes) <= max(
        mean_size / 50, *(row[2] for row in assignments)
    )


def test_shards_are_balanced_colocate_small_groups_and_ignore_input_partitioning(spark):
    rng = random.Random(1)
    rows = [(n, n // 2, rng.randint(1, 400)) for n in range(20_000)]
    assignments = collect_shard_assignments(spark, rows, 24)
    assert_balanced_and_contiguous(assignments, 24)
    assert sorted(row[3] for row in assignments) == list(range(20_000))
    assert len({(topic, shard) for shard, *_, topic in assignments}) == 10_000
    assert assignments == collect_shard_assignments(spark, rows[::-1], 24, partitions=7)


def test_splits_hot_keys_and_duplicate_rows_across_shards(spark):
    rows = (
        [(n, n, 50) for n in range(3000)]
        + [(n, None, 50) for n in range(3000)]
        + [(None, 7, 50)] * 3000
    )
    assignments = collect_shard_assignments(spark, rows, 9)
    assert len(assignments) == len(rows)
    assert_balanced_and_contiguous(assignments, 9)


def test_handles_huge_or_invalid_sizes_and_small_or_empty_input(spark):
    assignments = collect_shard_assignments(
        spark, [(0, 0, 10**12), (1, 1, None), (2, 2, -5), (3, 3, 9)], 24
    )
    assert sorted(row[2] for row in assignments) == [1, 1, 9, 10**12]
    assert_balanced_and_contiguous(assignments, 24)
    assert collect_shard_assignments(spark, [], 24) == []


def test_shards_round_trip_without_python_udfs(spark, tmp_path):
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, "long " * 200_000])
    sharded_df = assign_shards(
        docs_df, 3, octet_length("text"), col("text"), col("doc_id")
    )
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "record.*"
    ) == collect_sorted_rows(docs_df)
