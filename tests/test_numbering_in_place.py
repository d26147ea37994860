"""Row numbers within a batch are assigned without a shuffle and match those assigned after one."""

from __future__ import annotations

import pytest

from tests.shuffles import get_shuffled_columns
from tests.support import configured, collect_sorted_rows
from tillhouse.operators.batches import Batches
from tillhouse.scratch import materialize

EXPECTED = [
    (3 * n, str(n), n // 40 + 1, n % 40 - n % 40 // 4) for n in range(200) if n % 4
]


def make_source_df(spark, *range_args, tasks):
    return spark.range(*range_args, numPartitions=tasks).selectExpr(
        "3 * id AS src_ord", "string(id) AS text"
    )


@pytest.fixture(scope="module")
def batches(spark):
    return Batches.of(make_source_df(spark, 200, tasks=3), 40)


def record_write_attempts(batches, df, spark_conf=None):
    attempts = []

    def write(numbered_df):
        with configured(df.sparkSession, spark_conf or {}):
            attempts.append(
                (get_shuffled_columns(numbered_df), materialize(numbered_df))
            )
        return attempts[-1][1]

    batches.store_numbered(df.filter("src_ord % 4 != 0"), write)
    return attempts


def test_rows_in_source_order_are_numbered_without_a_shuffle(spark, batches):
    ((shuffles, written_df),) = record_write_attempts(
        batches, make_source_df(spark, 200, tasks=3)
    )
    assert not any("text" in columns for columns in shuffles)
    assert collect_sorted_rows(written_df) == EXPECTED


def test_reversed_and_interleaved_rows_get_the_same_row_numbers(spark, batches):
    even_df = make_source_df(spark, 50, 100, 2, tasks=1)
    odd_df = make_source_df(spark, 51, 100, 2, tasks=1)
    reversed_df = make_source_df(spark, 199, -1, -1, tasks=1).filter(
        "src_ord NOT BETWEEN 150 AND 299"
    )
    ((_, written_df),) = record_write_attempts(
        batches, even_df.union(reversed_df).union(odd_df)
    )
    assert collect_sorted_rows(written_df) == EXPECTED


def test_write_is_retried_when_input_partitioning_changes(spark, batches):
    df = materialize(make_source_df(spark, 200, tasks=5))
    with configured(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        _, (_, written_df) = record_write_attempts(
            batches, df, {"spark.sql.files.maxPartitionBytes": "300"}
        )
    assert collect_sorted_rows(written_df) == EXPECTED
