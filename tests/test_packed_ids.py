"""Test ID packing and join key prefiltering, which reduce shuffle size. All IDs are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col

from tests.support import make_df, collect_sorted_rows
from tillhouse.functions.ids import pack_id, unpack_id
from tillhouse.operators.joins import build_key_filter, build_bloom_filter


def test_packing_is_lossless_and_halves_hex_id_size(spark):
    ids = [
        "ab" * 32,
        "AB" * 32,
        "0a",
        "a",
        "\n",
        "61",
        "",
        "00",
        "\0",
        "\x01",
        "é顧客",
        " 0a",
        None,
    ]
    df = make_df(spark, "id string", [(raw_id,) for raw_id in ids])
    packed_df = df.select(pack_id("id")).distinct()
    assert collect_sorted_rows(
        packed_df.select(unpack_id("id"))
    ) == collect_sorted_rows(df)
    assert len(df.filter(col("id") == ids[0]).select(pack_id("id")).first().id) == 33


def test_bloom_filter_keeps_all_matching_keys_with_few_false_positives(
    spark, like_a_cluster
):
    df = spark.range(50_000, numPartitions=2).selectExpr("string(id) AS id")
    keys_df = df.filter("endswith(id, '7')")
    filtered_df = build_bloom_filter(keys_df, "id")(df)
    assert 5_000 <= filtered_df.count() < 5_100
    assert collect_sorted_rows(
        build_key_filter(keys_df, "id")(df)
    ) == collect_sorted_rows(keys_df)
