"""Test that encoded keys map one-to-one to the original IDs."""

from __future__ import annotations

from pyspark.sql.functions import count_distinct, length

from tests.support import make_df, collect_sorted_rows
from tillhouse.operators import keys


def test_key_encoding_skips_seed_with_hash_collisions(spark, monkeypatch):
    original_hash = keys._hashed
    monkeypatch.setattr(
        keys,
        "_hashed",
        lambda key, seed: original_hash(key, seed) if seed else length(key),
    )
    df = make_df(
        spark, "id string, n int", [("a", 1), ("A", 2), ("a", 3), (None, 4), ("", 5)]
    )
    encoding = keys.KeyEncoding.of(df, "id")
    assert encoding.encode(df).agg(count_distinct("id")).first()[0] == 3
    assert collect_sorted_rows(
        encoding.decode(encoding.encode(df))
    ) == collect_sorted_rows(df)
