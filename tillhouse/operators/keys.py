"""Key utilities for cheaper aggregations: hash encoding for long ids and separate handling of skewed keys."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, isnotnull, lit, when, xxhash64

from tillhouse.functions.ids import pack_id, unpack_id
from tillhouse.operators.joins import find_skewed_keys
from tillhouse.scratch import checkpoint


@dataclass(frozen=True)
class KeyEncoding:
    """Encodes each `key` value as an 8-byte code to reduce shuffle size. `names` maps each value to its `code`.

    Codes are hashes, so encoding needs no join. The seed is chosen to avoid collisions, so grouping and distinct
    counts give exactly the same results on codes as on the original values. Nulls are preserved.
    """

    key: str
    seed: int
    names: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyEncoding:
        """Build an encoding that is collision-free for `rows` and any subset of them."""
        if dict(rows.dtypes)[key] == "string":
            distinct_keys = checkpoint(
                rows.select(key).dropna().select(pack_id(key)).distinct()
            ).select(unpack_id(key))
        else:
            distinct_keys = checkpoint(rows.select(key).dropna().distinct())
        for seed in count():
            mapping = distinct_keys.withColumn("code", _hashed(key, seed))
            if mapping.groupBy("code").count().filter("count > 1").isEmpty():
                return cls(key, seed, mapping)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the values in the `key` column with their codes."""
        return rows.withColumn(
            self.key, when(isnotnull(self.key), _hashed(self.key, self.seed))
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace the codes in the `key` column with their original values."""
        return (
            rows.withColumnRenamed(self.key, "code")
            .join(self.names, "code", "left")
            .select(*rows.columns)
        )


def _hashed(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), key)


@dataclass(frozen=True)
class SkewedKeys:
    """The key `values` with too many rows for one task. They affect only how work is distributed, not the results.

    The remaining rows can be repartitioned by key once, after which aggregations and joins on it need no shuffle.
    """

    key: str
    values: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> SkewedKeys:
        return cls(key, broadcast(find_skewed_keys(rows, [key]).select(key)))

    def within(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.values, self.key, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.values, self.key, "left_anti")
