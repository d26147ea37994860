"""Skew-tolerant many-to-one joins, for data where one key (a shared till account, a best seller) has most rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tillhouse.functions.text import quoted
from tillhouse.scratch import Materializer, checkpoint, materialize
from tillhouse.session import get_shuffle_partitions
from tillhouse.tables import ARTICLE_ATTRIBUTES, CUSTOMER_ATTRIBUTES

BROADCAST_BYTES = 64 << 20
ROWS_PER_SHARD = 20_000
_SAMPLE_FRACTION = 0.01
_DEFAULT_SALT_BUCKETS = 16
_HASHED_BYTES_PER_TASK = 32 << 20
_MAX_PUSHDOWN_KEYS = 200
_BLOOM_FILTER_WORDS = 1 << 19


@dataclass(frozen=True)
class LookupTable:
    """The materialized lookup side of a join, with one or a few rows per key and its measured `size` in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, store: Materializer = checkpoint) -> LookupTable:
        rows = store(rows)
        row_bytes_sql = " + ".join(map(_byte_size_sql, rows.schema.fields))
        return cls(rows, rows.selectExpr(f"sum({row_bytes_sql})").first()[0] or 0)

    def renamed(self, *names: str) -> LookupTable:
        return LookupTable(self.rows.toDF(*names), self.size)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast and the session has broadcast joins enabled."""
        enabled = not self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return enabled and self.size <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    table: DataFrame | LookupTable,
    on: str | Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup table without letting a skewed key overload a task.

    The table is broadcast if its measured size is small enough, which avoids shuffling `rows`. Otherwise a salted
    shuffle join spreads skewed keys across tasks. Detecting those keys takes a pass over `rows`, or over `probe`, an
    optional DataFrame that has the same keys and is cheaper to read.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table = table if isinstance(table, LookupTable) else LookupTable.of(table)
    if table.fits_broadcast:
        return rows.join(broadcast(table.rows), keys, how)
    # Salt all keys only if the table is cheap to replicate or the input is a stream, which cannot be sampled for skew.
    if rows.isStreaming or table.size * _DEFAULT_SALT_BUCKETS <= BROADCAST_BYTES:
        return salted_join(rows, table.rows, keys, how)
    # If each partition of the table fits in memory, a shuffle hash join avoids sorting and spilling the rows.
    use_hash_join = table.size <= _HASHED_BYTES_PER_TASK * get_shuffle_partitions(
        rows.sparkSession
    )
    return salted_join(
        rows,
        table.rows,
        keys,
        how,
        find_skewed_keys(rows if probe is None else probe, keys),
        use_hash_join,
    )


def join_node_attributes(
    links: DataFrame, nodes: LookupTable, stored: bool = False
) -> DataFrame:
    """Add node attributes for both edge endpoints, as `NAME_a` and `NAME_b`. The first column of `nodes` is the ID.

    Shuffle joins read the edges more than once, so in that case they are materialized first unless already `stored`.
    """
    if not (stored or nodes.fits_broadcast):
        links = materialize(links)
    enriched = links
    for endpoint in "ab":
        endpoint_nodes = nodes.renamed(
            endpoint, *(f"{name}_{endpoint}" for name in nodes.rows.columns[1:])
        )
        enriched = join_lookup(enriched, endpoint_nodes, endpoint, probe=links)
    return enriched


def build_key_filter(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows whose `key` occurs in `keys`, for stored tables much larger than `keys`.

    A semi join does the exact filtering. Before it, a predicate is pushed down so that the scan can skip pages in
    files sorted by key: an IN list if there are few keys, or their min/max range otherwise.
    """
    distinct_keys = LookupTable.of(keys.select(key).dropna().distinct())
    key_values = [row[0] for row in distinct_keys.rows.take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= _MAX_PUSHDOWN_KEYS:
        predicate = col(key).isin(key_values)
    else:
        predicate = col(key).between(
            *distinct_keys.rows.agg(F.min(key), F.max(key)).first()
        )

    if distinct_keys.fits_broadcast:
        return lambda rows: rows.filter(predicate).join(
            broadcast(distinct_keys.rows), key, "left_semi"
        )
    bloom_filter = build_bloom_filter(distinct_keys.rows, key)
    return lambda rows: bloom_filter(rows.filter(predicate)).join(
        distinct_keys.rows, key, "left_semi"
    )


def build_bloom_filter(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a Bloom filter function that keeps every row whose `key` occurs in `keys`, plus a few false positives.

    Apply it before an exact join. Each key sets two bits in a broadcast table of bounded size, so the filtered rows
    are not shuffled.
    """
    hash_sql = f"xxhash64(string({quoted(key)}))"
    word_index = expr(f"pmod(shiftright({hash_sql}, 12), {_BLOOM_FILTER_WORDS})")
    bitmask = expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63))"
    )
    bitset = broadcast(
        checkpoint(
            keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
        )
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return lambda rows: rows.join(bitset, might_contain, "left_semi")


def _byte_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, (StringType, BinaryType)
    ):
        return "16L"
    return f"16L + coalesce(octet_length(string({quoted(field.name)})), 0)"


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    skewed_keys: DataFrame | None = None,
    use_hash_join: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts `skewed_keys` (all keys by default), replicating table rows to each salt bucket."""
    if skewed_keys is None:
        left, right = (
            df.withColumn("_shards", lit(_DEFAULT_SALT_BUCKETS)) for df in (rows, table)
        )
    else:
        left, right = (
            df.join(broadcast(skewed_keys), keys, "left").fillna({"_shards": 1})
            for df in (rows, table)
        )
    # Deriving the salt from the input partition ID spreads even identical rows and is stable across task retries.
    left = left.withColumn("_shard", pmod(spark_partition_id(), "_shards"))
    right = right.withColumn("_shard", explode(sequence(lit(0), col("_shards") - 1)))
    right = right.hint("shuffle_hash") if use_hash_join else right
    return (
        left.drop("_shards")
        .join(right.drop("_shards"), [*keys, "_shard"], how)
        .drop("_shard")
    )


def find_skewed_keys(
    rows: DataFrame, keys: list[str], rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Return the keys to salt: at most one per shuffle partition, as any other is smaller than an average partition.

    Key counts are estimated from a 1% sample. Sampling affects only how work is distributed, not the join result.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_shards = least(
        ceil(col("count") / (_SAMPLE_FRACTION * rows_per_shard)), lit(num_partitions)
    ).cast("int")
    sample_counts = (
        rows.select(*keys).sample(_SAMPLE_FRACTION, seed=1).groupBy(*keys).count()
    )
    skewed_keys = (
        sample_counts.filter(num_shards > 1)
        .orderBy(desc("count"))
        .limit(num_partitions)
    )
    return checkpoint(skewed_keys.select(*keys, num_shards.alias("_shards")))


def enrich_articles(
    rows: DataFrame,
    articles: DataFrame,
    attributes: Sequence[str] = ARTICLE_ATTRIBUTES,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add attributes from the article dimension. Unmatched rows are kept, with null attributes."""
    enriched = join_lookup(
        rows, articles.select("article_id", *attributes), "article_id", probe=probe
    )
    return enriched.select(*rows.columns, *attributes)


def enrich_customers(
    rows: DataFrame, customers: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Add customer age, status and newsletter setting. Unmatched rows are kept, with null attributes."""
    enriched = join_lookup(
        rows,
        customers.select("customer_id", *CUSTOMER_ATTRIBUTES),
        "customer_id",
        probe=probe,
    )
    return enriched.select(*rows.columns, *CUSTOMER_ATTRIBUTES)
