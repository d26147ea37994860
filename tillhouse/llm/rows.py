"""Column and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    length,
    lit,
    make_valid_utf8,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import find_skewed_keys, salted_join
from tillhouse.scratch import Materializer, temporary_tables

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Provide temporary tables for a multi-step operator, freeing a step's shuffle files once its table is written."""
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with temporary_tables(spark) as store:
            yield store
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a non-null document join key that distinguishes different texts with the same `doc_id`."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Return `key` and a `doc` struct of all input columns, avoiding name collisions with intermediate columns."""
    return docs.select(document_key().alias("key"), struct("*").alias("doc"))


def skew_join(
    df: DataFrame,
    table: DataFrame,
    join_key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one join, salting skewed keys.

    Skew detection takes an extra pass over `df`, which should be materialized, or over a `probe` with the same keys.
    """
    return salted_join(
        df,
        table,
        [join_key],
        how,
        find_skewed_keys(df if probe is None else probe, [join_key]),
    )


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the connected `component` of `node_col`, given `edges` (`a`, `b`). An isolated node is its own component."""
    components = connected_components(edges).toDF(node_col, "component")
    return skew_join(nodes, components, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def with_component_id(
    members: DataFrame, id_col: str, store: Materializer
) -> DataFrame:
    """Add `component_id`, the minimum value of `id_col` within each `component`."""
    members = store(members)
    return skew_join(
        members,
        members.groupBy("component").agg(F.min(id_col).alias("component_id")),
        "component",
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span (`start`, `end`, in code points) in `text`. Spans must be sorted and non-overlapping.

    The text is sliced in a fixed-width encoding, because seeking in UTF-8 would rescan from the start for every span.
    """

    def rebuild_text(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            slice_bytes = substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            return concat(
                decode_slice(zeroifnull(get(spans, index - 1)["end"]), span["start"]),
                replacement(span),
            )

        suffix = decode_slice(element_at(spans, -1)["end"], length(utf32_bytes) / 4)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    encoded = array(encode(make_valid_utf8(text), "UTF-32"))
    return when(size(spans) > 0, transform(encoded, rebuild_text)[0]).otherwise(text)
