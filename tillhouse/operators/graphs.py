"""Algorithms on undirected graphs, represented as edge lists with endpoint columns `a` and `b`."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tillhouse.operators.joins import LookupTable, join_lookup, join_node_attributes
from tillhouse.scratch import checkpoint, materialize, temporary_tables

EDGES_PER_SHARD = 10_000
_EXTRA_HOPS = 3
_CHECKPOINT_INTERVAL = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    other_cols = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", *other_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node with an edge to another. A component's ID is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge into nearby nodes with a lower hash.
    Each iteration shrinks the graph by a constant fraction, so even a long path takes a logarithmic number of
    progressively smaller passes.
    """
    contractions = []
    empty_df = edges.select("a", "b").limit(0).toDF("node", "component")
    with temporary_tables(edges.sparkSession) as store:
        for seed in count():
            edges = store(
                edges.filter("a != b")
                .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
                .distinct()
            )
            if edges.isEmpty():
                break
            mapping = _build_contraction_map(edges, seed)
            contractions.append(mapping.rows)
            edges = join_node_attributes(edges, mapping, stored=True).selectExpr(
                "component_a AS a", "component_b AS b"
            )

    components = contractions.pop() if contractions else empty_df
    while contractions:
        components = _compose_mappings(contractions.pop(), LookupTable.of(components))
    return components


def _build_contraction_map(edges: DataFrame, seed: int) -> LookupTable:
    """Map each node to the lowest-hash node among itself and its neighbours, then follow that map a few more hops."""
    node, neighbour = (
        expr(f"struct(xxhash64({endpoint}, {seed}) AS hash, {endpoint} AS node)")
        for endpoint in "ab"
    )
    representatives = (
        symmetrize_edges(edges)
        .groupBy("a")
        .agg(F.min(least(node, neighbour)).getField("node"))
    )
    one_hop = LookupTable.of(representatives.toDF("node", "component"))
    return LookupTable.of(
        reduce(_compose_mappings, [one_hop] * _EXTRA_HOPS, one_hop.rows)
    )


def _compose_mappings(mapping: DataFrame, onward: LookupTable) -> DataFrame:
    """Remap each node's `component` through `onward`, leaving unmatched components unchanged."""
    joined = join_lookup(mapping, onward.renamed("component", "onward"), "component")
    return joined.selectExpr("node", "coalesce(onward, component) AS component")


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank, returning `node`, `neighbour_count`, `link_weight` and `score`.

    Scores start uniform and sum to 1. Edges need a `weight` and are materialized as adjacency lists, so each iteration
    shuffles scores rather than edges. The lists of high-degree nodes are sharded across tasks. Nodes use numeric IDs
    internally for faster aggregation.
    """
    directed_edges = symmetrize_edges(materialize(edges))
    nodes = LookupTable.of(
        directed_edges.groupBy(col("a").alias("node"))
        .agg(
            F.count("*").alias("neighbour_count"), F.sum("weight").alias("link_weight")
        )
        .withColumn("shards", ceil(col("neighbour_count") / links_per_shard))
        .withColumn("no", monotonically_increasing_id()),
        materialize,
    )
    node_count, max_shards = nodes.rows.agg(F.count("*"), F.max("shards")).first()
    target = expr(
        "struct(no_b AS node, shards_b AS shards, weight / link_weight_a AS share)"
    )
    adjacency_lists = materialize(
        join_node_attributes(directed_edges, nodes, stored=True)
        .groupBy(
            col("no_a").alias("node"), pmod(xxhash64("b"), "shards_a").alias("shard")
        )
        .agg(collect_list(target).alias("targets"))
    )

    # If no node is sharded, each aggregation leaves the scores already partitioned for the next join.
    join_keys = ["node"] if max_shards == 1 else ["node", "shard"]
    uniform_score = 1 / max(node_count, 1)
    scores = nodes.rows.select(
        col("no").alias("node"), "shards", lit(uniform_score).alias("score")
    )
    for iteration in range(1, iterations + 1):
        sharded_scores = scores.selectExpr(
            "node", "score", "explode(sequence(0L, shards - 1)) AS shard"
        )
        scores = (
            sharded_scores.hint("shuffle_hash")
            .join(adjacency_lists, join_keys)
            .select("score", inline("targets"))
            .groupBy("node")
            .agg(
                F.max("shards").alias("shards"), expr("sum(score * share) AS received")
            )
            .select(
                "node",
                "shards",
                ((1 - damping) * uniform_score + damping * col("received")).alias(
                    "score"
                ),
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = checkpoint(scores)
    ranked = nodes.rows.join(scores.withColumnRenamed("node", "no"), "no")
    return ranked.select("node", "neighbour_count", "link_weight", "score")
