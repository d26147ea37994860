"""Exact set-similarity join: find item pairs that share many groups, such as articles that share baskets or buyers.

Generating all pairs in each group would be quadratic in the size of the largest group. Three optimizations avoid
this without losing any qualifying pair:

* Size filtering. Items that are too rare, and pairs whose sizes differ too much, cannot qualify and are pruned.
* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). An item that needs k shared groups can defer its k - 1
  largest, because any match must also share another group with it. Bulk baskets therefore generate no candidates
  for the items that defer them, and are only probed for candidates found in other groups. An item needs more
  shared groups when it is the smaller of a pair, so it defers more groups in that role (Xiao et al., 2008).
* Tiling. The rest of a large group is split into tiles of bounded size, which are processed by different tasks.

Inputs with many large groups remain expensive: their pairs must be counted, and that work can only be balanced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.operators.joins import LookupTable, join_lookup, join_node_attributes
from tillhouse.operators.running import rows_before, with_running_aggregates
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently, estimate_task_count

# A tile yields at most about a million pairs. Smaller groups are cheaper to pair directly than to defer and probe.
TILE_SIZE = 1024


@dataclass(frozen=True)
class OverlapThreshold:
    """The minimum number of groups two items must share. An item's size is its number of groups.

    `needed` computes the threshold from both sizes. `least` computes a lower bound from one size, and must not
    exceed `needed` for any pair that could qualify.
    """

    needed: Callable[[Column, Column], Column]
    least: Callable[[Column], Column]
    min_size: int

    @classmethod
    def at_least(cls, min_overlap: int) -> OverlapThreshold:
        return cls(
            lambda size_a, size_b: lit(min_overlap),
            lambda size: lit(min_overlap),
            min_overlap,
        )


def overlapping_pairs(
    members: DataFrame,
    overlap: OverlapThreshold,
    large: int = TILE_SIZE,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return `item_a` < `item_b`, `size_a`, `size_b` and `shared` for every pair that meets the overlap threshold.

    `members` must be a materialized table of distinct (`item`, `group`) rows. Groups with more than `large` items
    may be deferred by prefix filtering. `large` and `tile` affect only performance.
    """
    item_sizes = (
        members.groupBy("item")
        .agg(count("*").alias("size"))
        .filter(col("size") >= overlap.min_size)
    )
    large_group_sizes = (
        members.groupBy("group")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > large)
    )
    unique_id = monotonically_increasing_id()
    # All items defer large groups in the same global order, largest first.
    sort_key = struct((-col("crowd")).alias("largest_first"), unique_id.alias("serial"))
    items, large_groups = run_concurrently(
        members.sparkSession,
        lambda: LookupTable.of(
            item_sizes.select(unique_id.alias("no"), "item", "size")
        ),
        lambda: LookupTable.of(large_group_sizes.withColumn("place", sort_key)),
    )
    eligible = join_lookup(members, items, "item", "inner").drop("item")
    num_partitions = estimate_task_count(members)

    single_tile_cols = {
        "offers": lit(True),
        "rows": lit(1).cast("long"),
        "columns": lit(1).cast("long"),
    }
    if large_groups.size == 0:
        pair_counts = _count_in_tiles(
            eligible.withColumns(single_tile_cols), overlap, num_partitions
        )
    else:
        joined = join_lookup(eligible, large_groups, "group")
        ranked = with_running_aggregates(
            joined.filter(isnotnull("place")), ["place"], ["no"], larger=rows_before()
        )
        size = col("size")
        thresholds = {
            "held_a": overlap.needed(size, size),
            "held_b": overlap.least(size),
        }
        large_group_members = materialize(
            ranked.withColumns(
                {flag: col("larger") < k - 1 for flag, k in thresholds.items()}
            )
        )
        small_group_members = (
            joined.filter(isnull("place"))
            .select(*eligible.columns)
            .withColumns(single_tile_cols)
        )
        prefixes = small_group_members.unionByName(
            _with_tile_grid(large_group_members, tile).select(
                *small_group_members.columns
            )
        )
        pair_counts = _add_deferred_overlap(
            _count_in_tiles(prefixes, overlap, num_partitions),
            large_group_members,
            overlap,
        )

    pairs = pair_counts.filter(
        col("shared") >= overlap.needed(col("size_a"), col("size_b"))
    ).drop("size_a", "size_b")
    return join_node_attributes(pairs, items).selectExpr(
        "least(item_a, item_b) AS item_a",
        "greatest(item_a, item_b) AS item_b",
        "IF(item_a < item_b, size_a, size_b) AS size_a",
        "IF(item_a < item_b, size_b, size_a) AS size_b",
        "shared",
    )


def _with_tile_grid(large_group_members: DataFrame, tile: int) -> DataFrame:
    """Return the large-group members that can generate candidates, with the tile grid size in `rows` and `columns`.

    `offers` is true if a member can be the smaller item of a pair, meaning it does not defer the group in that role.
    Groups with no such member have no tiles and are dropped.
    """
    members = large_group_members.filter("NOT held_b").withColumn(
        "offers", ~col("held_a")
    )
    grid_sizes = members.groupBy("group").agg(
        ceil(count_if("offers") / tile).alias("rows"),
        ceil(count("*") / tile).alias("columns"),
    )
    return join_lookup(members, grid_sizes.filter("rows > 0"), "group", "inner")


def _count_in_tiles(
    members: DataFrame, overlap: OverlapThreshold, num_partitions: int
) -> DataFrame:
    """Count co-occurrences per pair, returning the smaller item `a`, the larger item `b`, their sizes and `shared`.

    Each item is hashed to one column of its group's tile grid and, if `offers` is true, to one row, so each pair
    is counted in exactly one tile per group.
    """
    hash_sql = "xxhash64(no)"
    member = struct("size", "no")
    row_tiles = f"transform(sequence(0L, columns - 1), c -> struct(pmod({hash_sql}, rows) AS row, c AS column))"
    column_tiles = f"transform(sequence(0L, rows - 1), r -> struct(r AS row, pmod({hash_sql}, columns) AS column))"
    tiles = (
        members.selectExpr(
            "*",
            f"inline(IF(offers AND columns > 1, array_union({row_tiles}, {column_tiles}), {column_tiles}))",
        )
        # Tiles are cheap to shuffle but expensive to explode, so AQE must not coalesce these partitions.
        .repartition(num_partitions, "group", "row", "column")
        .groupBy("group", "row", "column")
        .agg(
            collect_list(
                when(expr(f"offers AND row = pmod({hash_sql}, rows)"), member)
            ).alias("across"),
            collect_list(
                when(expr(f"column = pmod({hash_sql}, columns)"), member)
            ).alias("down"),
        )
    )
    return (
        tiles.selectExpr("explode(across) AS x", "down")
        .selectExpr("x", "explode(down) AS y")
        .selectExpr("x.no AS a", "y.no AS b", "x.size AS size_a", "y.size AS size_b")
        .filter("size_a < size_b OR size_a = size_b AND a < b")
        .filter(overlap.needed(col("size_a"), col("size_b")) <= col("size_a"))
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
    )


def _add_deferred_overlap(
    pair_counts: DataFrame, large_group_members: DataFrame, overlap: OverlapThreshold
) -> DataFrame:
    """Add the overlap from deferred groups to `shared` for the candidate pairs that could still qualify.

    For each pair, pick the item whose deferred groups extend further in the global order. Those include every
    shared group not yet counted, so it is enough to probe them for the other item.
    """
    role_aggs = [
        expr(
            f"struct(max(place) FILTER (WHERE held_{side}) AS reach, count_if(held_{side}) AS held) AS as_{side}"
        )
        for side in "ab"
    ]
    item_stats = large_group_members.groupBy("no").agg(
        *role_aggs, count("*").alias("large")
    )
    role_cols = {
        f"{name}_{side}": col(f"as_{side}_{side}.{name}")
        for name in ("reach", "held")
        for side in "ab"
    }
    candidates = materialize(
        join_node_attributes(pair_counts, LookupTable.of(item_stats))
        .withColumns(role_cols)
        .fillna(0, ["held_a", "held_b", "large_a", "large_b"])
        .withColumn("by_a", expr("coalesce(reach_a >= reach_b, reach_b IS NULL)"))
        .withColumn(
            "uncounted_at_most",
            expr("IF(by_a, least(held_a, large_b), least(held_b, large_a))"),
        )
        .filter(
            expr("shared + uncounted_at_most")
            >= overlap.needed(col("size_a"), col("size_b"))
        )
        .select(*pair_counts.columns, "by_a", "uncounted_at_most")
    )
    pair_cols = ["a", "b", "size_a", "size_b"]
    complete = candidates.filter("uncounted_at_most = 0")
    incomplete = candidates.filter("uncounted_at_most > 0")
    probe_pairs = incomplete.selectExpr(
        *pair_cols, "by_a", "IF(by_a, a, b) AS no", "IF(by_a, b, a) AS other"
    )
    deferred_groups = large_group_members.filter("held_a").select(
        "no", "held_b", "place.serial"
    )
    probes = join_lookup(probe_pairs, deferred_groups, "no", "inner").filter(
        "by_a OR held_b"
    )
    matches = join_lookup(
        probes,
        large_group_members.selectExpr("no AS other", "place.serial"),
        ["other", "serial"],
        "left_semi",
    )
    partial_counts = incomplete.select(*pair_cols, "shared").unionByName(
        matches.selectExpr(*pair_cols, "1L AS shared")
    )
    return (
        partial_counts.groupBy(*pair_cols)
        .agg(F.sum("shared").alias("shared"))
        .unionByName(complete.select(*pair_cols, "shared"))
    )
