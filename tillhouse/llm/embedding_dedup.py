"""Find near-duplicate embeddings using a forest of random-projection spill trees (Liu et al., 2004).

Each tree recursively splits a label's vectors along random directions. Vectors near a split go to both children.
Vectors that share a leaf are compared exactly, and the matching pairs are merged into connected components.

Vectors are projected once, and only the projections are passed down the trees. Nodes too large for one task are split
in Spark, level by level, using exact histograms. Smaller nodes are split within a task by the same rule, so the trees
do not depend on the task size threshold. A dense cluster that cannot be split remains one leaf and is compared in
tiles. Each tile returns counts and a spanning forest instead of the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.rows import (
    with_component_id,
    skew_join,
    with_components,
    working_tables,
)
from tillhouse.llm.tasks import lengths_to_offsets, ship_package
from tillhouse.scratch import Materializer, materialize, temporary_tables

MIN_COSINE = 0.98

# Projections are rounded down into bins ("steps"). The spill margin is this many bins on each side of a split.
_SPILL_STEPS = 2
# A split must leave at most this fraction of a node's pairs to be compared.
_MAX_SPLIT_COST_RATIO = 0.85


@dataclass(frozen=True)
class ForestConfig:
    """Settings for building the trees and partitioning the work across tasks.

    `spill` is the overlap on each side of a split, in standard deviations of the projected distance of a pair at the
    similarity threshold. At 0.5, one split separates about 1.3% of such pairs, so 6 trees of 25 levels miss 1 in 2,000.
    Nodes of up to `task_size` vectors are processed in a single task. Any node at `depth` is a leaf. Leaves of any size
    are compared exhaustively, in tiles of about `tile_size` vectors per side.
    """

    trees: int = 6
    leaf_size: int = 128
    depth: int = 32
    spill: float = 0.5
    task_size: int = 4096
    tile_size: int = 1024
    seed: int = 1


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` for each input row of `vec_id`, `embedding` and `label`.

    Two rows match if they have the same label and dimension, share a leaf, and have a double-precision cosine
    similarity of at least `min_cosine`. `n_links` counts the other rows that match directly, and `component_id` is the
    lowest `vec_id` in the row's connected component.

    A row never matches if its label is null, or its vector is null, empty, zero, or has a null or non-finite element.
    Identical vectors always match, including duplicate rows. A null `vec_id` can match but is never chosen as the
    component ID. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= min_cosine < 1 or forest.spill <= 0:
        raise ValueError("min_cosine must be from -1 to below 1, and the spill above 0")
    ship_package(vectors.sparkSession)
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    digest = when(
        is_valid, struct(xxhash64("label", "embedding"), xxhash64("embedding", "label"))
    )
    hashed = vectors.select("vec_id", "label", "embedding", digest.alias("digest"))

    with working_tables(vectors.sparkSession) as store:
        points = store(_deduplicate_vectors(hashed))
        trees = _RandomProjectionForest(
            forest, step=forest.spill * math.sqrt(2 - 2 * min_cosine) / _SPILL_STEPS
        )
        matches = store(
            _compare_within_leaves(
                points, trees.leaves(points, store), min_cosine, forest.tile_size
            )
        )

        spanning_edges = matches.selectExpr("point AS a", "joins AS b")
        components = with_components(
            points.drop("root", "embedding"), "point", spanning_edges
        )
        link_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
        point_results = with_component_id(
            components.join(link_counts, "point", "left"), "first_id", store
        ).select(
            "digest",
            "component_id",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        result = skew_join(
            hashed.select("vec_id", "digest").dropna(subset="digest"),
            point_results,
            "digest",
        ).drop("digest")
        singletons = hashed.filter("digest IS NULL").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        return materialize(singletons.unionByName(result))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Collapse identical vectors into one `point` with a `copies` count. Only points with the same `root` can match."""
    root = struct("label", size("embedding").alias("length")).alias("root")
    return (
        vectors.dropna(subset="digest")
        .groupBy("digest", root, "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("point", monotonically_increasing_id())
    )


@dataclass(frozen=True)
class _RandomProjectionForest:
    """Spill trees with nodes keyed by `root`, `tree` and left/right `path`. Each tree level uses a single direction.

    Each point's `steps` column holds its binned projections for the current level and all deeper levels.
    """

    forest: ForestConfig
    step: float

    def leaves(self, points: DataFrame, store: Materializer) -> DataFrame:
        """Return one row per (`point`, `leaf`) assignment. Each level's table is dropped once the next is written."""
        is_large = col("size") > self.forest.task_size
        finished = []
        with ExitStack() as stack:
            level_df = stack.enter_context(temporary_tables(points.sparkSession))(
                self._roots(points)
            )
            while not level_df.filter(is_large).isEmpty():
                with stack.pop_all():
                    finished.append(store(level_df.filter(~is_large.eqNullSafe(True))))
                    level_df = stack.enter_context(
                        temporary_tables(points.sparkSession)
                    )(self._children(level_df.filter(is_large)))
            frontier = reduce(DataFrame.unionByName, finished, level_df)
            assignments = self._finished_in_tasks(frontier.dropna()).union(
                frontier.filter("size IS NULL").select("point", "node")
            )
            return store(assignments.select("point", xxhash64("node").alias("leaf")))

    def _roots(self, points: DataFrame) -> DataFrame:
        def project(embeddings: pa.Array) -> pa.Array:
            lengths = embeddings.value_lengths().to_numpy()
            bins = np.zeros(
                (len(lengths), self.forest.trees * self.forest.depth), np.int32
            )
            for length in np.unique(lengths).tolist():
                unit_vectors = _normalize_embeddings(
                    embeddings.filter(lengths == length)
                )
                bins[lengths == length] = np.floor(
                    unit_vectors
                    @ _sample_projection_directions(self.forest, length)
                    / self.step
                )
            return pa.ListArray.from_arrays(
                np.arange(len(bins) + 1) * bins.shape[1], bins.ravel()
            )

        with_size = skew_join(
            points, points.groupBy("root").agg(count("*").alias("size")), "root"
        )
        projected = with_size.withColumn(
            "steps", arrow_udf(project, "array<int>")("embedding")
        )
        tree_bins = F.slice(
            "steps", col("tree") * self.forest.depth + 1, self.forest.depth
        )
        return projected.withColumn(
            "tree", explode(lit(list(range(self.forest.trees))))
        ).select(
            "point",
            struct("root", "tree", lit("").alias("path")).alias("node"),
            "size",
            tree_bins.alias("steps"),
        )

    def _children(self, df: DataFrame) -> DataFrame:
        """Assign rows to child nodes. If a node cannot be split, its rows stay in it with a null `size`."""

        def choose_split(histogram: pa.Table) -> pa.Table:
            ordered = histogram.drop_null().sort_by("step")
            split = _find_best_split(
                ordered["step"].to_numpy(),
                ordered["count"].to_numpy(),
                self.forest.leaf_size,
            )
            return pa.table(
                {
                    "node": histogram["node"][:1],
                    "cut": pa.array([split], pa.list_(pa.int64())),
                }
            )

        df = df.withColumn("step", get("steps", 0))
        schema = df.select("node", lit(None).cast("array<long>").alias("cut")).schema
        splits = (
            df.groupBy("node", "step")
            .count()
            .groupBy("node")
            .applyInArrow(choose_split, schema)
        )
        sides = f"""array(
            IF(step < cut[0] + {_SPILL_STEPS}, struct('L' AS side, cut[1] AS size), NULL),
            IF(step >= cut[0] - {_SPILL_STEPS}, struct('R' AS side, cut[2] AS size), NULL),
            IF(cut IS NULL, struct('' AS side, bigint(NULL) AS size), NULL)
        )"""
        child = col("node").withField("path", concat("node.path", "side"))
        return (
            skew_join(df, splits, "node")
            .selectExpr(
                "point",
                "node",
                "slice(steps, 2, size(steps)) AS steps",
                f"inline(array_compact({sides}))",
            )
            .select("point", child.alias("node"), "size", "steps")
        )

    def _finished_in_tasks(self, df: DataFrame) -> DataFrame:
        def build_subtree(members: pa.Table) -> pa.Table:
            bins = (
                members["steps"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(members), -1)
            )
            paths, indices = zip(*self._descend(bins.T, np.arange(len(members)), ""))
            assignments = members.select(["point", "node"]).take(
                np.concatenate(indices)
            )
            return assignments.append_column(
                "onward",
                pa.array(np.repeat(paths, list(map(len, indices))), pa.string()),
            )

        schema = df.selectExpr("point", "node", "node.path AS onward").schema
        leaves = df.groupBy("node").applyInArrow(build_subtree, schema)
        return leaves.select(
            "point",
            col("node").withField("path", concat("node.path", "onward")).alias("node"),
        )

    def _descend(
        self, bins_by_level: np.ndarray, indices: np.ndarray, path: str
    ) -> Iterator[tuple[str, np.ndarray]]:
        bins = bins_by_level[:1, indices].ravel()
        if split := _find_best_split(
            *np.unique(bins, return_counts=True), self.forest.leaf_size
        ):
            yield from self._descend(
                bins_by_level[1:], indices[bins < split[0] + _SPILL_STEPS], path + "L"
            )
            yield from self._descend(
                bins_by_level[1:], indices[bins >= split[0] - _SPILL_STEPS], path + "R"
            )
        else:
            yield path, indices


@lru_cache(maxsize=8)
def _sample_projection_directions(forest: ForestConfig, length: int) -> np.ndarray:
    return np.random.default_rng(forest.seed).standard_normal(
        (length, forest.trees * forest.depth)
    )


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    vectors = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_best_split(
    bins: np.ndarray, counts: np.ndarray, leaf_size: int
) -> list[int] | None:
    """Return the threshold and child sizes leaving the fewest pairs: the median, unless a dense cluster lies there."""
    cum_counts = lengths_to_offsets(counts).astype(float)
    if cum_counts[-1] <= leaf_size:
        return None
    thresholds = bins + _SPILL_STEPS
    left = cum_counts[np.searchsorted(bins, thresholds + _SPILL_STEPS)]
    right = cum_counts[-1] - cum_counts[:-1]
    costs = left**2 + right**2
    should_split = costs.min() <= _MAX_SPLIT_COST_RATIO * cum_counts[-1] ** 2
    return (
        [int(values[costs.argmin()]) for values in (thresholds, left, right)]
        if should_split
        else None
    )


def _compare_within_leaves(
    points: DataFrame, leaves: DataFrame, min_cosine: float, tile_size: int
) -> DataFrame:
    """Return each matched `point` per tile, with its match count (`links`) and component representative (`joins`).

    Each leaf is hash-partitioned into `parts` partitions. A tile compares two partitions, or one with itself.
    """
    partition_counts = leaves.groupBy("leaf").agg(
        ceil(count("*") / tile_size).alias("parts")
    )
    leaf_info = struct("leaf", "parts")
    leaves_by_point = (
        skew_join(leaves, partition_counts, "leaf")
        .groupBy("point")
        .agg(collect_list(leaf_info).alias("homes"))
    )
    tile_assignments = (
        points.join(leaves_by_point, "point")
        .selectExpr(
            "root",
            "point",
            "copies",
            "embedding",
            "homes.leaf AS leaves",
            "inline(homes)",
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(point), parts) AS part",
            "explode(sequence(0L, parts - 1)) AS partner",
        )
        .withColumn("tile", sort_array(array("part", "partner")))
    )
    tiles = tile_assignments.drop("parts", "partner").groupBy("leaf", "tile", "root")
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, min_cosine),
        "point long, links long, joins long",
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare all pairs in a tile. A pair that shares several leaves is counted only in the one with the lowest ID."""
    unit_vectors = _normalize_embeddings(tile["embedding"].combine_chunks())
    partition_ids = tile["part"].to_numpy()
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
    if len(set(tile["tile"][0].as_py())) == 2:
        adjacency &= partition_ids[:, None] != partition_ids
    adjacency |= adjacency.T
    matched = np.flatnonzero(adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(matched, matched)]
    leaves = tile["leaves"].take(matched).combine_chunks()

    row_indices = np.repeat(np.arange(len(matched)), leaves.value_lengths())
    leaf_ids = leaves.flatten().to_numpy()
    is_lower = leaf_ids < tile["leaf"][0].as_py()
    lower_leaves, col_indices = np.unique(leaf_ids[is_lower], return_inverse=True)
    membership = np.zeros((len(matched), len(lower_leaves)), np.float32)
    membership[row_indices[is_lower], col_indices] = 1
    adjacency &= membership @ membership.T == 0

    points = tile["point"].to_numpy()[matched]
    link_counts = adjacency @ tile["copies"].to_numpy()[matched]
    return pa.table(
        {
            "point": points,
            "links": link_counts,
            "joins": points[_label_components(adjacency)],
        }
    ).filter(link_counts > 0)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the lowest row index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
