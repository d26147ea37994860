"""Find near-duplicate documents using an exact Jaccard similarity join on word shingles, with grouped prefix filtering.

Shingles are sorted by ascending corpus frequency. Two sufficiently similar sets must share a shingle in their prefixes
under that order. Documents with the same prefix and size form a group; pairs of groups go through size and positional
filters before being expanded into their members and verified (Bouros, Ge and Mamoulis, 2012).

A large cluster of near duplicates would still produce quadratically many candidates. So each group is first verified
against one central group per shingle, which connects such clusters in linear time. All remaining candidate pairs are
then verified, except those that are already connected, since they cannot change the components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillhouse.llm.census import DocumentBlocks
from tillhouse.llm.rows import (
    wrap_with_key,
    with_component_id,
    skew_join,
    with_components,
    working_tables,
)
from tillhouse.llm.tasks import lengths_to_offsets, find_run_starts, iter_text_chunks
from tillhouse.llm.words import TokenizedTexts, ngram_hashes, spaced_alphabet
from tillhouse.operators.rows import dedup_by_key
from tillhouse.scratch import Materializer, materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
TILE_GROUPS = 1000

_PROFILE_SCHEMA = "doc_id long, text_hash long, size long, shared long, digest binary, prefix array<long>, shingles array<long>"
_NO_SHINGLES = np.empty(0, np.uint64)


def find_near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    tile: int = TILE_GROUPS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles` and `component_id` for every document.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's shingles are its distinct n-grams of
    `shingle_words` words, compared by 64-bit hash; a shorter text is a single shingle. Two documents match if their
    Jaccard similarity is at least `min_percent` percent, and `component_id` is the lowest `doc_id` in the document's
    connected component.

    Text that is null or has no words has no shingles and never matches. Each row is compared by its own text, so
    duplicate rows match like any other copies. A null `doc_id` can match but is never chosen as the component ID.
    Each task compares at most about `tile` by `tile` groups.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    scan = partial(_ShingleSets.of, width=shingle_words)
    build_profiles = partial(_build_shingle_profiles, percent=min_percent)
    with working_tables(docs.sparkSession) as store:
        profiles = store(
            DocumentBlocks.of(docs).with_counts(scan, build_profiles, _PROFILE_SCHEMA)
        )
        matchable = profiles.filter(col("digest").isNotNull())
        members = store(_deduplicate_shingle_sets(matchable))
        components = _PrefixJoin(members, min_percent, tile, store).components()
        component_ids = with_component_id(components, "first_id", store).select(
            "digest", "component_id"
        )

        columns = ["doc_id", "text_hash", col("size").alias("n_shingles")]
        clustered = skew_join(
            matchable.select(*columns, "digest"), component_ids, "digest"
        ).drop("digest")
        singletons = profiles.filter(col("digest").isNull()).select(
            *columns, col("doc_id").alias("component_id")
        )
        return materialize(singletons.unionByName(clustered))


def drop_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Keep the documents with the lowest `doc_id` in each near-duplicate group, and deduplicate repeated rows.

    A document with a null `doc_id` is dropped if any document in its group has a non-null ID.
    """
    groups = find_near_duplicate_groups(docs, min_percent)
    duplicates = groups.filter(~col("doc_id").eqNullSafe(col("component_id")))
    # A tombstone sorts ahead of the documents with its key, so one shuffle removes both them and repeated rows.
    tombstones = duplicates.select(struct("doc_id", "text_hash").alias("key"))
    combined = (
        wrap_with_key(docs)
        .unionByName(tombstones, allowMissingColumns=True)
        .withColumn("stays", isnotnull("doc"))
    )
    return dedup_by_key(combined, "key", ["stays"]).filter("stays").select("doc.*")


@dataclass(frozen=True)
class _ShingleSets:
    """The sorted shingle hashes of each document in a block, concatenated into one array."""

    fingerprints: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> _ShingleSets:
        sets = []
        for texts in iter_text_chunks(block["text"]):
            tokens = TokenizedTexts.of(texts, spaced_alphabet())
            hashes = tokens.hashes()
            ngrams = ngram_hashes(hashes, width)
            for start, end in pairwise(tokens.bounds.tolist()):
                if end - start >= width:
                    sorted_ngrams = np.sort(ngrams[start : end - width + 1])
                    sets.append(sorted_ngrams[find_run_starts(sorted_ngrams)])
                else:
                    sets.append(
                        ngram_hashes(hashes[start:end], end - start)
                        if end > start
                        else _NO_SHINGLES
                    )
        return cls(np.concatenate(sets), lengths_to_offsets(map(len, sets)))


def _build_shingle_profiles(
    block: pa.Table, sets: _ShingleSets, frequencies: np.ndarray, percent: int
) -> pa.Table:
    """Return each document's set size, plus its prefix and shingles if it has enough shared shingles to match.

    Shingles unique to one document sort first. They cannot match, so only their count is kept.
    """
    sizes = np.diff(sets.bounds)
    shared_counts = np.diff(lengths_to_offsets(frequencies > 1)[sets.bounds])
    min_overlaps = (sizes * percent + 99) // 100
    digests, prefixes, shingles = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero((shared_counts >= min_overlaps) & (sizes > 0)):
        doc_slice = slice(*sets.bounds[row : row + 2])
        hashes = sets.fingerprints[doc_slice].view(np.int64)
        counts = frequencies[doc_slice]
        frequency_order = np.argsort(counts, kind="stable")
        digests[row] = xxhash.xxh3_128_digest(hashes)
        prefixes[row] = hashes[
            frequency_order[
                sizes[row] - shared_counts[row] : sizes[row] - min_overlaps[row] + 1
            ]
        ]
        shingles[row] = hashes[counts > 1]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "size": sizes,
            "shared": shared_counts,
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shingles": pa.array(shingles, pa.list_(pa.int64())),
        }
    )


def _deduplicate_shingle_sets(profiles: DataFrame) -> DataFrame:
    """Collapse identical shingle sets into one `member`, and assign each member a `group` by prefix and size."""
    first_values = [
        first(name).alias(name) for name in ("size", "shared", "prefix", "shingles")
    ]
    distinct_sets = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), *first_values
    )
    group_key = xxhash64("size", "shared", "prefix")
    return distinct_sets.withColumns(
        {"member": monotonically_increasing_id(), "group": group_key}
    )


@dataclass(frozen=True)
class _PrefixJoin:
    members: DataFrame
    percent: int
    tile: int
    store: Materializer

    def components(self) -> DataFrame:
        """Return `digest`, `first_id` and `component` for every member."""
        postings = self.store(self._postings())
        members = self.members.select("member", "group", "digest", "first_id")
        central_edges = self._verified(self._central_pairs(postings)).select("a", "b")
        partial_components = self.store(
            with_components(members, "member", central_edges).withColumnRenamed(
                "component", "part"
            )
        )

        remaining_pairs = self.store(
            self._pairs_across_parts(postings, partial_components)
        )
        if remaining_pairs.isEmpty():
            return partial_components.select(
                "digest", "first_id", col("part").alias("component")
            )
        edges = self._verified(remaining_pairs).selectExpr("part_a AS a", "part_b AS b")
        return with_components(partial_components, "part", edges).select(
            "digest", "first_id", "component"
        )

    def _enough(self, overlap: Column, size_col: str, other_size_col: str) -> Column:
        """Check whether sets of the given sizes meet the Jaccard threshold with `overlap` shingles in common."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            col(size_col) + col(other_size_col)
        )

    def _postings(self) -> DataFrame:
        """Build the inverted index: a row per group and candidate prefix `shingle`, with the shingle's `central` group.

        `rest` counts the group's shingles from this position on, an upper bound on the overlap of a pair whose first
        common shingle is this one. The central group is the one with the fewest rarer shingles.
        """
        groups = self.members.groupBy("group", "size", "shared", "prefix").agg(
            count("*").alias("members"), F.min("member").alias("leader")
        )
        postings = (
            self.store(groups)
            .select("*", posexplode("prefix").alias("place", "shingle"))
            .selectExpr(
                "shingle",
                "group",
                "members",
                "leader",
                "size",
                "shared - place AS rest",
            )
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.sum("members").alias("holders"),
            F.min("size").alias("smallest"),
            F.min(expr("struct(size - rest AS rarer, leader, size, rest)")).alias(
                "central"
            ),
        )
        enriched = skew_join(postings, shingle_stats.filter("holders > 1"), "shingle")
        candidates = enriched.filter(self._enough(col("rest"), "size", "smallest"))
        return candidates.select("shingle", "group", "size", "rest", "central")

    def _central_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each member `b` with the representative `a` of every central group that its own group may match."""
        is_candidate = self._enough(
            least("rest", "central.rest"), "size", "central.size"
        )
        group_pairs = (
            postings.filter(is_candidate)
            .select("group", col("central.leader").alias("a"))
            .distinct()
        )
        members = self.members.select("group", col("member").alias("b"))
        return self.store(
            skew_join(members, group_pairs, "group").filter("a != b").select("a", "b")
        )

    def _pairs_across_parts(
        self, postings: DataFrame, partial_components: DataFrame
    ) -> DataFrame:
        """Return member pairs (`a`, `b`) in different partial components (`part`) whose groups pass the filters.

        For each shingle, only groups outside its largest component are on the probe side of the tiled join. A `cell` is
        a bounded slice of a group's members within one component, so no single task expands a pair of large groups.
        """
        assignments = partial_components.select(
            "member", "group", "part", struct("group", "part").alias("home")
        )
        slice_counts = assignments.groupBy("home").agg(
            ceil(count("*") / self.tile).alias("slices")
        )
        cell = struct(
            "group", "part", pmod(xxhash64("member"), "slices").alias("slice")
        ).alias("cell")
        members = self.store(
            skew_join(assignments, slice_counts, "home").select(
                "member", "group", "part", cell
            )
        )
        cell_postings = self.store(
            postings.drop("central").join(members.drop("member").distinct(), "group")
        )
        cross_component_shingles = (
            cell_postings.groupBy("shingle", "part")
            .count()
            .groupBy("shingle")
            .agg(
                F.sum("count").alias("total"),
                F.max(struct("count", "part")).alias("largest"),
            )
            .filter("total > largest.count")
            .select(
                "shingle",
                col("largest.part").alias("largest"),
                ceil((col("total") - col("largest.count")) / self.tile).alias("rows"),
                ceil(col("total") / self.tile).alias("columns"),
            )
        )
        entries = skew_join(cell_postings, cross_component_shingles, "shingle")
        entry = struct("cell", "size", "rest")
        salt = xxhash64("cell")
        probe_side = entries.filter("part != largest").select(
            "shingle",
            entry.alias("x"),
            pmod(salt, "rows").alias("row"),
            _explode_range("columns").alias("column"),
        )
        index_side = entries.withColumn("row", _explode_range("rows")).select(
            "shingle",
            "largest",
            entry.alias("y"),
            "row",
            pmod(salt, "columns").alias("column"),
        )
        pairs = (
            probe_side.join(index_side, ["shingle", "row", "column"])
            .filter("y.cell.part = largest OR x.cell.part < y.cell.part")
            .filter(self._enough(least("x.rest", "y.rest"), "x.size", "y.size"))
            .selectExpr("x.cell AS cell_a", "y.cell AS cell_b")
            .distinct()
        )
        for side in "ab":
            pairs = pairs.join(
                members.selectExpr(f"cell AS cell_{side}", f"member AS {side}"),
                f"cell_{side}",
            )
        return pairs.selectExpr(
            "a", "b", "cell_a.part AS part_a", "cell_b.part AS part_b"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter the materialized candidate pairs (`a`, `b`) to those that meet the Jaccard threshold."""
        enriched = pairs
        for side in "ba":
            sets = self.members.selectExpr(
                f"member AS {side}",
                f"size AS size_{side}",
                f"shingles AS shingles_{side}",
            )
            enriched = skew_join(enriched, sets, side, probe=pairs)
        return enriched.filter(
            self._enough(
                size(array_intersect("shingles_a", "shingles_b")), "size_a", "size_b"
            )
        )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))
