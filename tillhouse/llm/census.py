"""Compute the corpus-wide frequency of each document's fingerprints.

A corpus has about as many shingles as words, so shuffling one row per shingle would move far more data than the text.
Instead, documents are hash-partitioned into blocks of bounded size. Each block pre-aggregates its fingerprints and
sends one packed array to each reducer (the `counter` column), at four bytes per fingerprint; the global counts are
returned in the same order. This avoids skew: a reducer receives even a frequent fingerprint only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from tillhouse.llm.rows import document_key
from tillhouse.llm.tasks import pack, find_run_starts, ship_package, text_bytes, unpack
from tillhouse.session import get_shuffle_partitions

MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20
# Every block writes to every reducer. Block size scales with the corpus so each message covers this many bytes of text.
_TEXT_PER_MESSAGE = 400
_ROW_BYTES = 64
_MAX_COUNT = np.iinfo(np.uint32).max


class Fingerprinted(Protocol):
    fingerprints: np.ndarray


Scan = TypeVar("Scan", bound=Fingerprinted)


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned into `count` blocks, with columns `block`, `doc_id`, `text_hash` and UTF-8 `text`.

    Block contents and row order are deterministic, so a retried task sees the same block.
    All passes over the blocks within one query reuse a single shuffle of the text.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> DocumentBlocks:
        ship_package(docs.sparkSession)
        keyed = docs.select(document_key().alias("key"), text_bytes())
        total_bytes = (
            keyed.agg(F.sum(length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
        )
        block_bytes = min(
            max(math.isqrt(total_bytes * _TEXT_PER_MESSAGE), MIN_BLOCK_BYTES),
            MAX_BLOCK_BYTES,
        )
        num_blocks = max(
            total_bytes // block_bytes + 1, get_shuffle_partitions(docs.sparkSession)
        )
        return cls(
            keyed.select(
                pmod(xxhash64("key"), lit(num_blocks)).alias("block"), "key.*", "text"
            ),
            num_blocks,
        )

    def with_messages(
        self,
        messages: DataFrame,
        process_block: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `messages` on `block` and apply `process_block` to each group."""
        cogrouped = self._grouped().cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, received: process_block(_sort_block(block), received), schema
        )

    def with_counts(
        self,
        scan: Callable[[pa.Table], Scan],
        process_block: Callable[[pa.Table, Scan, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `process_block` to each block, its `scan` result, and the corpus-wide counts of its fingerprints.

        Equal fingerprints get the same count in every block, and counts are never underestimated. A few in ten
        thousand fingerprints collide with another one and get their combined count.
        """
        num_reducers = self.count

        def count_block(block: pa.Table) -> pa.Table:
            return _compute_partial_counts(
                block["block"][0].as_py(),
                _slots(scan(block).fingerprints, num_reducers),
            )

        def apply_counts(block: pa.Table, block_totals: pa.Table) -> pa.Table:
            scanned = scan(block)
            totals, _ = unpack(block_totals.sort_by("counter")["totals"], np.uint32)
            _, inverse = np.unique(
                _slots(scanned.fingerprints, num_reducers), return_inverse=True
            )
            return process_block(block, scanned, totals[inverse])

        partial_counts = self._grouped().applyInArrow(
            count_block, "counter long, block long, slots binary, tallies binary"
        )
        global_counts = partial_counts.groupBy("counter").applyInArrow(
            _merge_partial_counts, "counter long, block long, totals binary"
        )
        return self.with_messages(global_counts, apply_counts, schema)

    def _grouped(self) -> GroupedData:
        return self.rows.toDF(*self.rows.columns).groupBy("block")


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])


def _slots(fingerprints: np.ndarray, num_reducers: int) -> np.ndarray:
    """Map each fingerprint to a key with its reducer ID in the high 32 bits and its slot in the low 32 bits."""
    return ((fingerprints >> 32) * np.uint64(num_reducers) >> 32 << 32) | (
        fingerprints & 0xFFFFFFFF
    )


def _compute_partial_counts(block_id: int, slots: np.ndarray) -> pa.Table:
    slots = np.sort(slots)
    run_starts = find_run_starts(slots)
    unique_slots = slots[run_starts]
    counts = np.diff(run_starts, append=len(slots))
    reducer_ids = (unique_slots >> 32).astype(np.int64)
    reducer_starts = find_run_starts(reducer_ids)
    offsets = np.append(reducer_starts, len(unique_slots))
    return pa.table(
        {
            "counter": reducer_ids[reducer_starts],
            "block": np.full(len(reducer_starts), block_id),
            "slots": pack(unique_slots.astype(np.uint32), offsets),
            "tallies": pack(counts.astype(np.uint32), offsets),
        }
    )


def _merge_partial_counts(partials: pa.Table) -> pa.Table:
    slots, offsets = unpack(partials["slots"], np.uint32)
    counts, _ = unpack(partials["tallies"], np.uint32)
    _, inverse = np.unique(slots, return_inverse=True)
    totals = np.minimum(np.bincount(inverse, counts), _MAX_COUNT).astype(np.uint32)
    return pa.table(
        {
            "counter": partials["counter"],
            "block": partials["block"],
            "totals": pack(totals[inverse], offsets),
        }
    )
