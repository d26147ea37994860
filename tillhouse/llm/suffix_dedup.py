"""Exact substring deduplication: remove all long repeated strings using a distributed merge sort of suffixes.

Sorting the suffix at every byte would shuffle on the order of a hundred times the corpus size, so a sparse suffix
array is used, with no loss of matches. Each window of `length` bytes selects an anchor: its 64-byte substring with
the lowest hash. Identical windows select the same anchor, and adjacent windows usually do. Then:

1. Anchors are counted. If an anchor occurs only once, no window that selected it can be a duplicate.
2. Each block of documents sorts the suffixes at its remaining anchors, truncated to the end of their windows, and
   sends them to the merge tasks as front-coded runs. Suffixes that start with the same anchor go to the same task.
3. Each task merges its runs with a loser tree, which also yields the longest common prefix (LCP) of adjacent
   suffixes. A window is a duplicate if another suffix matches its own forward to the window's end, and their left
   contexts match back to the window's start.

Suffixes are deduplicated before the shuffle. Hot anchors, which are too frequent for one task, need a second merge.
In the first, their segments (the bytes covered by their windows) are partitioned by a salted content hash and
deduplicated. In the second, each window of the remaining segments is sorted as a separate suffix.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillhouse.llm.census import DocumentBlocks
from tillhouse.llm.sorted_runs import common_prefixes, decode_front_coded, merge_runs
from tillhouse.llm.tasks import lengths_to_offsets, pack, find_run_starts, unpack
from tillhouse.llm.words import mix64

MIN_REPEAT_BYTES = 200
HOT_ANCHOR_THRESHOLD = 20_000

_SLICE_BYTES = 64 << 10
_BYTE_HASHES = mix64(np.arange(1, 257)).astype(np.uint32)
_SPAN_BATCH_SIZE = 2000
# One suffix in a run: its location, the lengths of its left context, shared prefix and tail, and a hot-anchor flag.
_ENTRY_DTYPE = np.dtype(
    [
        ("block", "u4"),
        ("place", "u4"),
        ("lead", "u2"),
        ("shared", "u2"),
        ("tail", "u2"),
        ("crowded", "bool"),
    ]
)
_RUNS_SCHEMA = "merger long, entries binary, leads binary, tails binary, spans binary"
_SPANS_SCHEMA = "block long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_strings(
    docs_df: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal removed `spans` (byte offsets, end exclusive) and the `kept` bytes.

    A UTF-8 byte is removed if it is part of a substring of `length` bytes that also occurs elsewhere, in the same
    document or another. All occurrences are removed, including overlapping ones, and matches never cross document
    boundaries. A span can start or end inside a multi-byte character, so `kept` is binary.

    Null text is treated as empty, and texts shorter than `length` are kept. Each row is a separate document regardless
    of `doc_id`, so duplicate rows match each other. `crowded_anchor`, the hot-anchor threshold, only affects how work
    is partitioned.
    """
    if not 6 <= length < 1 << 15:
        raise ValueError("length must be from 6 to 32,767 bytes")
    blocks = DocumentBlocks.of(docs_df)
    sorter = _SuffixSort(length, blocks.count, crowded_anchor)
    runs_df = blocks.with_counts(
        partial(_Anchors.of, length=length), sorter.runs_of_block, _RUNS_SCHEMA
    )
    hot_runs_df = runs_df.groupBy("merger").applyInArrow(
        lambda runs: sorter.first_merge(runs), _RUNS_SCHEMA
    )
    spans_df = hot_runs_df.groupBy("merger").applyInArrow(
        lambda runs: sorter.second_merge(runs), _SPANS_SCHEMA
    )
    return blocks.with_messages(spans_df, _remove_spans, _RESULT_SCHEMA)


def _compute_anchor_length(length: int) -> int:
    """Return the largest power of two up to `length` / 3: long enough to be rare, short enough for windows to share."""
    return 1 << (length // 3).bit_length() - 1


@dataclass(frozen=True)
class _Anchors:
    """A block's anchors. The windows that selected the anchor at `places[i]` cover bytes `starts[i]:ends[i]`."""

    fingerprints: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, length: int) -> _Anchors:
        content, doc_offsets = unpack(block["text"], np.uint8)
        anchor_batches = [np.empty((4, 0), np.int64)]
        for doc_start, doc_end in pairwise(doc_offsets.tolist()):
            for start in range(doc_start, doc_end - length + 1, _SLICE_BYTES):
                anchor_batches.append(
                    _winnow(
                        content[
                            start : min(start + _SLICE_BYTES + length - 1, doc_end)
                        ],
                        start,
                        length,
                    )
                )
        raw_fingerprints, *positions = np.concatenate(anchor_batches, axis=1)
        return cls(mix64(raw_fingerprints), *positions)


def _winnow(content: np.ndarray, base_offset: int, length: int) -> np.ndarray:
    """Select the anchors of all windows in `content`. Rolling hashes and sliding minima are computed by doubling."""
    hashes, width = _BYTE_HASHES.take(content), 1
    while width < _compute_anchor_length(length):
        half_hashes = hashes
        hashes = (
            hashes[:-width] * (_BYTE_HASHES[width.bit_length()] | 1) + hashes[width:]
        )
        width *= 2

    minima = hashes.astype(np.int64) << 20 | np.arange(len(hashes))
    covered = 1
    num_candidates = length - width + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step

    starts = find_run_starts(minima)
    positions = minima[starts] & 0xFFFFF
    ends = np.append(starts[1:], len(minima)) + length - 1
    fingerprints = (
        half_hashes[positions].astype(np.int64) << 32
        | half_hashes[positions + width // 2]
    )
    return np.array(
        [
            fingerprints,
            starts + base_offset,
            positions + base_offset,
            ends + base_offset,
        ]
    )


class _Suffix(NamedTuple):
    """A suffix's bytes, its reversed left context (`lead`) and the merge task it is assigned to (`merger`)."""

    merger: int
    string: bytes
    lead: bytes = b""
    crowded: bool = False


# A suffix with its block ID and byte offset in that block. Spans are flattened (block, start, end) triples.
_LocatedSuffix = tuple[_Suffix, tuple[int, int]]


@dataclass(frozen=True)
class _SuffixSort:
    length: int
    mergers: int
    crowded_anchor: int

    def runs_of_block(
        self, block: pa.Table, anchors: _Anchors, counts: np.ndarray
    ) -> pa.Table:
        block_id = block["block"][0].as_py()
        spans = array("q")
        content = unpack(block["text"], np.uint8)[0].tobytes()
        segments = np.column_stack(
            [anchors.starts, anchors.places, anchors.ends, counts]
        )[counts > 1]
        runs = _build_front_coded_runs(
            _deduplicate_suffixes(self._anchored(block_id, content, segments), spans)
        )
        return pa.concat_tables([runs, _build_passthrough_run(spans, block_id)])

    def first_merge(self, runs: pa.Table) -> pa.Table:
        spans, hot_segments = _merge_suffix_runs(runs, self.length)
        distinct = _deduplicate_suffixes(hot_segments, spans)
        batches = (
            distinct[start : start + _SPAN_BATCH_SIZE]
            for start in range(0, len(distinct), _SPAN_BATCH_SIZE)
        )
        window_runs = [
            _build_front_coded_runs(_deduplicate_suffixes(self._windows(batch), spans))
            for batch in batches
        ]
        return pa.concat_tables(
            [*window_runs, _build_passthrough_run(spans, runs["merger"][0].as_py())]
        )

    def second_merge(self, runs: pa.Table) -> pa.Table:
        spans, _ = _merge_suffix_runs(runs, self.length)
        return pa.table(
            list(np.array(spans, np.int64).reshape(-1, 3).T), ["block", "start", "end"]
        )

    def _anchored(
        self, block: int, content: bytes, segments: np.ndarray
    ) -> Iterator[_LocatedSuffix]:
        anchor_length = _compute_anchor_length(self.length)
        for start, position, end, count in map(np.ndarray.tolist, segments):
            if count < self.crowded_anchor:
                task_id = (
                    xxhash.xxh3_64_intdigest(
                        content[position : position + anchor_length]
                    )
                    % self.mergers
                )
                yield _Suffix(
                    task_id, content[position:end], content[start:position][::-1]
                ), (block, position)
            else:
                salt = block % (count // self.crowded_anchor)
                task_id = (
                    xxhash.xxh3_64_intdigest(content[start:end], salt) % self.mergers
                )
                yield _Suffix(task_id, content[start:end], crowded=True), (block, start)

    def _windows(self, segments: list[_LocatedSuffix]) -> Iterator[_LocatedSuffix]:
        """Yield each window as a suffix, scaling the task count by anchor length (roughly the windows per segment)."""
        num_tasks = self.mergers * _compute_anchor_length(self.length)
        for segment, (block, start) in segments:
            for offset in range(len(segment.string) - self.length + 1):
                window = segment.string[offset : offset + self.length]
                yield _Suffix(xxhash.xxh3_64_intdigest(window) % num_tasks, window), (
                    block,
                    start + offset,
                )


def _deduplicate_suffixes(
    suffixes: Iterable[_LocatedSuffix], spans: array
) -> list[_LocatedSuffix]:
    """Return the sorted distinct suffixes. Duplicates are known repeats, so every occurrence is added to `spans`."""
    first_locations: dict[_Suffix, tuple[int, int]] = {}
    duplicates = set()
    for suffix, location in suffixes:
        if (
            first_location := first_locations.setdefault(suffix, location)
        ) is not location:
            for block, position in (
                [location] if suffix in duplicates else [first_location, location]
            ):
                spans.extend(
                    (block, position - len(suffix.lead), position + len(suffix.string))
                )
            duplicates.add(suffix)
    return sorted(first_locations.items(), key=lambda item: item[0])


def _build_front_coded_runs(suffixes: list[_LocatedSuffix]) -> pa.Table:
    """Encode sorted suffixes as one front-coded run per merge task."""
    task_ids, strings, contexts, is_hot = (
        zip(*(suffix for suffix, _ in suffixes)) if suffixes else ((),) * 4
    )
    run_starts = find_run_starts(np.array(task_ids))
    run_offsets = np.append(run_starts, len(suffixes))

    entries = np.zeros(len(suffixes), _ENTRY_DTYPE)
    entries["block"], entries["place"] = np.reshape(
        [location for _, location in suffixes], (-1, 2)
    ).T
    entries["lead"], entries["shared"], entries["crowded"] = (
        list(map(len, contexts)),
        common_prefixes(strings),
        is_hot,
    )
    entries["shared"][run_starts] = 0
    tails = [string[lcp:] for string, lcp in zip(strings, entries["shared"].tolist())]
    entries["tail"] = list(map(len, tails))
    return pa.table(
        {
            "merger": np.array(task_ids, np.int64)[run_starts],
            "entries": pack(entries, run_offsets),
            "leads": pack(
                np.frombuffer(b"".join(contexts), np.uint8),
                lengths_to_offsets(entries["lead"])[run_offsets],
            ),
            "tails": pack(
                np.frombuffer(b"".join(tails), np.uint8),
                lengths_to_offsets(entries["tail"])[run_offsets],
            ),
            "spans": pa.array([b""] * len(run_starts), pa.binary()),
        }
    )


def _build_passthrough_run(spans: array, task_id: int) -> pa.Table:
    """Build an empty run that carries confirmed duplicate spans through the remaining merges to their blocks."""
    return pa.Table.from_pylist(
        [
            {
                "merger": task_id,
                "entries": b"",
                "leads": b"",
                "tails": b"",
                "spans": bytes(spans),
            }
        ]
    )


def _merge_suffix_runs(
    runs: pa.Table, length: int
) -> tuple[array, list[_LocatedSuffix]]:
    """Merge one task's runs and return the spans covered by repeated windows, along with the hot-anchor segments."""
    entries, run_offsets = unpack(runs["entries"], _ENTRY_DTYPE)
    contexts, tails = (
        pack(
            unpack(runs[f"{part}s"], np.uint8)[0], lengths_to_offsets(entries[part])
        ).to_pylist()
        for part in ("lead", "tail")
    )
    run_lcps = entries["shared"].tolist()
    strings = decode_front_coded(run_lcps, tails)
    order, lcps = np.fromiter(
        merge_runs(strings, run_lcps, run_offsets.tolist()), (np.int64, 2), len(entries)
    ).T
    min_lookback, max_lookback = _find_repeated_windows(
        lcps, [contexts[index] for index in order.tolist()], length
    )

    block_ids = entries["block"][order]
    positions = entries["place"][order]
    new_spans = np.column_stack(
        [block_ids, positions - max_lookback, positions - min_lookback + length]
    )[max_lookback >= 0]
    spans = array(
        "q", new_spans.tobytes() + unpack(runs["spans"], np.uint8)[0].tobytes()
    )
    hot_indices = np.flatnonzero(entries["crowded"])
    return spans, [
        (_Suffix(0, strings[index]), entries[index].item()[:2]) for index in hot_indices
    ]


def _find_repeated_windows(
    lcps: np.ndarray, contexts: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max byte distance from each sorted suffix back to a repeated window's start, or -1 if none.

    Suffixes that match up to a window's end are adjacent in suffix order, and those that match back to its start
    are adjacent in left-context order. The window is repeated if two suffixes share a group in both orderings.
    """
    min_lookback, max_lookback = np.full((2, len(contexts)), -1)
    if len(contexts) < 2:
        return min_lookback, max_lookback
    context_order = sorted(range(len(contexts)), key=contexts.__getitem__)
    context_lcps = np.array(
        common_prefixes([contexts[index] for index in context_order])
    )
    context_ranks = np.argsort(context_order)
    max_right_match = np.maximum(lcps, np.append(lcps[1:], 0))
    max_left_match = np.maximum(context_lcps, np.append(context_lcps[1:], 0))[
        context_ranks
    ]
    for lookback in range(max_left_match.max() + 1):
        candidates = np.flatnonzero(
            (max_right_match >= length - lookback) & (max_left_match >= lookback)
        )
        suffix_groups = np.cumsum(lcps < length - lookback)
        context_groups = np.cumsum(context_lcps < lookback)
        window_keys = (
            suffix_groups[candidates] << 32 | context_groups[context_ranks[candidates]]
        )
        order = np.argsort(window_keys, kind="stable")
        duplicate_indices = np.flatnonzero(np.diff(window_keys[order]) == 0)
        repeated = candidates[
            order[np.append(duplicate_indices, duplicate_indices + 1)]
        ]
        min_lookback[repeated[max_lookback[repeated] < 0]] = lookback
        max_lookback[repeated] = lookback
    return min_lookback, max_lookback


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge those that overlap or are adjacent."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove spans from a block, returning each document's remaining bytes and its document-relative spans."""
    content, doc_offsets = unpack(block["text"], np.uint8)
    span_edges = np.column_stack(
        _merge_spans(spans["start"].to_numpy(), spans["end"].to_numpy())
    ).ravel()
    is_removed = np.repeat(
        np.arange(len(span_edges) + 1) % 2 == 1,
        np.diff(span_edges, prepend=0, append=len(content)),
    )

    boundaries = np.union1d(span_edges, doc_offsets)
    starts, ends = (
        endpoints[is_removed[boundaries[:-1]]]
        for endpoints in (boundaries[:-1], boundaries[1:])
    )
    span_offsets = np.searchsorted(starts, doc_offsets)
    doc_starts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    doc_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(doc_offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, doc_spans),
            "kept": pack(
                content[~is_removed],
                doc_offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
