"""Apply byte-level BPE merge rules and compute the lookahead a streaming encoder needs to finalize a token."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Sequence

import numpy as np

from tillhouse.llm.tasks import lengths_to_offsets

_NO_MERGE = np.iinfo(np.int32).max
# Pieces up to this many bytes use the vectorized merge, one rule per step. A heap is faster for longer pieces.
_SHORT_PIECE_THRESHOLD = 64


class MergeList:
    """BPE merge rules as (left, right, merged) token IDs in priority order, built on the 256 single-byte tokens."""

    def __init__(
        self, rules: Sequence[tuple[int, int, int]], byte_ids: Sequence[int]
    ) -> None:
        self.lookahead = compute_lookahead_bytes(rules, byte_ids)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        left_ids, right_ids, self._merged = (
            np.array(rules, np.int32).reshape(-1, 3).T.copy()
        )

        # Also store the ranks in an open-addressing hash table for vectorized pair lookups.
        self._bits = (8 * len(rules) + 1).bit_length()
        self._pairs = np.full((1 << self._bits) + len(rules), -1, np.int64)
        self._pair_ranks = np.full(len(self._pairs), _NO_MERGE, np.int32)
        for rank, (pair_key, slot) in enumerate(
            zip(*(array.tolist() for array in self._slots(left_ids, right_ids)))
        ):
            while self._pairs[slot] >= 0:
                slot += 1
            self._pairs[slot], self._pair_ranks[slot] = pair_key, rank

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges to each piece `data[offsets[i]:offsets[i + 1]]` independently. Pieces must be non-empty.

        Returns an array with each token's ID at the position of its first byte, and -1 elsewhere.
        """
        tokens = self._byte_ids.take(data)
        lengths = np.diff(offsets)
        is_short = lengths <= _SHORT_PIECE_THRESHOLD
        self._merge_side_by_side(
            tokens, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            tokens[start:end] = self._merge_by_heap(tokens[start:end].tolist())
        return tokens

    def _slots(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = left_ids.view(np.uint32) * np.uint32(0x9E3779B1) + right_ids.view(
            np.uint32
        ) * np.uint32(0x85EBCA77)
        return left_ids.astype(np.int64) << 32 | right_ids, (
            hashes >> 32 - self._bits
        ).astype(np.int64)

    def _ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys, slots = self._slots(left_ids, right_ids)
        stored_keys = self._pairs.take(slots)
        collisions = np.flatnonzero((stored_keys != pair_keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] += 1
            stored_keys = self._pairs.take(slots[collisions])
            collisions = collisions[
                (stored_keys != pair_keys[collisions]) & (stored_keys >= 0)
            ]
        return self._pair_ranks.take(slots)

    def _merge_side_by_side(
        self, tokens: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge pieces in place. Each vectorized step merges the leftmost lowest-rank pair of every active piece.

        Each `queue` entry packs the rank of a token's pair with the next token into the high 32 bits and the token's
        position into the low 32 bits, so a piece's minimum entry identifies both the rule and the position.
        """
        ranks = np.append(self._ranks_of(tokens[:-1], tokens[1:]), _NO_MERGE)[positions]
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        queue = ranks.astype(np.int64) << 32 | positions
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            min_entries = np.minimum.reduceat(queue, offsets[:-1])
            is_active = min_entries >> 32 < _NO_MERGE
            merge_idx = np.flatnonzero(queue == np.repeat(min_entries, lengths))[
                is_active
            ]
            merge_pos = queue[merge_idx] & 0xFFFFFFFF
            tokens[merge_pos], tokens[queue[merge_idx + 1] & 0xFFFFFFFF] = (
                self._merged[queue[merge_idx] >> 32],
                -1,
            )

            queue[merge_idx] = _NO_MERGE << 32 | merge_pos
            idx_with_prev = merge_idx[merge_idx > offsets[:-1][is_active]]
            idx_with_next = merge_idx[merge_idx + 2 < offsets[1:][is_active]]
            changed_idx = np.append(idx_with_prev - 1, idx_with_next)
            left = queue[changed_idx] & 0xFFFFFFFF
            right = queue[np.append(idx_with_prev, idx_with_next + 2)] & 0xFFFFFFFF
            queue[changed_idx] = (
                self._ranks_of(tokens[left], tokens[right]).astype(np.int64) << 32
                | left
            )

            keep_mask = np.repeat(is_active, lengths)
            keep_mask[merge_idx + 1] = False
            queue = queue[keep_mask]
            lengths = lengths[is_active] - 1

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        ranks, end = self._ranks, len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))
        tokens.append(-1)
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if ranks.get((tokens[pos], tokens[right_pos])) == rank:
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if (pair := (tokens[left], tokens[right])) in ranks:
                        heapq.heappush(heap, (ranks[pair], left))
        return tokens[:end]


def compute_lookahead_bytes(
    rules: Sequence[tuple[int, int, int]], byte_ids: Sequence[int]
) -> int:
    """Return a lookahead bound: once this many bytes follow a token, further input cannot change it.

    Consider applying the rules in order, with all tokens past a boundary still unstable. Each rule can move that
    boundary back by at most one token, and only if its right token can start there. `max_distance[token]` is the
    furthest the boundary can be from the end of the text while that token can start at it. This refines the chain
    bound of Berglund and van der Merwe (2023). Each rule must use only previously defined tokens and create a new one.
    """
    lengths = dict.fromkeys(byte_ids, 1)
    max_distance = Counter()
    for left, right, merged in rules:
        if left not in lengths or right not in lengths or merged in lengths:
            raise ValueError(
                "The merges are not in an order that training could have given them."
            )
        lengths[merged] = lengths[left] + lengths[right]
        max_distance[left] = max_distance[merged] = max(
            max_distance[left], max_distance[right] + lengths[left]
        )
    return max(max_distance.values(), default=0)
