"""Front coding and k-way merging of sorted byte strings, reusing known longest common prefix (LCP) lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first `known` bytes match."""
    end = min(len(a), len(b))
    if known == end or a[known] != b[known]:
        return known
    diff_bits = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def common_prefixes(strings: Sequence[bytes]) -> list[int]:
    """Return each string's LCP length with its predecessor (0 for the first). Front coding omits these bytes."""
    return list(map(common_prefix, strings, [b"", *strings]))


def decode_front_coded(shared: Sequence[int], tails: Sequence[bytes]) -> list[bytes]:
    """Decode front-coded runs from each string's LCP length with its predecessor and its remaining bytes."""
    string, strings = b"", []
    for lcp, tail in zip(shared, tails):
        string = string[:lcp] + tail
        strings.append(string)
    return strings


def merge_runs(
    strings: Sequence[bytes], shared: Sequence[int], offsets: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Merge sorted runs, yielding each string's index and its LCP length with the previous string, in sorted order.

    Run `r` is `strings[offsets[r]:offsets[r + 1]]`, and `shared` holds its LCP lengths. This is the LCP loser tree of
    Bingmann, Eberle and Sanders (2017). Each node stores the loser of its match and the loser's LCP with the winner.
    Along the path of the last string emitted, all LCPs are relative to that string, so the candidate with the longer
    LCP sorts first. Bytes are compared only when the LCPs are equal, and only beyond that prefix.
    """
    num_runs = len(offsets) - 1
    heads, ends = list(offsets[:-1]), offsets[1:]
    losers = [-1] * num_runs
    loser_lcps = [0] * num_runs

    def replay_matches(run: int) -> tuple[int, int]:
        """Replay matches from a run's leaf to the root. An exhausted run has LCP -1, so it loses to any string."""
        lcp = shared[heads[run]] if heads[run] < ends[run] else -1
        node = (num_runs + run) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    losers[node],
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                run, losers[node], loser_lcps[node] = compare_heads(
                    run, losers[node], lcp
                )
            node >>= 1
        return run, lcp

    def compare_heads(run: int, other_run: int, known: int) -> tuple[int, int, int]:
        head = strings[heads[run]]
        other_head = strings[heads[other_run]]
        lcp = common_prefix(head, other_head, known)
        return (
            (run, other_run, lcp)
            if head[lcp : lcp + 1] <= other_head[lcp : lcp + 1]
            else (other_run, run, lcp)
        )

    def build_tree(node: int) -> int:
        if node >= num_runs:
            return node - num_runs
        run, other_run = sorted(
            map(build_tree, (2 * node, 2 * node + 1)), key=lambda r: heads[r] == ends[r]
        )
        result = (
            compare_heads(run, other_run, 0)
            if heads[other_run] < ends[other_run]
            else (run, other_run, -1)
        )
        run, losers[node], loser_lcps[node] = result
        return run

    winner = build_tree(1) if num_runs else 0
    winner_lcp = 0
    for _ in range(len(strings)):
        yield heads[winner], winner_lcp
        heads[winner] += 1
        winner, winner_lcp = replay_matches(winner)
