"""K-way merge of sorted strings using longest common prefix (LCP) lengths (Bingmann, Eberle and Sanders, 2017).

Bytes in a known common prefix are never compared again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from stratafill.llm.arrays import lengths_to_offsets

_EXHAUSTED = -1


def common_prefixes(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each string's LCP length with its predecessor, for strings stored as padded matrix rows."""
    mismatches = rows[1:] != rows[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    first_mismatch[~mismatches[np.arange(len(first_mismatch)), first_mismatch]] = (
        rows.shape[1]
    )
    return np.concatenate(
        ([0], np.minimum(first_mismatch, np.minimum(lengths[1:], lengths[:-1])))
    )


def front_encode(rows: np.ndarray, lengths: np.ndarray, lcps: np.ndarray) -> bytes:
    """Front-code strings by dropping the prefix each shares with its predecessor and concatenating the suffixes."""
    columns = np.arange(rows.shape[1], dtype=np.int16)
    return rows[
        (columns >= lcps.astype(np.int16)[:, None])
        & (columns < lengths.astype(np.int16)[:, None])
    ].tobytes()


def front_decode(suffixes: bytes, lengths: np.ndarray, lcps: np.ndarray) -> list[bytes]:
    """Reconstruct the original strings from the output of ``front_encode``."""
    string, bounds = b"", pairwise(lengths_to_offsets(lengths - lcps).tolist())
    return [
        string := string[:lcp] + suffixes[start:end]
        for lcp, (start, end) in zip(lcps.tolist(), bounds, strict=True)
    ]


def merge_runs(
    strings: list[bytes], lcps: list[int], run_offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge the sorted runs concatenated in ``strings``, given each string's LCP with its predecessor in the run.

    Each node of the loser tree stores the losing run and its LCP with the winner. On the path of the most recently
    output string, all LCPs are relative to that string, so the candidate with the longer LCP sorts first without
    any byte comparison. Bytes are compared only when the LCPs are equal, starting after the common prefix.

    Returns:
        The string indices in merged order, and each string's LCP length with its predecessor.
    """
    n_runs = len(run_offsets) - 1
    heads = list(run_offsets[:-1])
    ends = list(run_offsets[1:])
    losers: list[int | None] = [None] * n_runs
    loser_lcps = [0] * n_runs

    def replay_to_root(run: int, lcp: int) -> tuple[int | None, int]:
        node = (n_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_lcp > lcp or other_run is None:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
                if other_run is None:
                    # During initialization, the first run to reach an empty node is stored there.
                    break
            elif other_lcp == lcp != _EXHAUSTED:
                current = strings[heads[run]]
                other = strings[heads[other_run]]
                pos = lcp
                try:
                    while current[pos] == other[pos]:
                        pos += 1
                    other_is_smaller = other[pos] < current[pos]
                except IndexError:
                    other_is_smaller = len(other) < len(current)
                loser_lcps[node] = pos
                if other_is_smaller:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    for run in range(n_runs):
        winner, lcp = replay_to_root(run, 0 if heads[run] < ends[run] else _EXHAUSTED)
    order, merged_lcps = [], []
    for _ in strings:
        string_idx = heads[winner]
        order.append(string_idx)
        merged_lcps.append(lcp)
        heads[winner] = next_idx = string_idx + 1
        winner, lcp = replay_to_root(
            winner, lcps[next_idx] if next_idx < ends[winner] else _EXHAUSTED
        )
    return order, merged_lcps
