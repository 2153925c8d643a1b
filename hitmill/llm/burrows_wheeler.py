"""Find long repeated substrings in one shard's passages using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths of adjacent suffixes are computed in increasing order by breadth-first
backward extension of intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the
minimum length: adjacent suffixes whose LCP is still unresolved share at least that many bytes.
"""

from __future__ import annotations

import numpy as np

from hitmill.llm.arrays import offsets, concat_ranges, run_bounds, true_spans


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Sorting key and index packed into one integer is several times faster than a stable argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel."""
    size = len(symbols)
    suffixes = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    keys, tied = _stable_sort(symbols)
    rows, prefix_length = np.arange(size), 1
    while True:
        bounds = run_bounds(keys)
        counts = np.diff(bounds)
        suffixes[rows] = tied
        rank[tied] = bucket_starts = np.repeat(rows[bounds[:-1]], counts)
        unresolved = np.flatnonzero(np.repeat(counts > 1, counts))
        if not len(unresolved):
            return suffixes
        rows, tied = rows[unresolved], tied[unresolved]
        keys, order = _stable_sort(
            bucket_starts[unresolved] * size + rank[tied + prefix_length]
        )
        tied = tied[order]
        prefix_length = 2 * prefix_length


class RunLengthBWT:
    """A run-length encoded Burrows-Wheeler transform. Repetitive passages compress to few runs."""

    def __init__(self, last_column: np.ndarray):
        bounds = run_bounds(last_column)
        self.size = len(last_column)
        self.start = bounds[:-1]
        self.end = bounds[1:]
        self.run_at = np.repeat(
            np.arange(len(self.start), dtype=np.int32), np.diff(bounds)
        )
        symbols, order = _stable_sort(last_column[self.start])
        self.shift = np.empty_like(self.start)
        self.shift[order] = offsets(np.diff(bounds)[order])[:-1] - self.start[order]
        # For each run, record the end of the previous run and the start of the next run of the same symbol.
        same_symbol = np.flatnonzero(symbols[1:] == symbols[:-1])
        self.end_before, self.start_after = np.zeros_like(self.start), np.full_like(
            self.start, self.size
        )
        self.end_before[order[same_symbol + 1]] = self.end[order[same_symbol]]
        self.start_after[order[same_symbol]] = self.start[order[same_symbol + 1]]

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-symbol backward extensions of the given disjoint suffix array intervals."""
        counts = self.run_at[high - 1] - self.run_at[low] + 1
        run = concat_ranges(self.run_at[low], counts)
        low = np.repeat(low, counts)
        high = np.repeat(high, counts)
        is_first = self.end_before[run] <= low
        is_last = self.start_after[run] >= high
        new_low = (
            np.maximum(self.start[run[is_first]], low[is_first])
            + self.shift[run[is_first]]
        )
        new_high = (
            np.minimum(self.end[run[is_last]], high[is_last]) + self.shift[run[is_last]]
        )
        return np.sort(new_low), np.sort(new_high)

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the LCP length of each pair of adjacent sorted suffixes, capped at ``limit``."""
        lcp = np.full(self.size + 1, limit, np.int32)
        low, high = np.array([0]), np.array([self.size])
        for length in range(limit):
            low, high = self.extend(low, high)
            # Prune intervals whose end already has an LCP value: extending them yields no new values.
            unresolved = lcp[high] == limit
            low, high = low[unresolved], high[unresolved]
            if not len(high):
                break
            lcp[high] = length
        return lcp[1:-1]


def find_repeated_spans(
    passages: list[bytes], min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return passage indices, starts and ends of spans covered by repeated substrings of ``min_length`` bytes."""
    bounds = offsets([len(passage) + 1 for passage in passages])
    symbols = np.frombuffer(b" ".join([*passages, b""]), np.uint8).astype(
        np.int64
    ) + len(passages)
    # Terminate each passage with a unique sentinel so that matches cannot cross passage boundaries.
    symbols[bounds[1:] - 1] = np.arange(len(passages))
    suffixes = suffix_array(symbols)
    match_idx = np.flatnonzero(
        RunLengthBWT(symbols[suffixes - 1]).common_prefixes(min_length) == min_length
    )
    is_repeat_start = np.zeros(len(symbols), bool)
    is_repeat_start[suffixes[match_idx]] = is_repeat_start[suffixes[match_idx + 1]] = (
        True
    )
    starts, ends = true_spans(is_repeat_start)
    passage_idx = np.searchsorted(bounds, starts, side="right") - 1
    return (
        passage_idx,
        starts - bounds[passage_idx],
        ends - 1 + min_length - bounds[passage_idx],
    )
