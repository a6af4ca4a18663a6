"""Detect repeated substrings in a block of bytes using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed from the BWT alone, using the breadth-first search
of Beller, Gog, Ohlebusch and Schnattinger (2013). LCP values are found in increasing order, so the
search can stop at the target length: any unresolved entry is at least that long.
"""

import numpy as np

from runrate.llm.batches import run_start_mask, expand_ranges, run_starts

_SYMBOL_BITS = 9


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort rotations by at least their first ``depth`` symbols, using prefix doubling.

    This partial sort is sufficient for a backward search of strings up to ``depth`` symbols long.
    """
    prefix_length = 63 // _SYMBOL_BITS
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(prefix_length):
        keys = keys << _SYMBOL_BITS | np.roll(symbols, -shift)
    order = np.argsort(keys)
    keys = keys[order]
    rank_by_position = np.empty(len(symbols), np.int32)
    while prefix_length < depth:
        rank_by_position[order] = ranks = np.cumsum(run_start_mask(keys))
        keys = ranks << 32 | np.roll(rank_by_position, -prefix_length)[order]
        permutation = np.argsort(keys, kind="stable")
        order = order[permutation]
        keys = keys[permutation]
        prefix_length = 2 * prefix_length
    return order


class _RunLengthBWT:
    """A run-length encoded BWT, so the cost of extending an interval depends only on its runs."""

    def __init__(self, last_column: np.ndarray):
        self.to_front = np.empty(len(last_column), np.int32)
        self.to_front[np.argsort(last_column, kind="stable")] = np.arange(
            len(last_column)
        )
        self.run_at = np.cumsum(run_start_mask(last_column), dtype=np.int32) - 1
        self.bounds = np.append(run_starts(last_column), len(last_column))
        # For each run, find the previous and next run of the same symbol.
        symbols = last_column[self.bounds[:-1]]
        by_symbol = np.argsort(symbols, kind="stable")
        same_symbol = ~run_start_mask(symbols[by_symbol])[1:]
        prev_runs = by_symbol[:-1][same_symbol]
        next_runs = by_symbol[1:][same_symbol]
        self.before = np.full(len(symbols), -1)
        self.after = np.full(len(symbols), len(symbols))
        self.before[next_runs], self.after[prev_runs] = prev_runs, next_runs

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Left-extend the disjoint intervals of strings w to those of all strings cw that occur.

        The interval of cw is bounded by the LF mapping of the first and last c in w's interval.
        The new intervals are also disjoint, so their lower and upper bounds line up when sorted
        independently.
        """
        first = self.run_at[lows]
        last = self.run_at[highs - 1]
        single_run = np.flatnonzero(first == last)
        multi_run = np.flatnonzero(first < last)
        counts = last[multi_run] - first[multi_run] + 1
        runs = expand_ranges(first[multi_run], counts)
        parent = np.repeat(multi_run, counts)
        starts = np.maximum(self.bounds[runs], lows[parent])[
            self.before[runs] < first[parent]
        ]
        ends = np.minimum(self.bounds[runs + 1], highs[parent])[
            self.after[runs] > last[parent]
        ]
        new_lows = self.to_front[np.concatenate([lows[single_run], starts])]
        new_highs = self.to_front[np.concatenate([highs[single_run], ends]) - 1] + 1
        return np.sort(new_lows), np.sort(new_highs)


def compute_lcp_array(last_column: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``limit``.

    Level ``n`` holds the intervals of strings of ``n + 1`` symbols. If an interval ends at an
    unvisited boundary, the rotations on either side have an LCP of exactly ``n``. Only those
    intervals are extended further, so each boundary is visited once.
    """
    bwt = _RunLengthBWT(last_column)
    size = len(last_column)
    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    lows, highs = np.array([0]), np.array([size])
    for length in range(limit):
        lows, highs = bwt.extend(lows, highs)
        unvisited = lcp[highs] == limit
        lows, highs = lows[unvisited], highs[unvisited]
        if not len(highs):
            break
        lcp[highs] = length
    return lcp[:size]


def flag_repeated_substrings(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks over the ``width``-byte substrings of each row, in order.

    The first flags substrings that occur more than once, and the second flags one occurrence of
    each distinct substring. Row ``n`` is ``data[offsets[n] : offsets[n + 1]]``, must be at least
    ``width`` bytes long, and represents ``copies[n]`` identical rows.
    """
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    order = suffix_array(symbols, width)
    rank_by_position = np.empty(len(symbols), np.int32)
    rank_by_position[order] = np.arange(len(symbols))
    is_first = compute_lcp_array(symbols[order - 1], width) < width

    n_windows = np.diff(offsets) - width + 1
    ranks = rank_by_position[
        expand_ranges(offsets[:-1] + np.arange(len(copies)), n_windows)
    ]
    group_ids = np.cumsum(is_first)[ranks]
    return (np.bincount(group_ids, np.repeat(copies, n_windows)) > 1)[
        group_ids
    ], is_first[ranks]
