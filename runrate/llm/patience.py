"""Patience diff of two lists of line hashes."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def _unique_lines(lines: Sequence[int], start: int, stop: int) -> dict[int, int]:
    counts = Counter(lines[start:stop])
    return {lines[i]: i for i in range(start, stop) if counts[lines[i]] == 1}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence of non-crossing matches using patience sorting.

    ``matches`` must be sorted by position in the later list.
    """
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for match in matches:
        pile = bisect_left(pile_tops, match[0])
        pile_tops[pile : pile + 1] = [match[0]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        longest.append(match)
    return longest[::-1]


def align(earlier: Sequence[int], later: Sequence[int]) -> list[Match]:
    """Return the index pairs of matching lines, in increasing order in both lists.

    Lines that are unique on both sides are used as anchors. The gaps between anchors are aligned
    the same way, after matching their common prefix and suffix.
    """
    matches: list[Match] = []
    gaps = [(0, 0, len(earlier), len(later))]
    while gaps:
        a, b, a_stop, b_stop = gaps.pop()
        while a < a_stop and b < b_stop and earlier[a] == later[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_stop and b < b_stop and earlier[a_stop - 1] == later[b_stop - 1]:
            a_stop, b_stop = a_stop - 1, b_stop - 1
            matches.append((a_stop, b_stop))
        if a == a_stop or b == b_stop:
            continue
        unique_b, unique_a = _unique_lines(later, b, b_stop), _unique_lines(
            earlier, a, a_stop
        )
        if anchors := _longest_increasing_subsequence(
            [(unique_a[x], unique_b[x]) for x in unique_b if x in unique_a]
        ):
            matches += anchors
            boundaries = [(a - 1, b - 1), *anchors, (a_stop, b_stop)]
            gaps += [(i + 1, j + 1, *stop) for (i, j), stop in pairwise(boundaries)]
    return sorted(matches)


def common_blocks(earlier: Sequence[int], later: Sequence[int]) -> list[list[int]]:
    """Return the positions in ``later`` of each aligned block that is contiguous in both lists."""
    indexed_matches = enumerate(align(earlier, later))
    runs = groupby(
        indexed_matches, lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    )
    return [[position for _, (_, position) in run] for _, run in runs]
