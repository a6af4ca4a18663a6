"""Find the lines of a text that align with any of many other texts, without diffing every pair.

Patience diff treats all runs of lines missing from the other side alike. A text can therefore be
reduced to a *skeleton*, with one ``GAP`` per such run, and equal skeletons align identically.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Container, Sequence
from functools import lru_cache, reduce
from operator import and_, or_

from runrate.llm.patience import common_blocks

# Sentinel values used alongside line hashes.
BLANK, GAP, _OTHER_GAP = 0, 1, 2

Skeleton = tuple[int, ...]


def copied(earlier: Sequence[int], later: Sequence[int]) -> list[int]:
    """Return the aligned positions in ``later``, skipping all-blank blocks. Gaps never match."""
    blocks = common_blocks(
        [_OTHER_GAP if line == GAP else line for line in earlier], later
    )
    return [
        n for block in blocks if any(later[n] != BLANK for n in block) for n in block
    ]


def build_skeleton(
    lines: Sequence[int], common: Container[int]
) -> tuple[list[int], Skeleton]:
    """Collapse each run of lines not in ``common`` to a gap; return (source positions, skeleton)."""
    positions = [
        n
        for n, line in enumerate(lines)
        if not n or line in common or lines[n - 1] in common
    ]
    return positions, tuple(lines[n] if lines[n] in common else GAP for n in positions)


def find_matchable_positions(lines: Sequence[int], common: Container[int]) -> list[int]:
    """Return all positions that could match another text sharing at most the ``common`` lines.

    A line is matched if it is adjacent to a match or a text boundary, or is unique between two of
    them. More matches only make this easier, so aligning the skeleton with itself is an upper bound.
    """
    positions, skeleton = build_skeleton(lines, common)
    return [positions[n] for n in copied(skeleton, skeleton)]


def links(lines: Sequence[int], positions: Collection[int]) -> set[int]:
    """Return the lines of which another text needs at least one to match any of ``positions``.

    A blank line only matches together with the nearest non-blank line before or after it.
    """
    non_blank = [n for n, line in enumerate(lines) if line != BLANK]
    spans = (
        (bisect_right(non_blank, n) - 1, bisect_left(non_blank, n) + 1)
        for n in positions
    )
    return {
        lines[n] for start, stop in spans for n in non_blank[max(start, 0) : stop]
    } - {GAP}


class InvertedLineIndex:
    """Inverted index from lines to texts. Sets of texts are stored as integer bitmasks."""

    def __init__(self) -> None:
        self._texts: list[Sequence[int]] = []
        self._holders: dict[int, int] = defaultdict(int)
        self._copied = lru_cache(4096)(copied)
        self._by_skeleton = lru_cache(1024)(lambda common: defaultdict(int))

    def add(self, lines: Sequence[int]) -> None:
        """Add a text to the index."""
        for line in set(lines) - {GAP}:
            self._holders[line] |= 1 << len(self._texts)
        self._texts.append(lines)

    def match(self, lines: Sequence[int], unmatched: Collection[int]) -> set[int]:
        """Return the ``unmatched`` positions of a text that align with any indexed text."""
        remaining = set(unmatched)
        postings = {line: self._holders.get(line, 0) for line in lines}
        candidates = (1 << len(self._texts)) - 1
        while candidates := candidates & reduce(
            or_, map(postings.get, links(lines, remaining)), 0
        ):
            # Process all candidates that share exactly the same lines with this text as one group.
            lowest_bit = candidates & -candidates
            common = frozenset(
                line for line, text_mask in postings.items() if text_mask & lowest_bit
            )
            group_mask = reduce(
                and_,
                (x if x & lowest_bit else ~x for x in postings.values()),
                candidates,
            )
            candidates ^= group_mask
            positions, later = build_skeleton(lines, common)
            matchable = {positions[n] for n in self._copied(later, later)}
            for earlier in (
                self._skeletons(group_mask, common) if matchable & remaining else ()
            ):
                remaining.difference_update(
                    positions[n] for n in self._copied(earlier, later)
                )
                if matchable.isdisjoint(remaining):
                    break
        return set(unmatched) - remaining

    def _skeletons(self, text_mask: int, common: frozenset[int]) -> list[Skeleton]:
        cache = self._by_skeleton(common)
        uncached = text_mask & ~reduce(or_, cache.values(), 0)
        while uncached:
            n = uncached.bit_length() - 1
            cache[build_skeleton(self._texts[n], common)[1]] |= 1 << n
            uncached ^= 1 << n
        return [
            skeleton
            for skeleton, member_mask in cache.items()
            if member_mask & text_mask
        ]
