"""Tests for patience diff alignment and line-level deduplication."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from runrate.llm.line_dedup import remove_copied_lines
from runrate.llm.patience import align, common_blocks
from runrate.llm.skeletons import BLANK, InvertedLineIndex, find_matchable_positions
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LINES_STRATEGY = st.lists(st.integers(0, 12), max_size=14)


def longest_common_length(left: list[int], right: list[int]) -> int:
    row = [0] * (len(right) + 1)
    for line in left:
        prev_row = row[:]
        for n, candidate in enumerate(right):
            row[n + 1] = (
                prev_row[n] + 1 if line == candidate else max(prev_row[n + 1], row[n])
            )
    return row[-1]


def find_duplicate_line_indices(earlier_docs: list, lines: list[int]) -> set[int]:
    blocks = (block for doc in earlier_docs for block in common_blocks(doc, lines))
    return {
        n for block in blocks if {lines[n] for n in block} != {BLANK} for n in block
    }


@given(LINES_STRATEGY, LINES_STRATEGY)
def test_align_matches_equal_lines_in_order(earlier, later):
    matches = align(earlier, later)
    assert all(earlier[a] == later[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))


@given(LINES_STRATEGY, LINES_STRATEGY)
def test_unique_lines_align_as_longest_common_subsequence(earlier, later):
    earlier = list(dict.fromkeys(earlier))
    later = list(dict.fromkeys(later))
    assert len(align(earlier, later)) == longest_common_length(earlier, later)


def test_align_prefers_unique_lines_over_repeated_lines():
    assert align([1, 0, 0, 0, 2], [3, 0, 0, 0, 1]) == [(0, 4)]
    assert common_blocks([1, 0, 2, 9, 3], [7, 1, 0, 2, 3]) == [[1, 2, 3], [4]]


def test_removes_aligned_blocks_from_later_document(spark):
    texts = [
        "one\ntwo\n\nthree\nlicence",
        "new\none\n two\r\n\nthree\nend",
        "other\nlicence",
        "three\nlicence\nmore",
        "three\nbetween\none\ntwo",
        "other\nlicence",
    ]
    result = remove_copied_lines(documents(spark, [*texts, "licence", "x\nlicence"]))
    assert collect_by_doc_id(result, "text", "removed_lines") == [
        (texts[0], []),
        ("new\nend", [1, 2, 3, 4]),
        ("other", [1]),
        ("more", [0, 1]),
        ("between", [0, 2, 3]),
        ("", [0, 1]),
        ("", [0]),
        ("x", [1]),
    ]


@pytest.mark.parametrize("n_holders", [20, 247])
def test_removes_short_line_regardless_of_document_frequency(spark, n_holders):
    texts = [f"head {n}\nshort line\ntail {n}" for n in range(n_holders)]
    actual = collect_by_doc_id(
        remove_copied_lines(documents(spark, texts)), "removed_lines"
    )
    assert actual == [[]] + [[1]] * (n_holders - 1)


def test_removes_blank_lines_only_with_duplicate_content(spark):
    texts = ["a\n\nb\nc", "d\n\ne", "f\n\ng\nc", "h\n\nb"]
    assert collect_by_doc_id(
        remove_copied_lines(documents(spark, texts)), "removed_lines"
    ) == [
        [],
        [],
        [3],
        [1, 2],
    ]


def test_deduplicates_large_cluster_without_rare_shared_lines(spark):
    body = "\n".join(generate_text(n, 6) for n in range(10))
    result = remove_copied_lines(documents(spark, [f"{n}\n{body}" for n in range(300)]))
    assert collect_by_doc_id(result, "text") == [f"0\n{body}", *map(str, range(1, 300))]


def test_removes_all_frequently_quoted_passages(spark):
    passages = [
        "\n".join(generate_text(10 * n + line, 12) for line in range(6))
        for n in range(3)
    ]
    quoting_texts = [f"\nown {n}\n".join(passages) for n in range(10)]
    result = remove_copied_lines(documents(spark, [*passages, *quoting_texts]))
    assert collect_by_doc_id(result, "text") == [
        *passages,
        *(f"own {n}\nown {n}" for n in range(10)),
    ]


def test_keeps_reordered_line_outside_alignment(spark):
    texts = ["one\ntwo\n\nthree", "three\nbetween\none\ntwo"]
    result = remove_copied_lines(documents(spark, texts))
    assert collect_by_doc_id(result, "text") == [texts[0], "three\nbetween"]


def test_deduplicates_passage_repeated_in_earliest_document(spark):
    passage = "\n".join(generate_text(n, 20) for n in range(3))
    texts = [
        f"a\n{passage}\nb\n{passage}\nc",
        *(f"{n}\n{passage}\nend {n}" for n in range(5)),
    ]
    actual = collect_by_doc_id(
        remove_copied_lines(documents(spark, texts)), "removed_lines"
    )
    assert actual == [[], []] + [[1, 2, 3]] * 4


@pytest.mark.parametrize(
    ("n_lines", "tile_lines"), [(150, 50_000), (12, 50_000), (30, 100)]
)
def test_matches_brute_force_on_random_documents(spark, n_lines, tile_lines):
    rng = random.Random(4)
    line_pool = [*range(10, 10 + n_lines), *[BLANK] * 4]
    sampled_docs = [rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(120)]
    for unique_line, lines in enumerate(sampled_docs[::2], start=1000):
        lines.insert(rng.randint(0, len(lines)), unique_line)
    distinct = list(dict.fromkeys(map(tuple, sampled_docs)))

    docs = documents(
        spark, ["\n".join(str(line or "") for line in lines) for lines in distinct]
    )
    actual = collect_by_doc_id(
        remove_copied_lines(docs, tile_lines=tile_lines), "removed_lines"
    )
    assert actual == [
        sorted(find_duplicate_line_indices(distinct[:n], lines))
        for n, lines in enumerate(distinct)
    ]
    assert any(actual)


@given(
    st.lists(
        st.lists(st.sampled_from([BLANK, *range(10, 16)]), max_size=10), max_size=12
    )
)
def test_inverted_index_matches_brute_force(texts):
    index = InvertedLineIndex()
    for n, lines in enumerate(texts):
        positions = find_matchable_positions(
            lines, {line for doc in texts[:n] for line in doc}
        )
        assert index.match(lines, positions) == find_duplicate_line_indices(
            texts[:n], lines
        )
        index.add(lines)


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    rows = [(1, None), (2, ""), (3, None), (4, "a\nb"), (4, "a\nb"), (None, "a\nb\nc")]
    rows += [
        (None, "a\nb"),
        (5, "tie\nx"),
        (5, "tie\ny"),
        (6, long_text),
        (7, f"head\n{long_text}\ntail"),
    ]
    ids, texts = zip(*rows, strict=True)
    actual = remove_copied_lines(
        with_conflicting_columns(documents(spark, texts, ids))
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert Counter(
        (row.doc_id, row.text) for row in actual if row.doc_id != 5
    ) == Counter(
        [*rows[:5], (None, "c"), (None, ""), (6, long_text), (7, "head\ntail")]
    )
    assert sorted(row.removed_lines for row in actual if row.doc_id == 5) == [[], [0]]


def test_handles_empty_input(spark):
    assert remove_copied_lines(documents(spark, [])).collect() == []
