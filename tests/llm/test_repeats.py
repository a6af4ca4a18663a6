"""Test repeated substring removal against a brute-force count of the corpus's substrings."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runrate.llm import bwt, queries
from runrate.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(
    texts: list[str | None], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[n : n + width] for data in encoded for n in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for n in range(len(data) - width + 1):
            if counts[data[n : n + width]] > 1:
                mask[n : n + width] = b"\1" * width
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(data)), mask.__getitem__)
            if is_repeated
        ]
        kept_bytes = bytes(
            byte
            for byte, is_repeated in zip(data, mask, strict=True)
            if not is_repeated
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(1, 20))
def test_computes_lcp_array_from_bwt(symbols, limit):
    array = np.array(symbols, np.uint16)
    suffix_array = bwt.suffix_array(array, limit)
    rotations = [
        (symbols * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(rotations))]
    assert bwt.compute_lcp_array(array[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    ("width", "group_bytes"), [(1, 1 << 20), (12, 1 << 20), (25, 60)]
)
def test_matches_brute_force_regardless_of_group_size(spark, width, group_bytes):
    rng = random.Random(width)
    parts = ["".join(rng.choices("abé", k=rng.randint(1, 30))) for _ in range(25)]
    parts += ["a" * 26, "ab" * 20, "中"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(80)]
    texts += ["z" * width, "y" * (width + 1), ("xw" * width)[: width + 2]]
    result = remove_repeats(documents(spark, texts), width, group_bytes=group_bytes)
    assert collect_by_doc_id(
        result, "removed_spans", "kept_bytes"
    ) == brute_force_remove_repeats(texts, width)


def test_respects_min_length_and_document_boundaries(spark):
    long_text = generate_text(1, 100)[:400]
    short_text = generate_text(2, 100)[:399]
    split_text = generate_text(3, 100)[:400]
    texts = [f"<{long_text}>", f"[[{long_text}]]", f"<{short_text}>", f"[{short_text}]"]
    texts += [split_text[:200], split_text[200:], split_text]
    spans = collect_by_doc_id(
        remove_repeats(documents(spark, texts).coalesce(1)), "removed_spans"
    )
    assert spans == [[(1, 401)], [(2, 402)], [], [], [], [], []]


def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark):
    book = generate_text("book", 30_000)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 80), generate_text(1, 80)]
    texts += [book, f"!{book[60_000:140_000]}!", "-" * 70_000]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "kept_bytes"
    )
    rows = remove_repeats(docs).collect()
    assert_conflicting_columns_preserved(rows)
    expected = dict(zip(texts, brute_force_remove_repeats(texts, 400), strict=True))
    assert Counter(row.text for row in rows) == Counter(texts)
    assert all(
        (row.removed_spans, row.kept_bytes) == expected[row.text] for row in rows
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_source):
    texts = collect_by_doc_id(queries.read(spark, sample_source), "text")
    result = queries.repeated_strings(spark, sample_source)
    assert collect_by_doc_id(
        result, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force_remove_repeats(texts, 400), strict=True
        )
    ]
