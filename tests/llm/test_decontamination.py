"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re

import numpy as np
import pytest

from runrate.llm import decontamination, queries
from runrate.llm.decontamination import SHARD_BYTES, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, items: list[str | None], ngram_size: int
) -> tuple:
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(words, items)):
        width = min(len(item), ngram_size)
        ngrams = [item[n : n + width] for n in range(len(item) - width + 1) if item]
        for start in range(len(doc_words)):
            if doc_words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        sorted(hit_positions),
        sorted(matched_ids),
        bool(hit_positions),
    )


def generate_random_texts(
    seed: int, count: int, min_words: int, max_words: int
) -> list[str]:
    rng = random.Random(seed)
    tokens = ["a ", "A, ", "b_", "c\n", "É ", "é-", "7 "]
    return [
        "".join(rng.choices(tokens, k=rng.randint(min_words, max_words)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 80])
def test_matches_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    items = [*generate_random_texts(1, 12, 2, 9), None, "", "..."]
    texts = [*generate_random_texts(2, 150, 0, 25), *EDGE_CASE_TEXTS]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), 4, shard_bytes=shard_bytes
    )
    actual = collect_by_doc_id(
        result_df, "n_words", "hit_words", "item_ids", "contaminated"
    )
    assert actual == [brute_force_contamination(text, items, 4) for text in texts]


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "hashes_of", lambda tokens: np.zeros(len(tokens), np.uint64)
    )
    items = generate_random_texts(3, 6, 2, 7)
    texts = generate_random_texts(4, 30, 0, 20)
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items), 4)
    actual = collect_by_doc_id(
        result_df, "n_words", "hit_words", "item_ids", "contaminated"
    )
    assert actual == [brute_force_contamination(text, items, 4) for text in texts]


def test_removes_contaminated_spans_or_documents(spark):
    item = "One two three four five six seven eight nine ten eleven."
    nine_words = "one two three four five six seven eight nine"
    texts = [
        f"¡Before! {item.upper()} After.",
        f"... {nine_words}, ten",
        f"{nine_words} and ten",
        None,
    ]
    result_df = find_contamination(documents(spark, texts), benchmark(spark, [item]))
    cleaned = collect_by_doc_id(
        decontamination.remove_contaminated_spans(result_df), "text"
    )
    assert cleaned == ["¡Before! After.", "... ", *texts[2:]]
    assert (
        collect_by_doc_id(
            decontamination.drop_contaminated_documents(result_df), "text"
        )
        == texts[2:]
    )


def test_handles_null_ids_duplicates_long_texts_and_extra_columns(spark):
    items = with_conflicting_columns(
        benchmark(spark, ["x y", "x y", "y z", "q r"], [9, 9, 9, None])
    )
    long_text = f"{generate_text(1, 300_000)} x y z"
    docs = with_conflicting_columns(
        documents(spark, [long_text, "q r", "q r"], [1, None, None]), "item_ids"
    )
    rows = find_contamination(docs, items).collect()
    assert_conflicting_columns_preserved(rows)
    assert [(row.hit_words, row.item_ids) for row in rows] == [
        ([300_000, 300_001, 300_002], [9]),
        ([0, 1], []),
        ([0, 1], []),
    ]


def test_handles_empty_input(spark):
    result_df = find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert collect_by_doc_id(result_df, "n_words", "contaminated") == [(2, False)]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ["a"])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_source):
    result_df = queries.contamination(spark, sample_source)
    assert_matches_sql(result_df, sample_source, queries.CONTAMINATION_SQL)
    assert not result_df.filter("contaminated").isEmpty()
