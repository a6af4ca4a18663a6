"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from runrate.llm import jaccard, queries
from runrate.llm.jaccard import SimilarityConfig
from runrate.llm.minhash import Banding, choose_banding
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

SMALL_BLOCKS = SimilarityConfig(block_texts=7)


def make_corpus() -> list[str]:
    """Build variants around the threshold, a transitive chain, duplicates and partial overlaps."""
    rng = random.Random(10)
    base = generate_text("family", 150)
    chain_start = generate_text("chain", 100)
    passage = generate_text("passage", 60)
    variants = [
        replace_words(base, *rng.sample(range(150), n % 4), mark=n) for n in range(40)
    ]
    chain = [replace_words(chain_start, *range(5, 5 + 10 * n, 10)) for n in range(10)]
    partial_overlaps = [f"{passage} {generate_text(n, 40)}" for n in range(20)]
    return [
        *partial_overlaps,
        *variants,
        *chain[::-1],
        variants[5],
        partial_overlaps[3],
    ]


def brute_force_similar_pairs(texts: list[str]) -> dict[tuple[int, int], float]:
    tokenized = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    similarity = {(a, b): len(x & y) / len(x | y) for (a, x), (b, y) in pairs if x & y}
    return {pair: value for pair, value in similarity.items() if value >= 0.8}


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int, int]]:
    edges, labels = brute_force_similar_pairs(texts), list(range(len(texts)))
    for a, b in edges:
        merged_labels = {labels[a], labels[b]}
        labels = [
            min(merged_labels) if label in merged_labels else label for label in labels
        ]
    neighbors_by_doc = [
        [texts[a + b - n] for a, b in edges if n in (a, b)] for n in range(len(texts))
    ]
    return [
        (label, len(neighbors), len(set(neighbors) - {text}))
        for label, neighbors, text in zip(labels, neighbors_by_doc, texts, strict=True)
    ]


def test_chooses_longest_bands_that_meet_target_recall():
    assert choose_banding(0.8, 0.9999, 128) == Banding(24, 5)
    assert Banding(23, 5).recall(0.8) < 0.9999 and Banding(21, 6).recall(0.8) < 0.9999
    assert choose_banding(1, 0.99, 16) == Banding(1, 16)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 8)


@pytest.mark.parametrize("settings", [SimilarityConfig(), SMALL_BLOCKS])
def test_clusters_and_link_counts_are_independent_of_block_size(spark, settings):
    clusters_df = jaccard.cluster_near_duplicates(
        documents(spark, make_corpus()), settings
    )
    assert collect_by_doc_id(
        clusters_df, "class_id", "n_links", "n_linked_texts"
    ) == brute_force_clusters(make_corpus())


def test_returns_each_pair_of_distinct_texts_once_with_exact_similarity(spark):
    texts = make_corpus()
    first_ids = {texts.index(text) for text in texts}
    expected = [
        (*pair, value)
        for pair, value in brute_force_similar_pairs(texts).items()
        if set(pair) <= first_ids
    ]
    pairs = jaccard.find_similar_pairs(documents(spark, texts), SMALL_BLOCKS)
    assert sorted(pairs.collect()) == expected


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text("edge", 104).split()
    docs = documents(
        spark, [" ".join(words), " ".join(words[:84]), " ".join(words[-83:])]
    )
    assert jaccard.find_similar_pairs(docs).collect() == [(0, 1, 0.8)]


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = generate_text("book", 200_000)
    tied_text = generate_text("tied", 100)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (6, "two, WORDS!"),
    ]
    rows += [(7, "again"), (7, "again"), (None, "again"), (None, "nameless")]
    rows += [
        (8, tied_text),
        (8, replace_words(tied_text, 50)),
        (9, long_text),
        (10, replace_words(long_text, *range(1000))),
    ]
    ids, texts = zip(*rows, strict=True)
    docs = with_conflicting_columns(documents(spark, texts, ids), "class_id")

    clustered_rows = jaccard.cluster_near_duplicates(docs).collect()
    assert_conflicting_columns_preserved(clustered_rows)
    cluster_sizes = {1: 2, 3: 1, 4: 1, 5: 2, 7: 3, None: 1, 8: 2, 9: 2}
    assert Counter(row.class_id for row in clustered_rows) == cluster_sizes
    assert all(row.n_links == cluster_sizes[row.class_id] - 1 for row in clustered_rows)

    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated_rows := deduplicated_df.collect())
    assert Counter(row.doc_id for row in deduplicated_rows) == dict.fromkeys(
        cluster_sizes, 1
    )


def test_handles_empty_input(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_source):
    expected = brute_force_clusters(
        collect_by_doc_id(queries.read(spark, sample_source), "text")
    )
    result_df = queries.near_duplicates(spark, sample_source)
    assert (
        collect_by_doc_id(result_df, "class_id", "n_links", "n_linked_texts")
        == expected
    )
    assert any(n_linked_texts for _, _, n_linked_texts in expected)
