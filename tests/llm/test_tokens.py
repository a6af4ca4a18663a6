"""Test token counts and sampled segmentations against independent reference implementations."""

import math
import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql.functions import col, lit

from runrate.llm import segmentation
from runrate.llm.lattice import DEFAULT_MODEL
from runrate.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "The quick brown fox jumps over the lazy dog.",
    "inter internal international internationally interned",
    "def f(x):\r\n        return {x: '<s></s>'};\r\n",
    "𝔘𝔫𝔦 ① \ufffd \U0010ffff",
    "=" * 300 + " " * 70,
    *(generate_text(lang, 200, lang) for lang in ("en", "de", "ru")),
]


@pytest.fixture(scope="module")
def scores(vocabulary) -> dict[bytes, float]:
    ranked = sorted(zip(vocabulary.scores, vocabulary.pieces, strict=True))
    return {piece: score for score, piece in ranked if piece}


def viterbi_count(text: str | None, scores: dict[bytes, float]) -> int:
    """Count tokens on the Viterbi path over the full text, without pre-tokenization or a trie."""
    data = f" {text}".encode() if text else b""
    best = [(0.0, 0)]
    for end in range(1, len(data) + 1):
        edges = [
            (s, data[s:end])
            for s in range(max(0, end - 64), end)
            if data[s:end] in scores
        ]
        best.append(
            max((best[s][0] + scores[piece], best[s][1] - 1) for s, piece in edges)
        )
    return -best[-1][1]


def enumerate_segmentations(
    data: bytes, scores: dict[bytes, float]
) -> list[tuple[bytes, ...]]:
    prefixes = [
        data[:size] for size in range(1, len(data) + 1) if data[:size] in scores
    ]
    splits = (
        (prefix, enumerate_segmentations(data[len(prefix) :], scores))
        for prefix in prefixes
    )
    return (
        [(prefix, *suffix) for prefix, suffixes in splits for suffix in suffixes]
        if data
        else [()]
    )


def test_token_counts_match_viterbi(spark, vocabulary, scores):
    counts_df = count_tokens(documents(spark, TEXTS).coalesce(1), vocabulary)
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        viterbi_count(text, scores) for text in TEXTS
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_counts_long_texts_without_truncation(spark, vocabulary, scores):
    sentence = generate_text("long", 100)
    long_word = "ab" * 5000
    docs = documents(
        spark, [" ".join([sentence] * 8000), long_word, sentence]
    ).coalesce(1)
    tokens_per_sentence = viterbi_count(sentence, scores)
    expected = [
        8000 * tokens_per_sentence,
        viterbi_count(long_word, scores),
        tokens_per_sentence,
    ]
    assert collect_by_doc_id(count_tokens(docs, vocabulary), "n_tokens") == expected


@pytest.mark.parametrize("alpha", [0, 0.2, 20])
def test_sampled_segmentations_round_trip(spark, vocabulary, alpha):
    texts = [*TEXTS, generate_text("long", 100_000), "a" * 5000]
    encoded_df = segmentation.encode(documents(spark, texts), vocabulary, alpha)
    decoded_df = encoded_df.withColumn(
        "decoded", segmentation.decode("token_ids", vocabulary)
    )
    model_file = str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text, (ids, decoded) in zip(
        texts, collect_by_doc_id(decoded_df, "token_ids", "decoded"), strict=True
    ):
        assert decoded == text
        assert ids is None if text is None else processor.decode(ids) == text


def test_samples_follow_exact_distribution(spark, vocabulary, scores):
    n_samples, alpha = 40_000, 0.2
    docs = spark.range(n_samples).select(
        col("id").alias("doc_id"), lit("hello to").alias("text")
    )
    rows = (
        segmentation.encode(docs, vocabulary, alpha)
        .groupBy("token_ids")
        .count()
        .collect()
    )
    observed = Counter(
        {tuple(vocabulary.pieces[n] for n in ids): count for ids, count in rows}
    )
    weights = {
        pieces: math.exp(alpha * sum(map(scores.get, pieces)))
        for pieces in enumerate_segmentations(b" hello to", scores)
    }
    assert len(observed) > 20 and observed.keys() <= weights.keys()
    for pieces, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[pieces] - expected) < 4 * math.sqrt(expected) + 3


def test_sampling_is_deterministic_per_seed_and_key(spark, vocabulary):
    def sample_token_ids(docs, seed=0):
        return collect_by_doc_id(
            segmentation.encode(docs, vocabulary, seed=seed), "token_ids"
        )

    docs = documents(spark, [generate_text(n % 10, 60) for n in range(30)])
    baseline = sample_token_ids(docs.coalesce(1))
    assert sample_token_ids(docs.repartition(7)) == baseline
    assert sample_token_ids(docs.filter("doc_id = 17")) == [baseline[17]]
    assert baseline[7] != baseline[17]
    assert sample_token_ids(docs, seed=1)[0] != baseline[0]


def test_decode_skips_special_and_invalid_token_ids(spark, vocabulary):
    token_id = vocabulary.pieces.index(b" the")
    ids_df = spark.createDataFrame(
        [([1, token_id, None, -1, 10**6, token_id, 2],)], "ids array<int>"
    )
    assert ids_df.select(segmentation.decode("ids", vocabulary)).first()[0] == "the the"


@pytest.mark.parametrize(
    ("operator", "output"),
    [(count_tokens, "n_tokens"), (segmentation.encode, "token_ids")],
)
def test_handles_null_ids_duplicates_extra_columns_and_empty_input(
    spark, vocabulary, operator, output
):
    docs = with_conflicting_columns(
        documents(spark, [generate_text(1, 30)] * 2, [None, None]), output
    )
    first_row, second_row = operator(docs, vocabulary).collect()
    assert first_row == second_row and first_row[output] and first_row[output] != output
    assert_conflicting_columns_preserved([first_row])
    assert operator(documents(spark, []), vocabulary).collect() == []
