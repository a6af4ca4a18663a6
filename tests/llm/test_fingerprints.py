"""Tests for I-Match fingerprints."""

import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from runrate.llm.fingerprints import fingerprint, fit_lexicon, fingerprint_similarity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

CORPUS = [f"the {generate_text(n, 120)} only{n}" for n in range(100)] + [None, None]
IDF_RANGE = (0.5, 4.0)


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(documents(spark, CORPUS), *IDF_RANGE)


def hashed(word: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(word.encode()), signed=True)


def get_terms_in_idf_range() -> dict[int, float]:
    doc_freqs = Counter(word for text in CORPUS for word in set((text or "").split()))
    idf = {
        hashed(word): math.log(len(CORPUS) / count) for word, count in doc_freqs.items()
    }
    return {
        term: value
        for term, value in idf.items()
        if IDF_RANGE[0] <= value <= IDF_RANGE[1]
    }


def test_lexicon_contains_only_terms_in_idf_range(lexicon):
    assert dict(lexicon.collect()) == pytest.approx(get_terms_in_idf_range())
    assert not {hashed("the"), hashed("only3")} & get_terms_in_idf_range().keys()


def test_first_signature_hashes_sorted_lexicon_terms(spark, lexicon):
    fingerprints = collect_by_doc_id(
        fingerprint(documents(spark, CORPUS[:5]), lexicon), "fingerprint"
    )
    for text, signatures in zip(CORPUS[:5], fingerprints, strict=True):
        terms = sorted(set(map(hashed, text.split())) & get_terms_in_idf_range().keys())
        packed = b"".join(term.to_bytes(8, "little", signed=True) for term in terms)
        assert signatures.split("-")[0] == xxhash.xxh3_64_digest(packed)[::-1].hex()
        assert len(set(signatures.split("-"))) == 16


def test_similarity_distinguishes_near_duplicates_from_unrelated_texts(spark, lexicon):
    text, terms = CORPUS[0], get_terms_in_idf_range()
    words = text.split()
    singleton_words = (word for word in words if words.count(word) == 1)
    position = words.index(
        next(word for word in singleton_words if hashed(word) in terms)
    )
    reworded = f"{', '.join(words[::-1] * 2).upper()} typo"
    texts = [text, reworded, replace_words(text, position), CORPUS[1], "ab cd", "ef gh"]
    result_df = fingerprint(documents(spark, texts), lexicon)
    fingerprints = collect_by_doc_id(result_df, "fingerprint")
    similarities = collect_by_doc_id(
        result_df.withColumn(
            "near", fingerprint_similarity("fingerprint", lit(fingerprints[0]))
        ),
        "near",
    )
    assert (
        similarities[:2] == [1, 1]
        and 0 < similarities[2] < 1
        and similarities[3:] == [0, 0, 0]
    )
    assert not set(fingerprints[4].split("-")) & set(fingerprints[5].split("-"))


def test_broadcast_and_joined_lexicons_agree_on_edge_cases(spark, lexicon):
    long_text = "the " * 400_000 + CORPUS[1]
    texts = [*EDGE_CASE_TEXTS, CORPUS[1], CORPUS[1], long_text]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "fingerprint"
    )
    rows = fingerprint(docs, lexicon).collect()
    assert Counter(
        fingerprint(docs, lexicon, max_broadcast_terms=0).collect()
    ) == Counter(rows)
    assert_conflicting_columns_preserved(rows)
    fingerprints = {row.text: row.fingerprint for row in rows}
    assert len(rows) == len(texts)
    assert (
        fingerprints[None]
        == fingerprints[""]
        == fingerprints["?!"]
        != fingerprints["x"]
    )
    assert fingerprints[long_text] == fingerprints[CORPUS[1]]


def test_handles_empty_input(spark):
    empty_lexicon = fit_lexicon(documents(spark, []))
    assert fingerprint(documents(spark, []), empty_lexicon).collect() == []
    fingerprints = collect_by_doc_id(
        fingerprint(documents(spark, ["a b", "B a", "c"]), empty_lexicon), "fingerprint"
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
