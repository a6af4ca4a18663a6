"""I-Match fingerprints with lexicon randomisation (Kołcz, Chowdhury and Alspector, KDD 2004).

The lexicon contains terms with mid-range inverse document frequency (IDF): common terms are poor
discriminators, and rare ones are typos and names. A signature is the hash of a text's sorted,
distinct lexicon terms. Because a single changed term changes the hash, additional signatures each
use a random subset of the lexicon, so that a small edit leaves some of them intact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    collect_set,
    explode,
    inline,
    log,
    split,
    zip_with,
)

from runrate.llm.batches import (
    MEGABYTE,
    run_start_mask,
    to_list_array,
    map_texts,
    offsets_to_row_indices,
    to_struct_array,
    to_offsets,
)
from runrate.llm.columns import content_key, readable, stored, with_lookup, with_outputs
from runrate.llm.words import hashes_of, splitmix64, tokenize_unicode

# 32 MB of hashes. Larger lexicons are joined instead of broadcast.
MAX_BROADCAST_TERMS = 4_000_000


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk's sorted term hashes, each text's distinct term indices, and row offsets."""
    words = tokenize_unicode(texts)
    terms, indices = np.unique(
        hashes_of(words.distinct).view(np.int64), return_inverse=True
    )
    pairs = np.sort(offsets_to_row_indices(words.offsets) << 32 | indices[words.ids])
    pairs = pairs[run_start_mask(pairs)]
    return (
        terms,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(texts) + 1) << 32),
    )


def _term_lists(texts: pa.Array) -> pa.Array:
    terms, indices, offsets = _distinct_terms(texts)
    return to_list_array(terms[indices], offsets)


def _chunk_document_frequencies(texts: pa.Array) -> pa.Array:
    """Compute each term's document frequency in the chunk, emitting all counts on the first row."""
    terms, indices, _ = _distinct_terms(texts)
    frequencies = to_struct_array(
        term=terms, holders=np.bincount(indices, minlength=len(terms))
    )
    return to_list_array(frequencies, np.append(0, np.full(len(texts), len(terms))))


def fit_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 6.0, text: str = "text"
) -> DataFrame:
    """Return the hashed ``term`` and ``idf`` of each word whose corpus-wide IDF is in range.

    IDF is ln(rows / rows containing the word), so the default range keeps words that occur in
    0.25% to 13.5% of rows. Null texts and duplicate rows are counted. Regardless of corpus size,
    the lexicon has at most exp(``max_idf``) times the average number of distinct words per text.
    """
    frequencies = map_texts(
        _chunk_document_frequencies,
        "array<struct<term: long, holders: long>>",
        readable(text),
        chunk_bytes=4 * MEGABYTE,
    )
    idf = math.log(max(docs.count(), 1)) - log(F.sum("holders"))
    terms = docs.select(inline(frequencies)).groupBy("term").agg(idf.alias("idf"))
    return stored(terms.where(col("idf").between(min_idf, max_idf)))


@dataclass(frozen=True)
class SignatureConfig:
    """Signature settings. Fingerprints are comparable only with the same settings and lexicon.

    There is one signature for the full lexicon and one for each of ``subsets`` random subsets,
    sampled with fraction ``kept``. If a text has fewer than ``min_terms`` terms for a signature,
    all of its words are hashed instead, so that short, unrelated texts do not match.
    """

    subsets: int = 15
    kept: float = 0.67
    min_terms: int = 5
    seed: int = 0

    def _members(
        self, terms: np.ndarray, in_lexicon: np.ndarray
    ) -> Iterator[np.ndarray]:
        yield in_lexicon
        for salt in splitmix64(np.arange(self.subsets) + self.seed * self.subsets):
            yield in_lexicon & (
                splitmix64(terms.view(np.uint64) ^ salt) < self.kept * 2.0**64
            )

    def sign(self, texts: pa.Array, lexicon: pd.Index) -> pa.Array:
        """Compute the fingerprints of a chunk of texts."""
        terms, indices, offsets = _distinct_terms(texts)
        fallback = _hash_rows(terms[indices], offsets)
        in_lexicon = lexicon.get_indexer(terms) >= 0
        indices, offsets = _filter_terms(indices, offsets, in_lexicon)
        signatures = []
        for term_mask in self._members(terms, in_lexicon):
            selected, bounds = _filter_terms(indices, offsets, term_mask)
            has_min_terms = np.diff(bounds) >= self.min_terms
            signatures.append(
                np.where(has_min_terms, _hash_rows(terms[selected], bounds), fallback)
            )
        rows = np.stack(signatures, axis=1)
        return pa.array([row.tobytes().hex("-", 8) for row in rows], pa.string())


def _filter_terms(
    indices: np.ndarray, offsets: np.ndarray, term_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_selected = term_mask[indices]
    return indices[is_selected], to_offsets(is_selected)[offsets]


def _hash_rows(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rows = (terms[start:stop] for start, stop in pairwise(offsets.tolist()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, rows), np.uint64, len(offsets) - 1)


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    config: SignatureConfig = SignatureConfig(),
    text: str = "text",
    output: str = "fingerprint",
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a fingerprint of each full text, formatted as hyphen-separated hex signatures.

    Identical texts have identical fingerprints. Case, punctuation, word order and repetition are
    ignored, so null, empty and wordless texts all share one fingerprint. With an empty lexicon,
    only texts with the same set of words match. Empty input produces empty output.
    """
    content = readable(text)
    if lexicon.count() <= max_broadcast_terms:
        terms = pd.Index(lexicon.select("term").toArrow()["term"].to_numpy()).unique()
        broadcast_terms = docs.sparkSession.sparkContext.broadcast(terms)
        fingerprints = map_texts(
            lambda texts: config.sign(texts, broadcast_terms.value), "string", content
        )
        return with_outputs(docs, fingerprints, lambda value: {output: value})

    def sign_chunk(texts: pa.Array, matched_terms: pa.Array) -> pa.Array:
        return config.sign(texts, pd.Index(matched_terms.flatten().to_numpy()).unique())

    term = explode(map_texts(_term_lists, "array<long>", content))
    terms_by_text = (
        docs.select(content_key(content).alias("key"), term.alias("term"))
        .join(lexicon, "term", "left_semi")
        .groupBy("key")
        .agg(collect_set("term").alias("terms"))
    )
    return with_lookup(
        docs,
        content_key(content),
        terms_by_text,
        lambda match: {
            output: map_texts(sign_chunk, "string", content, match["terms"])
        },
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures. A value above 0 indicates a near-duplicate."""
    matches = zip_with(split(left, "-"), split(right, "-"), lambda a, b: a == b)
    return array_size(array_remove(matches, False)) / array_size(matches)
