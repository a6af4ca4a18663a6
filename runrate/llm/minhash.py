"""Word shingling, MinHash LSH banding, and exact Jaccard similarity for chunks of texts."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from runrate.llm.batches import (
    run_start_mask,
    expand_ranges,
    to_list_array,
    offsets_to_row_indices,
    to_offsets,
)
from runrate.llm.words import hashes_of, splitmix64, tokenize_unicode, window_hashes

_SHINGLE_BATCH_SIZE = 2048


class Banding(NamedTuple):
    """LSH parameters. Two texts are candidates if all ``rows`` hashes match in at least one band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the most rows per band that still reach ``recall``, to minimise false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must be between 0 and 1")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``n_words``-word shingle, and per-text offsets.

    A text with at least one word but fewer than ``n_words`` yields a single shingle.
    """
    words = tokenize_unicode(texts)
    word_counts = np.diff(words.offsets)
    padding = n_words - 1
    hashes = hashes_of(words.distinct)[words.ids]
    padded = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    starts = expand_ranges(
        words.offsets[:-1] + padding * np.arange(len(texts)), shingle_counts
    )
    return splitmix64(window_hashes(padded, n_words)[starts]), to_offsets(
        shingle_counts
    )


def band_hashes(n_words: int, banding: Banding, seed: int, texts: pa.Array) -> pa.Array:
    """Return one hash per band for each text with words, salted by band to keep bands distinct."""
    hashes, offsets = hash_shingles(texts, n_words)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    hashes32 = hashes.astype(np.uint32)
    n_hashes = math.prod(banding)
    multipliers = splitmix64(np.arange(n_hashes) + seed * n_hashes).astype(
        np.uint32
    ) | np.uint32(1)
    bands = np.empty((len(starts), banding.bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers.reshape(banding)):
        digest = splitmix64(np.full(len(starts), band))
        for multiplier in band_multipliers:
            digest = splitmix64(
                digest ^ np.minimum.reduceat(hashes32 * multiplier, starts)
            )
        bands[:, band] = digest
    return to_list_array(
        bands.view(np.int64).ravel(), to_offsets(has_words * banding.bands)
    )


def jaccard_similarities(
    hashes: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute pairwise Jaccard similarity of the left and right texts' full shingle sets."""
    order = np.argsort(hashes, kind="stable")
    is_new_shingle = run_start_mask(hashes[order])
    rows = offsets_to_row_indices(offsets)[order]
    is_distinct = is_new_shingle | run_start_mask(rows)
    is_new_shingle = is_new_shingle[is_distinct]
    rows = rows[is_distinct]
    set_sizes = np.bincount(rows, minlength=len(offsets) - 1)

    is_shared = ~(is_new_shingle & np.append(is_new_shingle[1:], True))
    columns = np.cumsum(is_new_shingle[is_shared]) - 1
    rows = rows[is_shared]
    intersections = np.zeros((len(set_sizes[left]), len(set_sizes[right])))
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (len(set_sizes), columns[batch][-1] - start + 1), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
