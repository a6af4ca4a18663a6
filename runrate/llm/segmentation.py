"""Sampled SentencePiece encoding (subword regularisation, Kudo 2018), and lossless decoding.

Forward filtering sums the probability of all segmentations of each prefix. Backward sampling then
draws a pre-token's pieces from last to first, so each segmentation is sampled exactly in
proportion to its probability.

Sampling depends only on the seed, the row's key and the position in the text. The result is
deterministic regardless of partitioning, row order or task retries.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    lit,
    regexp_replace,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from runrate.llm.batches import to_list_array, map_texts, to_offsets
from runrate.llm.columns import empty_if_null, with_outputs
from runrate.llm.lattice import (
    BYTE_FALLBACK_SCORE,
    CHUNK_BYTES,
    Lattice,
    PieceMatcher,
    Vocabulary,
)
from runrate.llm.words import splitmix64

_WEIGHT_BITS = 31


def _filter_forward(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Return cumulative edge weights, each proportional to the edge's probability given its target.

    Weights are quantised to integers, which sum exactly, so a sample cannot depend on the other
    texts in the chunk.
    """
    forward = np.zeros(lattice.n_nodes)
    path_scores = weights[lattice.piece_ids]
    for nodes, edges, edge_offsets in lattice.levels():
        path_scores[edges] += forward[lattice.sources[edges]]
        forward[nodes] = np.logaddexp.reduceat(path_scores[edges], edge_offsets)
    edge_probs = np.exp(path_scores - forward[lattice.targets])
    return to_offsets(np.rint(edge_probs * (1 << _WEIGHT_BITS)).astype(np.int64))


def _sample_edges(
    lattice: Lattice, cum_weights: np.ndarray, nodes: np.ndarray, counters: np.ndarray
) -> np.ndarray:
    """Sample one incoming edge per node, using a counter-based random number generator."""
    edges = lattice.first_edges[nodes]
    low = cum_weights[edges]
    high = cum_weights[lattice.first_edges[nodes + 1]]
    uniform = (splitmix64(counters) >> np.uint64(64 - _WEIGHT_BITS)).view(np.int64)
    draws = low + (uniform * (high - low) >> _WEIGHT_BITS)
    pending = np.flatnonzero(cum_weights[edges + 1] <= draws)
    while len(pending):
        edges[pending] += 1
        pending = pending[cum_weights[edges[pending] + 1] <= draws[pending]]
    return edges


def _sample(
    matcher: PieceMatcher,
    weights: np.ndarray,
    sizes: np.ndarray,
    texts: pa.Array,
    seeds: pa.Array,
) -> pa.Array:
    lattice = Lattice(texts, matcher)
    cum_weights = _filter_forward(lattice, weights)
    pre_token_counts = np.diff(np.searchsorted(lattice.bounds, lattice.offsets))
    counter_bases = np.repeat(seeds.to_numpy() - lattice.offsets[:-1], pre_token_counts)
    nodes = lattice.terminals
    positions = lattice.bounds[1:]
    piece_at = np.full(lattice.offsets[-1], -1, np.int32)
    while len(nodes):
        edges = _sample_edges(lattice, cum_weights, nodes, counter_bases + positions)
        nodes = lattice.sources[edges]
        piece_ids = lattice.piece_ids[edges]
        positions = positions - sizes[piece_ids]
        piece_at[positions] = piece_ids
        active = np.flatnonzero(nodes)
        nodes = nodes[active]
        positions = positions[active]
        counter_bases = counter_bases[active]
    starts = np.flatnonzero(piece_at >= 0)
    return to_list_array(piece_at[starts], np.searchsorted(starts, lattice.offsets))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.2,
    seed: int = 0,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Add ``token_ids``, a segmentation sampled in proportion to its probability ** ``alpha``.

    An ``alpha`` of 0 samples segmentations uniformly, and a large one gives the most likely.
    Change ``seed`` for each epoch. Null text yields null and empty text an empty array; long texts
    are not truncated. Null keys are allowed, and rows with the same key and text get the same ids.
    Control strings such as ``</s>`` are treated as ordinary text. Empty input yields empty output.
    """
    if not 0 <= alpha <= 20:
        raise ValueError("alpha must be between 0 and 20")
    weights = alpha * vocabulary.scores
    weights[vocabulary.byte_ids] = BYTE_FALLBACK_SCORE
    sizes = np.array([len(piece) for piece in vocabulary.pieces])
    sampled_ids = map_texts(
        partial(_sample, PieceMatcher(vocabulary), weights, sizes),
        "array<int>",
        vocabulary.prepared(empty_if_null(text)),
        xxhash64(lit(seed).cast("long"), col(key).cast("string")),
        chunk_bytes=CHUNK_BYTES,
    )
    has_text = col(text).isNotNull()
    return with_outputs(
        docs, sampled_ids, lambda ids: {"token_ids": when(has_text, ids)}
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, using only built-in functions.

    Null input yields null. Control ids, null ids and out-of-vocabulary ids are skipped.
    """
    # Spark constant-folds this into a single array literal.
    hex_pieces = split(lit(",".join(piece.hex() for piece in vocabulary.pieces)), ",")
    hex_text = array_join(
        transform(token_ids, lambda piece_id: get(hex_pieces, piece_id)), ""
    )
    if vocabulary.leading_space:
        hex_text = regexp_replace(hex_text, r"\A20", "")
    return unhex(hex_text).cast("string")
