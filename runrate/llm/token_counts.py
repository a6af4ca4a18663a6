"""Count tokens by dynamic programming over a trie, without materialising the tokens.

The forward score of a prefix is that of its most likely (Viterbi) unigram segmentation. It is
computed once per trie node, along with the number of pieces on that path. A text's count is the sum
of the counts at its pre-tokens' terminal nodes. Tries are local to each task, so there is no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runrate.llm.batches import map_texts, to_offsets
from runrate.llm.columns import empty_if_null, with_outputs
from runrate.llm.lattice import CHUNK_BYTES, Lattice, PieceMatcher, Vocabulary


def _best_path_token_counts(lattice: Lattice, scores: np.ndarray) -> np.ndarray:
    """Count the pieces on the best path to each node, breaking ties by fewest pieces."""
    forward = np.zeros(lattice.n_nodes)
    counts = np.zeros(lattice.n_nodes, np.int64)
    edge_scores = scores[lattice.piece_ids]
    for nodes, edges, edge_offsets in lattice.levels():
        sources = lattice.sources[edges]
        path_scores = forward[sources] + edge_scores[edges]
        forward[nodes] = np.maximum.reduceat(path_scores, edge_offsets)
        is_best = path_scores == forward[lattice.targets[edges]]
        source_counts = np.where(is_best, counts[sources], lattice.n_nodes)
        counts[nodes] = np.minimum.reduceat(source_counts, edge_offsets) + 1
    return counts


def _count(matcher: PieceMatcher, scores: np.ndarray, texts: pa.Array) -> pa.Array:
    lattice = Lattice(texts, matcher)
    cum_counts = to_offsets(_best_path_token_counts(lattice, scores)[lattice.terminals])
    return pa.array(
        np.diff(cum_counts[np.searchsorted(lattice.bounds, lattice.offsets)])
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the most likely segmentation of the whole text.

    Null and empty texts have zero tokens. Ties go to the shortest segmentation. Every row is
    counted independently, including duplicates, and empty input yields empty output.
    """
    count_fn = partial(_count, PieceMatcher(vocabulary), vocabulary.scores)
    prepared_text = vocabulary.prepared(empty_if_null(text))
    n_tokens = map_texts(count_fn, "long", prepared_text, chunk_bytes=CHUNK_BYTES)
    return with_outputs(docs, n_tokens, lambda token_count: {"n_tokens": token_count})
