"""Segmentation lattice for a chunk of texts over a SentencePiece vocabulary.

Texts are first split into pre-tokens at boundaries that no piece can span, which preserves every
possible segmentation. The distinct pre-tokens are inserted into a byte trie. Each node represents a
prefix, and each lattice edge into it represents a piece that is a suffix of that prefix. Per-node
results are computed once and reused by all pre-tokens that share the prefix.

Texts are not normalised, and out-of-vocabulary characters fall back to byte pieces, so every
segmentation is lossless.
"""

import os
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from runrate.llm.batches import MEGABYTE, split_buffer, flat, to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
# Large enough for most pre-tokens to repeat, small enough to keep the lattice to tens of megabytes.
CHUNK_BYTES = 2 * MEGABYTE
# Low enough that byte fallback is only chosen when no other piece matches.
BYTE_FALLBACK_SCORE = -1000.0


class Vocabulary(NamedTuple):
    """Piece bytes (empty for control pieces) and unigram log-probabilities, indexed by piece id."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: list[int]
    leading_space: bool

    def prepared(self, text: Column) -> Column:
        """Prepend a space to non-empty text if the model requires it. Expects non-null input."""
        prefixed = when(text == "", text).otherwise(concat(lit(" "), text))
        return prefixed if self.leading_space else text


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, from ``TOKENIZER_DIR`` by default.

    Unigram scores are used as is. BPE models store merge ranks instead, which are converted to
    log-probabilities using Zipf's law. Their pieces and ids are unchanged, but the most likely
    segmentation may differ from the one produced by BPE merges.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot spell every text"
        )

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    pieces = [b""] * len(model)
    scores = np.full(len(model), BYTE_FALLBACK_SCORE)
    for byte, piece_id in enumerate(byte_ids):
        pieces[piece_id] = bytes([byte])
    for piece_id in normal_ids:
        pieces[piece_id] = model.id_to_piece(piece_id).replace("▁", " ").encode()
        scores[piece_id] = model.get_score(piece_id)
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores[normal_ids] = np.log(weights / weights.sum())
    return Vocabulary(pieces, scores, byte_ids, model.normalize("a").startswith("▁"))


class PieceMatcher:
    """A trie of reversed pieces, used to find every piece that is a suffix of a given prefix."""

    def __init__(self, vocabulary: Vocabulary):
        transitions: dict[int, int] = {}
        piece_by_state: dict[int, int] = {}
        self.joins = np.zeros(1 << 16, bool)
        for piece_id in np.argsort(vocabulary.scores, kind="stable").tolist():
            piece, state = vocabulary.pieces[piece_id], 0
            for byte in reversed(piece):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
            for left, right in pairwise(piece):
                self.joins[left << 8 | right] = True
        self.moves = pd.Index(list(transitions))
        self.piece_ids = np.array(
            [piece_by_state.get(i, -1) for i in range(len(transitions) + 1)], np.int32
        )

    def step(self, states: np.ndarray, preceding_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, returning 0 (the root) where no piece has that suffix."""
        return self.moves.get_indexer(states << 8 | preceding_bytes) + 1


class Level(NamedTuple):
    """The nodes at one trie depth, their incoming edges, and each node's offset into those edges."""

    nodes: slice
    edges: slice
    firsts: np.ndarray


class Lattice:
    """A trie of a chunk's pre-tokens, with an edge for each piece that connects two prefixes.

    Pre-token ``n`` spans bytes ``bounds[n]`` to ``bounds[n + 1]`` of the chunk and ends at node
    ``terminals[n]``. ``offsets`` holds the byte offset of each text. Node 0 is the root. Edge ``e``
    goes from ``sources[e]`` to ``targets[e]`` and is labelled ``piece_ids[e]``. The incoming edges
    of node ``n`` start at ``first_edges[n]``, longest piece first.
    """

    def __init__(self, texts: pa.Array, matcher: PieceMatcher):
        data, self.offsets = flat(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~matcher.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.offsets] = True
        self.bounds = np.flatnonzero(is_boundary)
        pre_tokens = split_buffer(data, self.bounds[:-1]).dictionary_encode()
        terminal_nodes, transitions = self._insert(pre_tokens.dictionary)
        self.terminals = terminal_nodes[pre_tokens.indices.to_numpy()]
        self.n_nodes = len(transitions)
        self._connect(transitions, matcher)

    def _insert(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Build the trie breadth-first. Return the terminal nodes and each node's parent and byte."""
        data, offsets = flat(pre_tokens)
        nodes = np.zeros(len(pre_tokens), np.int64)
        active = np.arange(len(pre_tokens))
        positions = offsets[:-1]
        transitions, self._level_bounds = [np.zeros(1, np.int64)], [1]
        while len(active):
            new_transitions, children = np.unique(
                nodes[active] << 8 | data[positions], return_inverse=True
            )
            nodes[active] = self._level_bounds[-1] + children
            transitions.append(new_transitions)
            self._level_bounds.append(self._level_bounds[-1] + len(new_transitions))
            has_next = positions + 1 < offsets[active + 1]
            active = active[has_next]
            positions = positions[has_next] + 1
        return nodes, np.concatenate(transitions)

    def _connect(self, transitions: np.ndarray, matcher: PieceMatcher) -> None:
        """Build edges by walking up from all nodes at once while the bytes match a piece suffix."""
        targets = sources = np.arange(1, self.n_nodes, dtype=np.int32)
        states = np.zeros(len(targets), np.int64)
        edge_batches = [np.empty((3, 0), np.int32)]
        while len(targets):
            transition = transitions[sources]
            states = matcher.step(states, transition & 0xFF)
            sources = (transition >> 8).astype(np.int32)
            piece_ids = matcher.piece_ids[states]
            is_piece = (states > 0) & (piece_ids >= 0)
            edge_batches.append(np.stack([targets, sources, piece_ids])[:, is_piece])
            can_extend = (states > 0) & (sources > 0)
            targets = targets[can_extend]
            sources = sources[can_extend]
            states = states[can_extend]
        edges = np.concatenate(edge_batches[::-1], axis=1)
        target_order = np.argsort(edges[0], kind="stable")
        self.targets, self.sources, self.piece_ids = (
            column[target_order] for column in edges
        )
        self.first_edges = to_offsets(np.bincount(self.targets, minlength=self.n_nodes))

    def levels(self) -> Iterator[Level]:
        """Yield trie levels top-down, so that each edge's source comes before its target."""
        for low, high in pairwise(self._level_bounds):
            start = self.first_edges[low]
            stop = self.first_edges[high]
            yield Level(
                slice(low, high), slice(start, stop), self.first_edges[low:high] - start
            )
