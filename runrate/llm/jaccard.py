"""Self-join texts on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

Exact duplicates are collapsed before the join. Texts that share a band hash form a bucket, and
every pair in a bucket is verified on its full n-gram sets. No bucket is capped or skipped.

Near-duplicates share most of their buckets, so buckets with the same minimum member (``home``) are
processed as a group. A text is then shuffled once per bucket group instead of once per band or
pair. Each pair is counted exactly once, under its first matching band.

A large bucket group is split into blocks, and each pair of blocks forms a *tile*, a bounded unit of
work for a task. A tile is verified with one matrix product, and emits only each text's link count
and enough edges to connect its clusters. Pairs are materialized as rows only on request.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    xxhash64,
    zeroifnull,
)

from runrate.llm import minhash
from runrate.llm.batches import MEGABYTE, map_groups, map_texts, run_starts
from runrate.llm.columns import (
    content_key,
    readable,
    document_sort_key,
    temp_column_name,
    stored,
    with_lookup,
)
from runrate.operators.graphs import connected_components


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``n_words``-gram similarity is at least ``threshold``.

    Words are lowercased runs of letters and digits. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs are far less likely to be missed; the defaults
    give 24 bands of 5 hashes. A block holds about ``block_texts`` texts or ``block_bytes``,
    whichever limit is reached first; neither limit affects the result.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    seed: int = 0
    block_texts: int = 512
    block_bytes: int = 4 * MEGABYTE


class _VerifiedPairs(NamedTuple):
    """Row indices and similarities of the verified pairs in a chunk."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the minimum ``id``, ``copies``, size in ``bytes`` and ``bands`` per distinct text."""
    banding = minhash.choose_banding(config.threshold, config.recall, config.max_hashes)
    hash_bands = partial(minhash.band_hashes, config.n_words, banding, config.seed)
    sketches = texts.select(
        "key",
        "id",
        octet_length("content").alias("bytes"),
        map_texts(hash_bands, "array<long>", col("content")).alias("bands"),
    )
    return sketches.groupBy("key").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("bytes").alias("bytes"),
        first("bands").alias("bands"),
    )


def _assign_buckets(sketches: DataFrame) -> DataFrame:
    """Map texts in shared buckets to their bucket groups (``home``) and matching bands (``via``)."""
    banded = sketches.select("key", posexplode("bands").alias("band", "bucket"))
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min(xxhash64("key")).alias("home"), count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        banded.join(stored(shared_buckets), "bucket")
        .groupBy("key", "home")
        .agg(collect_list("band").alias("via"))
        .join(sketches.drop("id"), "key")
    )


def _assign_tiles(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Replicate each candidate text to every tile (``group``) that includes its block."""
    members = stored(_assign_buckets(sketches))
    size_fraction = least(col("bytes") / config.block_bytes, lit(0.5))
    load = greatest(size_fraction, lit(1 / config.block_texts))
    block_counts = members.groupBy("home").agg(ceil(F.sum(load)).alias("blocks"))
    assignments = (
        members.join(stored(block_counts), "home")
        .groupBy("key")
        .agg(
            first("copies").alias("copies"),
            first("bands").alias("bands"),
            collect_list(struct("home", "via", "blocks")).alias("homes"),
        )
    )
    block, other = col("block"), col("other")
    return (
        texts.select("key", "content")
        .dropDuplicates(["key"])
        .join(stored(assignments), "key")
        .select("key", "content", "copies", "bands", inline("homes"))
        .withColumn("block", pmod(xxhash64("home", "key"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            xxhash64("home", least(block, other), greatest(block, other)).alias(
                "group"
            ),
            signum(block - other).cast("byte").alias("side"),
            *("key", "content", "copies", "bands", "via"),
        )
    )


def _find_candidate_pairs(
    bands: np.ndarray, band_mask: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return a mask of the left/right pairs whose first matching band belongs to this tile."""
    matches = bands[left, None] == bands[right]
    return matches.any(axis=2) & np.take_along_axis(
        band_mask[left], matches.argmax(axis=2), axis=1
    )


def _verify_candidates(
    config: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[_VerifiedPairs]:
    """Yield each tile's pairs that meet the threshold. Input must be sorted by tile and side."""
    hashes, offsets = minhash.hash_shingles(tiles["content"], config.n_words)
    sides = tiles["side"].to_numpy()
    bands = tiles["bands"].flatten().to_numpy().reshape(len(tiles), -1)
    band_mask = np.zeros(bands.shape, bool)
    band_mask[
        tiles["via"].value_parent_indices().to_numpy(),
        tiles["via"].flatten().to_numpy(),
    ] = True
    for start, stop in pairwise([*run_starts(tiles["group"].to_numpy()), len(tiles)]):
        left = slice(0, np.count_nonzero(sides[start:stop] <= 0))
        right = slice(np.count_nonzero(sides[start:stop] < 0), stop - start)
        candidates = _find_candidate_pairs(
            bands[start:stop], band_mask[start:stop], left, right
        )
        candidates = np.triu(candidates, 1) if left == right else candidates
        if candidates.any():
            bounds = offsets[start : stop + 1]
            scores = minhash.jaccard_similarities(
                hashes[bounds[0] : bounds[-1]], bounds, left, right
            )
            a, b = np.nonzero(candidates & (scores >= config.threshold))
            yield _VerifiedPairs(start + a, start + right.start + b, scores[a, b])


def _union_components(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of each pair in place, using union-find with path compression."""
    while (disjoint := parents[a] != parents[b]).any():
        a, b = parents[a[disjoint]], parents[b[disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != parents[parents]).any():
            parents[:] = parents[parents]


def _summarize_pairs(
    tiles: pa.RecordBatch, found: Iterator[_VerifiedPairs]
) -> Iterator[pa.RecordBatch]:
    copies = tiles["copies"].to_numpy()
    parents = np.arange(len(tiles))
    n_texts, n_links = np.zeros((2, len(tiles)), np.int64)
    for left, right, _ in found:
        _union_components(parents, left, right)
        for rows, neighbors in ((left, right), (right, left)):
            np.add.at(n_texts, rows, 1)
            np.add.at(n_links, rows, copies[neighbors])
    keys = tiles["key"]
    summary = {
        "key": keys,
        "leader": keys.take(parents),
        "texts": n_texts,
        "links": n_links,
    }
    yield pa.record_batch(summary).filter(pa.array(n_texts > 0))


def _list_pairs(
    tiles: pa.RecordBatch, found: Iterator[_VerifiedPairs]
) -> Iterator[pa.RecordBatch]:
    for left, right, similarity in found:
        keys = tiles["key"]
        yield pa.record_batch(
            {"a": keys.take(left), "b": keys.take(right), "jaccard": similarity}
        )


def _similarity_join(
    docs: DataFrame,
    config: SimilarityConfig,
    text: str,
    doc_id: str,
    emit: Callable,
    schema: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts' sketches and the output of ``emit`` on the verified pairs."""
    content = readable(text)
    texts = docs.select(
        content_key(content).alias("key"),
        col(doc_id).alias("id"),
        content.alias("content"),
    )

    def verify_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tiles = chunk.sort_by([("group", "ascending"), ("side", "ascending")])
        return emit(tiles, _verify_candidates(config, tiles))

    sketches = stored(_compute_sketches(texts, config))
    return sketches, stored(
        map_groups(_assign_tiles(texts, sketches, config), verify_chunk, schema)
    )


def _build_clusters(
    docs: DataFrame, config: SimilarityConfig, text: str, doc_id: str
) -> DataFrame:
    """Map each distinct text with an exact or near duplicate to its cluster's ``first`` document."""
    schema = "key binary, leader binary, texts long, links long"
    sketches, summaries = _similarity_join(
        docs, config, text, doc_id, _summarize_pairs, schema
    )
    edges = (
        summaries.filter("key != leader")
        .select("key", "leader")
        .distinct()
        .toDF("a", "b")
    )
    counts = summaries.groupBy("key").agg(
        *(F.sum(n).alias(n) for n in ("texts", "links"))
    )
    members = stored(
        sketches.join(counts, "key", "left")
        .filter("copies > 1 or links > 0")
        .join(connected_components(edges).toDF("key", "leader"), "key", "left")
        .select(
            "key",
            "id",
            coalesce("leader", "key").alias("leader"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            zeroifnull("texts").alias("n_linked_texts"),
        )
    )
    first_doc = F.min(document_sort_key(col("id"), col("key")))
    return members.join(
        stored(members.groupBy("leader").agg(first_doc.alias("first"))), "leader"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add ``class_id``, the minimum id in each row's connected component of near-duplicates.

    Also adds ``n_links``, the number of other rows directly linked to it, including exact
    duplicates, and ``n_linked_texts``, the number of distinct texts among them, excluding its own.

    A text with fewer than ``n_words`` words is a single n-gram, and long texts are compared in
    full. A text with no words links only to its exact duplicates; null is treated as empty.
    Repeated rows count as exact duplicates. Rows with null ids are counted, but ``class_id`` is
    null only if every id in the cluster is null. All rows are returned.
    """

    def build_outputs(member: Column) -> dict[str, Column]:
        return {
            "class_id": coalesce(member["first"]["id"], col(doc_id)),
            "n_links": zeroifnull(member["n_links"]),
            "n_linked_texts": zeroifnull(member["n_linked_texts"]),
        }

    clusters = _build_clusters(docs, config, text, doc_id)
    return with_lookup(docs, content_key(readable(text)), clusters, build_outputs)


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each similar pair of distinct texts once: ``id_a``, ``id_b`` and exact ``jaccard``.

    Each text is identified by the minimum id of its exact duplicates, and ``id_a`` is the smaller
    id. Edge cases are handled as in ``cluster_near_duplicates``, which should be preferred when
    near-duplicate clusters are large.
    """
    schema = "a binary, b binary, jaccard double"
    sketches, pairs = _similarity_join(docs, config, text, doc_id, _list_pairs, schema)
    ids = sketches.select("key", "id")
    pairs_with_ids = pairs.join(ids.toDF("a", "one"), "a").join(
        ids.toDF("b", "other"), "b"
    )
    sorted_ids = array_sort(array("one", "other"))
    return pairs_with_ids.select(
        sorted_ids[0].alias("id_a"), sorted_ids[1].alias("id_b"), "jaccard"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep only the row with the minimum id in each cluster (see ``cluster_near_duplicates``).

    Null ids sort last, and ties are broken by content hash. Among rows with the same id and text,
    an arbitrary one is kept.
    """
    clusters = _build_clusters(docs, config, text, doc_id)
    key_col = temp_column_name()
    row_col = temp_column_name()
    duplicate_keys = stored(
        clusters.filter("key != first.key").select(col("key").alias(key_col))
    )
    sort_key = struct(col(doc_id).isNull(), doc_id)
    return (
        docs.groupBy(content_key(readable(text)).alias(key_col))
        .agg(min_by(struct("*"), sort_key).alias(row_col))
        .join(duplicate_keys, key_col, "left_anti")
        .select(f"{row_col}.*")
    )
