"""Detect and remove benchmark contamination in training texts.

The word n-gram hashes of the benchmark items are broadcast as a hash set, along with the items'
words. Each task looks up every n-gram of its texts and verifies hits word by word, so hash
collisions cannot cause false positives. The corpus is read once and not shuffled.

A benchmark that is too large for a single broadcast is split into shards, with one pass per shard.
Only in that case are the hits aggregated by text and joined back.
"""

from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    transform,
    when,
    xxhash64,
)

from runrate.llm.batches import (
    MEGABYTE,
    expand_ranges,
    to_list_array,
    map_texts,
    to_struct_array,
    run_starts,
)
from runrate.llm.columns import (
    content_key,
    readable,
    stored,
    with_lookup,
    with_outputs,
    remove_positions,
)
from runrate.llm.words import tokenize_ascii, hashes_of, window_hashes
from runrate.operators.frames import union_all

# Bytes of benchmark items per shard. The resulting index is about eight times as large.
SHARD_BYTES = 16 * MEGABYTE

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]++"
# Matches the leading separators, then each word with its trailing separators.
_PREFIX_OR_WORD_PATTERN = f"\\A[{_SEPARATORS}]++|{_WORD_PATTERN}[{_SEPARATORS}]*+"


class _NgramIndex(NamedTuple):
    """An inverted index from n-gram hashes to their positions in the benchmark items.

    The n-grams with hash ``hashes[n]`` begin at ``starts[bounds[n] : bounds[n + 1]]``. These are
    indices into ``word_ids``, where the words of item ``i`` begin at ``offsets[i]``.
    """

    hashes: pd.Index
    bounds: np.ndarray
    starts: np.ndarray
    vocabulary: pd.Index
    word_ids: np.ndarray
    offsets: np.ndarray
    widths: np.ndarray
    item_ids: pa.Array


def _build_index(items: pa.Table, window: int) -> _NgramIndex:
    words = tokenize_ascii(items["text"].combine_chunks())
    word_hashes = hashes_of(words.distinct)[words.ids]
    counts = np.diff(words.offsets)
    widths = np.minimum(counts, window)
    n_windows = np.where(counts > 0, counts - widths + 1, 0)
    starts = expand_ranges(words.offsets[:-1], n_windows)
    width_at = np.repeat(widths, n_windows)
    hashes = np.zeros(len(starts), np.uint64)
    for width in np.unique(width_at).tolist():
        hashes[width_at == width] = window_hashes(word_hashes, width)[
            starts[width_at == width]
        ]
    order = np.argsort(hashes)
    group_starts = run_starts(hashes[order])
    return _NgramIndex(
        pd.Index(hashes[order][group_starts]),
        np.append(group_starts, len(order)).astype(np.int32),
        starts[order].astype(np.int32),
        pd.Index(words.distinct.to_numpy(zero_copy_only=False)),
        words.ids,
        words.offsets,
        widths,
        items["item_id"].combine_chunks(),
    )


def _holders(index: _NgramIndex, entry: int, words: bytes) -> frozenset[int]:
    """Return the items whose n-grams under hash ``entry`` exactly match the given word ids."""
    query_ids = np.frombuffer(words, np.int64)
    starts = index.starts[index.bounds[entry] : index.bounds[entry + 1]]
    items = np.searchsorted(index.offsets, starts, side="right") - 1
    same_width = index.widths[items] == len(query_ids)
    is_match = (
        index.word_ids[starts[same_width, None] + np.arange(len(query_ids))]
        == query_ids
    ).all(axis=1)
    return frozenset(items[same_width][is_match].tolist())


def _scan_texts(index: _NgramIndex, texts: pa.Array) -> pa.Array:
    words = tokenize_ascii(texts)
    word_hashes = hashes_of(words.distinct)[words.ids]
    vocab_ids = index.vocabulary.get_indexer(
        words.distinct.to_numpy(zero_copy_only=False)
    )[words.ids]
    find_items = cache(partial(_holders, index))
    is_hit = np.zeros(len(vocab_ids), bool)
    matches = [set() for _ in range(len(texts))]
    for width in np.unique(index.widths[index.widths > 0]).tolist():
        entries = index.hashes.get_indexer(window_hashes(word_hashes, width))
        starts = np.flatnonzero(entries >= 0)
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        in_bounds = starts + width <= words.offsets[rows + 1]
        for start, row in zip(
            starts[in_bounds].tolist(), rows[in_bounds].tolist(), strict=True
        ):
            if items := find_items(
                entries[start], vocab_ids[start : start + width].tobytes()
            ):
                is_hit[start : start + width] = True
                matches[row].add(items)
    hits = np.flatnonzero(is_hit)
    bounds = np.searchsorted(hits, words.offsets)
    positions = hits - np.repeat(words.offsets[:-1], np.diff(bounds))
    items = pa.array(
        [list(frozenset().union(*sets)) for sets in matches], pa.list_(pa.int64())
    )
    return to_struct_array(
        n_words=np.diff(words.offsets),
        hit_words=to_list_array(positions.astype(np.int32), bounds),
        item_ids=to_list_array(index.item_ids.take(items.values), items.offsets),
    )


def _find_benchmark_hits(items: DataFrame, content: Column, window: int) -> Column:
    """Return ``n_words``, ``hit_words`` and ``item_ids``. ``items`` must fit in a broadcast."""
    index = tuple(_build_index(items.toArrow(), window))
    broadcast_index = items.sparkSession.sparkContext.broadcast(index)
    id_type = items.schema["item_id"].dataType.simpleString()
    return map_texts(
        lambda texts: _scan_texts(_NgramIndex(*broadcast_index.value), texts),
        f"n_words long, hit_words array<int>, item_ids array<{id_type}>",
        content,
    )


def _contamination_columns(n_words: Column, hits: Column) -> dict[str, Column]:
    positions = coalesce(hits["hit_words"], array())
    item_ids = array_distinct(array_compact(coalesce(hits["item_ids"], array())))
    return {
        "n_words": n_words,
        "hit_words": positions,
        "item_ids": sort_array(item_ids),
        "contaminated": size(positions) > 0,
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the words of each text covered by an n-gram from ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``hit_words`` (zero-based positions), the sorted ``item_ids`` of matching items,
    and ``contaminated``.

    Null and empty texts have no words, in either input. Rows sharing an ``item_id`` are one item,
    and an item with a null id produces hits but is not listed. All rows are returned, including
    duplicates. Long texts are scanned in full, and either input may be empty.
    """
    if window < 1:
        raise ValueError("window must be positive")
    content = readable(text)
    items = stored(
        benchmark.select("item_id", readable("text").alias("text")).distinct()
    )
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    if n_bytes <= shard_bytes:
        hits = _find_benchmark_hits(items, content, window)
        return with_outputs(
            docs, hits, lambda result: _contamination_columns(result["n_words"], result)
        )

    n_shards = -(-n_bytes // shard_bytes)
    texts = docs.select(content_key(content).alias("key"), content.alias("text"))

    def scan_shard(shard: int) -> DataFrame:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        hits = texts.select(
            "key", inline(array(_find_benchmark_hits(shard_items, col("text"), window)))
        )
        return stored(hits.where(size("hit_words") > 0).dropDuplicates(["key"]))

    merged_hits = (
        union_all(map(scan_shard, range(n_shards)))
        .groupBy("key")
        .agg(
            sort_array(array_distinct(flatten(collect_list("hit_words")))).alias(
                "hit_words"
            ),
            flatten(collect_list("item_ids")).alias("item_ids"),
        )
    )
    n_words = regexp_count(content, lit(_WORD_PATTERN)).cast("long")
    return with_lookup(
        docs,
        content_key(content),
        merged_hits,
        partial(_contamination_columns, n_words),
    )


def drop_contaminated_documents(flagged_docs: DataFrame) -> DataFrame:
    """Drop contaminated rows from the output of ``find_contamination``."""
    return flagged_docs.where(~col("contaminated"))


def remove_contaminated_spans(flagged_docs: DataFrame, text: str = "text") -> DataFrame:
    """Remove words flagged by ``find_contamination`` and their trailing separators; keep all rows."""
    # Prepend a space so that part 0 is always the separators before the first word.
    parts = regexp_extract_all(
        concat(lit(" "), readable(text)), lit(_PREFIX_OR_WORD_PATTERN), 0
    )
    clean_parts = remove_positions(
        parts, transform("hit_words", lambda position: position + 1)
    )
    clean_text = substr(array_join(clean_parts, ""), lit(2))
    return flagged_docs.withColumn(
        text, when(col("contaminated"), clean_text).otherwise(col(text))
    )
