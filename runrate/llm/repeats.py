"""Exact substring deduplication across a corpus, using small suffix arrays.

A corpus-wide suffix array is unnecessary as long as equal substrings are indexed together.

1. The *anchor* (minimizer) of a substring is the minimum hash of its fixed-length windows, so equal
   substrings have equal anchors, and adjacent substrings usually share one. Text whose anchor
   occurs only once cannot be repeated, and is never extracted.
2. Each remaining anchor is assigned to a *group* based on one of the texts containing it, which
   keeps a copied passage in one fragment. Fragments are deduplicated and counted per group.
3. Tasks index about a megabyte of complete groups at a time; see ``bwt``.
4. A skewed group, such as one for a passage shared by many texts, is salted into buckets. Each
   bucket resolves its own repeats and forwards one occurrence of each distinct substring. These
   go through another pass with longer anchors and one group per anchor. In the final pass the
   anchor covers the whole substring, so its group cannot be large.

Hashes only co-locate substrings; the index compares their bytes. Throughout, ``start`` (inclusive)
and ``end`` (exclusive) bound the positions at which substrings begin.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from runrate.llm import bwt
from runrate.llm.batches import (
    MEGABYTE,
    run_start_mask,
    split_buffer,
    expand_ranges,
    flat,
    to_list_array,
    map_groups,
    map_texts,
    offsets_to_row_indices,
    to_struct_array,
    to_offsets,
)
from runrate.llm.columns import content_key, let, empty_if_null, stored, with_lookup
from runrate.llm.words import splitmix64, window_hashes

# Texts are anchored and grouped in blocks of this many positions, so long texts do not cause skew.
BLOCK_BYTES = 1 << 16
_BYTE_HASHES = splitmix64(np.arange(256))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _is_repeated_in_range(
    hashes: np.ndarray, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each target hash occurs more than once in its range of ``hashes``."""
    candidates = np.flatnonzero(hashes <= targets.max())
    unique_hashes, hash_ids = np.unique(hashes[candidates], return_inverse=True)
    packed = np.sort(hash_ids << 32 | candidates)
    prefixes = np.searchsorted(unique_hashes, targets) << 32
    return (
        np.searchsorted(packed, prefixes | ends)
        - np.searchsorted(packed, prefixes | starts)
        > 1
    )


def _anchored_runs(width: int, anchor_bytes: int, blocks: pa.Array) -> pa.Array:
    """Return, for each block, the runs of positions whose substrings share an anchor.

    Equal substrings have their anchor at the same offset, so a run in which the anchor occurs only
    once has no internal repeat. ``twice`` flags all other runs.
    """
    data, offsets = flat(blocks)
    hashes = window_hashes(_BYTE_HASHES.take(data), anchor_bytes).view(np.int64)
    max_anchor_offset = width - anchor_bytes
    anchors = _sliding_minimum(hashes, max_anchor_offset + 1)
    is_run_start = run_start_mask(anchors)
    is_run_start[offsets[:-1]] = True
    # Only periodic text has runs longer than ``width``. Even splits yield identical fragments.
    starts = np.flatnonzero(is_run_start)
    n_splits = -(-np.diff(starts, append=len(anchors)) // width)
    starts = np.repeat(starts, n_splits) + width * expand_ranges(
        np.zeros_like(n_splits), n_splits
    )
    rows = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[rows + 1] - width + 1
    )
    starts, ends, rows = (values[starts < ends] for values in (starts, ends, rows))
    runs = to_struct_array(
        anchor=anchors[starts],
        twice=_is_repeated_in_range(
            hashes, anchors[starts], starts, ends + max_anchor_offset
        ),
        start=starts - offsets[rows],
        end=ends - offsets[rows],
    )
    return to_list_array(runs, np.searchsorted(rows, np.arange(len(offsets))))


def _find_anchors(texts: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    """Return all anchor runs, flagging whether each ``recurs`` in its own text or a copy of it."""
    offsets = sequence(lit(0), length("content") - width, lit(BLOCK_BYTES))
    spans = transform(
        offsets,
        lambda pos: struct(pos.alias("start"), (pos + BLOCK_BYTES).alias("end")),
    )
    runs = map_texts(
        partial(_anchored_runs, width, anchor_bytes),
        "array<struct<anchor: long, twice: boolean, start: long, end: long>>",
        col("block.content"),
        chunk_bytes=BLOCK_BYTES,
    )
    recurs = col("twice") | (col("copies") > 1)
    return (
        texts.select(
            "key", "copies", explode(_extract_spans(spans, width)).alias("block")
        )
        .select("key", "copies", col("block.start").alias("offset"), inline(runs))
        .select("key", "anchor", recurs.alias("recurs"), *_shift_span("offset"))
    )


def _shift_span(offset_col: str) -> list[Column]:
    return [
        (col(offset_col) + col(name)).cast("int").alias(name)
        for name in ("start", "end")
    ]


def _extract_spans(spans: Column, width: int) -> Column:
    """Add to each span the slice of the row's ``content`` that its substrings cover."""

    def extract_from(content: Column) -> Column:
        def with_content(span: Column) -> Column:
            size = span["end"] - span["start"] + width - 1
            return span.withField(
                "content", substring(content, span["start"] + 1, size)
            )

        return transform(spans, with_content)

    return let(col("content"), extract_from)


def _merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent or overlapping spans, returning one row of sorted ``spans`` per ``key``."""
    window = Window.partitionBy("key", *group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.distinct()
        .repartition("key")
        .withColumn("apart", col("start") > prev_max_end)
        .withColumn("run", count_if("apart").over(window))
        .groupBy("key", *group_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "end", *group_cols))).alias("spans")
        )
    )


def _group_candidate_fragments(
    texts: DataFrame, width: int, anchor_bytes: int, by_text: bool
) -> DataFrame:
    """Return the fragments that may be repeated, grouped so equal substrings share a group."""
    anchors = stored(_find_anchors(texts, width, anchor_bytes))
    group_key = (
        xxhash64("key", floor(col("start") / BLOCK_BYTES)) if by_text else col("anchor")
    )
    groups = (
        anchors.groupBy("anchor")
        .agg(
            F.min(group_key).alias("group"),
            ((count("*") > 1) | bool_or("recurs")).alias("shared"),
        )
        .filter("shared")
    )
    shared_runs = anchors.join(stored(groups), "anchor").select(
        "key", "group", "start", "end"
    )
    candidates = texts.select("key", "copies", "content").join(
        stored(_merge_spans(shared_runs, "group")), "key"
    )
    return _assign_fragment_keys(
        candidates.select("key", "copies", inline(_extract_spans(col("spans"), width)))
    )


def _assign_fragment_keys(fragments: DataFrame) -> DataFrame:
    """Key each fragment by its content, and record its ``source`` text and ``offset`` in it."""
    with_source = fragments.withColumnsRenamed(
        {"key": "source", "start": "offset"}
    ).drop("end")
    return with_source.withColumn("key", content_key(col("content")))


def _find_repeated_runs(width: int, pieces: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield runs of substrings that are ``repeated`` in this batch or forwarded as ``content``."""
    data, offsets = flat(pieces["content"])
    repeated, is_representative = bwt.flag_repeated_substrings(
        data, offsets, pieces["copies"].to_numpy(), width
    )
    substring_offsets = to_offsets(np.diff(offsets) - width + 1)
    rows = offsets_to_row_indices(substring_offsets)
    forwarded = (
        is_representative & pieces["is_split"].to_numpy(zero_copy_only=False)[rows]
    )

    run_starts = np.flatnonzero(
        run_start_mask(rows) | run_start_mask(repeated) | run_start_mask(forwarded)
    )
    should_emit = repeated[run_starts] | forwarded[run_starts]
    run_starts, run_lengths = (
        run_starts[should_emit],
        np.diff(run_starts, append=len(rows))[should_emit],
    )
    rows = rows[run_starts]
    sizes = (run_lengths + width - 1) * forwarded[run_starts]
    starts = run_starts - substring_offsets[rows]
    yield pa.record_batch(
        {
            "key": pieces["key"].take(rows),
            "start": starts,
            "end": starts + run_lengths,
            "repeated": repeated[run_starts],
            "content": split_buffer(
                data[expand_ranges(offsets[rows] + starts, sizes)],
                to_offsets(sizes)[:-1],
            ).cast(pa.binary()),
        }
    )


def _salt_large_groups(pieces: DataFrame, group_bytes: int) -> DataFrame:
    """Salt each group larger than ``group_bytes`` into buckets of about that size."""
    n_buckets = ceil(F.sum(length("content")) / group_bytes)
    skewed_groups = stored(
        pieces.groupBy("group").agg(n_buckets.alias("parts")).filter("parts > 1")
    )
    salted_key = xxhash64("group", pmod(xxhash64("key"), col("parts")))
    return (
        pieces.join(skewed_groups, "group", "left")
        .withColumns({"group": salted_key, "is_split": isnotnull("parts")})
        .drop("parts")
    )


def _to_source_positions(starts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Convert positions within fragments to positions within their source texts."""
    joined = pieces.select("key", "source", "offset").join(starts, "key")
    return joined.select(col("source").alias("key"), *_shift_span("offset"))


def _find_repeat_starts(
    texts: DataFrame,
    width: int,
    group_bytes: int,
    anchor_sizes: Sequence[int],
    by_text: bool,
) -> DataFrame:
    """Find where repeated substrings start in texts (``key``, ``content``, ``copies`` count)."""
    anchor_bytes, *longer_anchors = anchor_sizes
    pieces = stored(_group_candidate_fragments(texts, width, anchor_bytes, by_text))
    deduplicated = pieces.groupBy("group", "key").agg(
        first("content").alias("content"),
        F.sum("copies").alias("copies"),
        lit(False).alias("is_split"),
    )
    bounded_groups = (
        _salt_large_groups(stored(deduplicated), group_bytes)
        if longer_anchors
        else deduplicated
    )
    output_schema = "key binary, start long, end long, repeated boolean, content binary"
    runs = stored(
        map_groups(bounded_groups, partial(_find_repeated_runs, width), output_schema)
    )

    repeats = runs.filter("repeated").select("key", "start", "end")
    forwarded = runs.filter(length("content") > 0)
    if not forwarded.isEmpty():
        next_texts = _assign_fragment_keys(
            forwarded.withColumn("copies", col("repeated").cast("int") + 1)
        )
        cross_bucket_repeats = _find_repeat_starts(
            next_texts, width, group_bytes, longer_anchors, by_text=False
        )
        unresolved = next_texts.filter("not repeated")
        repeats = stored(
            repeats.union(
                _to_source_positions(
                    stored(cross_bucket_repeats.distinct()), unresolved
                )
            )
        )
    return _to_source_positions(repeats, pieces)


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``, which must be sorted and disjoint."""

    def extract_gaps(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        return zip_with(
            starts, ends, lambda start, end: substring(data, start + 1, end - start)
        )

    return array_join(let(content, extract_gaps).cast("array<string>"), "").cast(
        "binary"
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    text: str = "text",
    group_bytes: int = MEGABYTE,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs elsewhere.

    Adds ``removed_spans``, the maximal removed ranges as byte offsets ``start`` and ``end``
    (exclusive), and ``kept_bytes``, the remaining content. A span may end inside a character, so
    pass the bytes through ``make_valid_utf8`` to get text. ``group_bytes`` limits how much a task
    must index at once and does not affect the result.

    All occurrences are removed, including the first, whether they are in the same text, overlap or
    are in duplicate rows. Substrings never cross text boundaries, and repeats are detected on the
    input, not on the remaining bytes. Null text is treated as empty, long texts are not truncated,
    and every row is returned.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    content = empty_if_null(text).cast("binary")
    texts = docs.filter(length(content) >= min_bytes).select(
        content_key(content).alias("key"),
        content.alias("content"),
        lit(1).alias("copies"),
    )
    anchor_sizes = [-(-min_bytes * percent // 100) for percent in (16, 94, 100)]
    starts = _find_repeat_starts(
        texts, min_bytes, group_bytes, anchor_sizes, by_text=True
    )
    repeated_spans = _merge_spans(
        starts.withColumn("end", col("end") + (min_bytes - 1))
    )

    def build_outputs(match: Column) -> dict[str, Column]:
        kept_bytes = when(match.isNull(), content).otherwise(
            _remove_spans(content, match["spans"])
        )
        return {
            "removed_spans": coalesce(match["spans"], array()),
            "kept_bytes": kept_bytes,
        }

    return with_lookup(docs, content_key(content), repeated_spans, build_outputs)
