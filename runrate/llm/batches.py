"""Helpers for passing text to NumPy in chunks of a few megabytes to bound task memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

MEGABYTE = 1 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit.

    Spark and Python each buffer a few batches, which default to 64 MB each.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * MEGABYTE)


def _sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def _chunk_bounds(
    texts: pa.Array, chunk_bytes: int, split_points: np.ndarray
) -> list[int]:
    """Return row indices from ``split_points`` about ``chunk_bytes`` apart, plus the end index."""
    chunk_ids = to_offsets(_sizes(texts))[split_points] // chunk_bytes
    return [*split_points[np.diff(chunk_ids, prepend=-1) > 0].tolist(), len(texts)]


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    chunk_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``text`` (must be non-null) and ``extra_cols``."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            bounds = _chunk_bounds(batch.field(0), chunk_bytes, np.arange(len(batch)))
            for start, stop in pairwise(bounds):
                yield func(*batch[start:stop].flatten())

    _configure_arrow_batch_size(SparkSession.active())
    return process_batches(
        struct(*(column.alias(f"_{n}") for n, column in enumerate((text, *extra_cols))))
    )


def map_groups(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to chunks of complete groups, with about 1 MB of ``content`` per chunk.

    ``df`` must have an integer ``group`` column, and the caller must bound the size of each group.
    Unlike ``applyInArrow``, this amortizes the per-call overhead over thousands of small groups.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = None
        for batch in batches:
            pending = (
                batch if remainder is None else pa.concat_batches([remainder, batch])
            )
            group_starts = run_starts(pending["group"].to_numpy())
            bounds = _chunk_bounds(pending["content"], MEGABYTE, group_starts)
            for start, stop in pairwise(bounds[:-1]):
                yield from func(pending[start:stop])
            remainder = pending[bounds[-2] :]
        if remainder is not None:
            yield from func(remainder)

    _configure_arrow_batch_size(df.sparkSession)
    # CPU cost per byte is high, so set an explicit partition count to stop AQE coalescing by size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartition(num_partitions, "group").sortWithinPartitions(
        "group"
    )
    return partitioned_df.mapInArrow(process_batches, schema)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_buffer(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split a byte buffer at ``starts`` into an Arrow binary array without copying the bytes."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(run_start_mask(values))
