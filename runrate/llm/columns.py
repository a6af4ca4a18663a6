"""Helpers for adding columns to a document DataFrame while preserving its existing columns."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
)

from runrate.operators.frames import pushdown_barrier
from runrate.sources.scratch import materialize

Outputs = Callable[[Column], dict[str, Column]]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def empty_if_null(name: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col(name), lit(""))


def readable(name: str) -> Column:
    """Apply ``empty_if_null`` and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(empty_if_null(name))


def content_key(content: Column) -> Column:
    """Return a 128-bit content hash for use as a join key, independent of document ids."""
    return unhex(substring(sha2(content, 256), 1, 32))


def document_sort_key(doc_id: Column, key: Column) -> Column:
    """Return a key that sorts documents by id, nulls last, breaking ties by content key."""
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), key.alias("key")
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return transform(F.array(value), func)[0]


def remove_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the given zero-based positions from a non-empty array."""

    def select_remaining(array: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(array) - 1), positions)
        return transform(remaining, lambda position: get(array, position))

    return let(items, select_remaining)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid4().hex}"


def with_outputs(df: DataFrame, value: Column, outputs: Outputs) -> DataFrame:
    """Add the columns ``outputs(value)``, evaluating the expensive ``value`` once per row."""
    temp_col = temp_column_name()
    extended = df.select("*", pushdown_barrier(**{temp_col: value}))
    return extended.withColumns(outputs(col(temp_col))).drop(temp_col)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    outputs: Outputs,
    per_text: bool = True,
) -> DataFrame:
    """Add the columns ``outputs(match)``, where ``match`` is the lookup row for ``key``, or null.

    ``lookup`` is materialized first so that Spark can split skewed partitions. A ``per_text``
    lookup is never broadcast: it grows with the corpus, and its arrays are many times larger in
    memory than on disk. Other lookups are broadcast if Spark estimates they are small enough.
    """
    key_col = temp_column_name()
    match_col = temp_column_name()
    packed = stored(lookup).select(
        col("key").alias(key_col), struct("*").alias(match_col)
    )
    packed = packed.hint("merge") if per_text else packed
    joined = df.withColumn(key_col, key).join(packed, key_col, "left")
    return joined.withColumns(outputs(col(match_col))).drop(key_col, match_col)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files.

    A multi-step job then needs only the disk space of its largest step, not the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
