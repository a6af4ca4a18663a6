"""Parse semicolon-delimited source files and record an outcome for every line.

The input has one row per line: ``file_name``, ``line_no`` and ``line_text``. Each file has its own
header, which may be malformed or list the columns in a different order. Headers are attached to
lines with a join, so a single large file is parsed in parallel by many tasks.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    split,
    substring_index,
    transform,
    when,
)

from runrate.functions import text
from runrate.functions.fields import unquote_field, split_fields
from runrate.functions.money import MONEY
from runrate.functions.parsing import parse_amount, parse_integer
from runrate.operators.frames import pushdown_barrier
from runrate.rules import NULL_TEXT
from runrate.sources.schemas import EXTRACT_SCHEMAS, Columns

OUTCOMES = ("loaded", "rejected", "skipped")

# The source file and line of a loaded row. These also define the delivery order.
LINEAGE_COLUMNS = ("file_name", "line_no")

# Key columns that a delivered row needs in order to be usable.
REQUIRED_COLUMNS = {
    "orders": ("client_id", "ordercode"),
    "customers": ("client_id",),
    "products": ("product_id",),
    "subscriptions": ("subscription_id",),
}
UNIQUE_KEYS = {
    "customers": "client_id",
    "products": "product_id",
    "subscriptions": "subscription_id",
}

_NUMBER_PARSERS = {"bigint": parse_integer, MONEY: parse_amount}


def filter_by_kind(lines: DataFrame, *kinds: str) -> DataFrame:
    """Return the lines of files whose name, up to the first underscore, is one of ``kinds``."""
    # This form of the predicate is pushed down, so Parquet skips the row groups of other files.
    file_name = col("file_name")
    conditions = (
        (file_name == kind) | file_name.startswith(f"{kind}_") for kind in kinds
    )
    return lines.filter(reduce(or_, conditions))


def _case_by_kind(build_expr: Callable[[Columns], Column]) -> Column:
    """Return the expression from ``build_expr`` for the schema of each row's ``kind``."""
    return coalesce(
        *(
            when(col("kind") == kind, build_expr(EXTRACT_SCHEMAS[kind]))
            for kind in EXTRACT_SCHEMAS
        )
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header, cleaned column ``names`` and ``header_ok``.

    ``positions`` holds the field position of each column in the schema for the file's ``kind``.
    """
    fields = split(text.strip_byte_order_mark("header_text"), ";")

    def occurs_once(name: Column) -> Column:
        return size(F.filter("names", lambda field: field == name)) == 1

    return (
        lines.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by("line_text", "line_no").alias("header_text"),
        )
        .withColumn("kind", substring_index("file_name", "_", 1))
        .withColumn("names", transform(fields, text.strip_trailing_commas))
        .withColumn("needed", _case_by_kind(lambda columns: lit(list(columns))))
        .withColumns(
            {
                "header_ok": forall("needed", occurs_once).eqNullSafe(True),
                "positions": transform(
                    "needed", lambda name: array_position("names", name)
                ),
            }
        )
        .drop("needed")
    )


def repair_headers(headers: DataFrame) -> DataFrame:
    """Return the raw and cleaned name of each header field from ``parse_file_headers``."""
    fields = headers.select("file_name", "names", posexplode(split("header_text", ";")))
    raw_name = col("col")
    clean_name = get("names", col("pos"))
    return fields.select(
        "file_name",
        (col("pos") + 1).alias("field_no"),
        raw_name.alias("raw_name"),
        clean_name.alias("clean_name"),
        (raw_name != clean_name).alias("was_repaired"),
    )


def _first_numeric_error(columns: Columns) -> Column:
    """Return the rejection reason for a line's first unparseable numeric field, or null."""
    reasons = []
    for index, (name, data_type) in enumerate(columns.items()):
        if parse := _NUMBER_PARSERS.get(data_type):
            value = get("values", index)
            is_invalid = value.isNotNull() & parse(value).isNull()
            reasons.append(when(is_invalid, f"bad number in {name}"))
    return coalesce(*reasons, lit(None))


def classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Assign each line after the header an ``outcome``: loaded, rejected or skipped.

    Loaded lines have their ``values`` in schema order; rejected lines keep their ``line_text``
    and get a ``reason``. Empty lines and repeated headers are skipped.
    """
    line, fields = col("line_text"), col("fields")
    values = transform(
        "positions", lambda position: unquote_field(get(fields, position - 1))
    )
    reason = (
        when(~col("header_ok"), "bad header")
        .when(fields.isNull(), "broken quoting")
        .when(size(fields) != size("names"), "wrong field count")
        .otherwise(_case_by_kind(_first_numeric_error))
    )
    is_skipped = (line == "") | (line == col("header_text"))
    is_loaded = ~is_skipped & isnull("reason")
    is_rejected = ~is_skipped & isnotnull("reason")
    result_cols = pushdown_barrier(
        outcome=when(is_loaded, "loaded")
        .when(is_rejected, "rejected")
        .otherwise("skipped"),
        values=when(is_loaded, col("values")),
        reason=when(is_rejected, col("reason")),
        line_text=when(is_rejected, line),
    )
    return (
        lines.join(headers, "file_name")
        .filter(col("line_no") > col("header_no"))
        .withColumn("fields", split_fields(line))
        .withColumn("values", values)
        .withColumn("reason", reason)
        .select("file_name", "line_no", "kind", result_cols)
    )


def loaded_rows(classified: DataFrame, kind: str) -> DataFrame:
    """Return the loaded lines of one ``kind`` cast to its schema, with file and line number."""
    columns = (
        get("values", index).try_cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(EXTRACT_SCHEMAS[kind].items())
    )
    loaded = classified.filter((col("kind") == kind) & (col("outcome") == "loaded"))
    return loaded.select("file_name", "line_no", *columns)


def last_delivered(df: DataFrame, key: str) -> DataFrame:
    """Return the last delivered row for each non-null key, without the ``LINEAGE_COLUMNS``."""
    # Spark applies the rank limit map-side, so a heavily duplicated key does not cause skew.
    recency = row_number().over(
        Window.partitionBy(key).orderBy(*map(desc, LINEAGE_COLUMNS))
    )
    ranked = df.dropna(subset=[key]).withColumn("recency", recency)
    return ranked.filter(col("recency") == 1).drop("recency", *LINEAGE_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number and reason."""
    rejected = classified.filter(col("outcome") == "rejected")
    return rejected.select("file_name", "line_no", "reason", "line_text")


def file_summary(classified: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per file with its line counts by outcome."""
    counts = classified.groupBy("file_name").agg(
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES)
    )
    return (
        headers.select("file_name", "header_ok")
        .join(counts, "file_name", "left")
        .fillna(0)
    )
