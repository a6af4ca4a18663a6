"""Derive change feeds by diffing two full extracts, for sources without change data capture.

Orders are compared as distinct cleaned lines, so duplicates and formatting differences are ignored.
Subscriptions and products are compared as full raw rows. Each table shuffles once, on all columns.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from runrate.operators.changes import DELETE, INSERT, UPSERT
from runrate.operators.cleaning import cast_orders
from runrate.operators.conversion import has_any_error, parse_error_conditions
from runrate.operators.frames import union_with_label
from runrate.plans.branches import run_concurrently
from runrate.sources.schemas import EXTRACT_SCHEMAS, TABLE_SCHEMAS
from runrate.sources.scratch import materialize
from runrate.sources.tables import read_table

# The record key column and change feed name for each kind of extract.
_KEY_COLUMN_BY_KIND = {
    "orders": "ordercode",
    "subscriptions": "subscription_id",
    "products": "product_id",
}
_FEED_BY_KIND = {
    "orders": "order_changes",
    "subscriptions": "subscription_updates",
    "products": "product_updates",
}


def _compare_extracts(
    spark: SparkSession, old_dir: str, new_dir: str, kind: str
) -> DataFrame:
    """Return the distinct rows of either extract with ``before`` and ``after`` presence flags."""

    def read_tagged(source_dir: str, is_new: bool) -> DataFrame:
        raw_df = read_table(spark, source_dir, f"raw_{kind}")
        return (cast_orders(raw_df) if kind == "orders" else raw_df).withColumn(
            "later", lit(is_new)
        )

    grouped = (
        read_tagged(old_dir, False)
        .unionByName(read_tagged(new_dir, True))
        .groupBy(*EXTRACT_SCHEMAS[kind])
    )
    return grouped.agg(
        bool_or(~col("later")).alias("before"), bool_or("later").alias("after")
    )


def _build_change_feed(
    comparison_df: DataFrame, kind: str, changed_at: datetime, sequence_offset: int
) -> DataFrame:
    """Build the change feed that updates a build from the old extract to match the new one."""
    changed_df = comparison_df.filter(col("before") != col("after"))
    in_new = col("after")
    if kind == "orders":
        op = when(in_new, INSERT).otherwise(DELETE)
    else:
        # Keep the latest row per key. If a build would reject that row, delete the key.
        latest = max_by(struct(*changed_df.columns), in_new).alias("latest")
        changed_df = (
            changed_df.groupBy(_KEY_COLUMN_BY_KIND[kind]).agg(latest).select("latest.*")
        )
        is_invalid = has_any_error(parse_error_conditions(f"raw_{kind}"))
        op = when(in_new & ~is_invalid, UPSERT).otherwise(DELETE)
    sequence_number = monotonically_increasing_id() + sequence_offset + 1
    raw_columns = (
        col(name).cast(data_type) for name, data_type in EXTRACT_SCHEMAS[kind].items()
    )
    return changed_df.select(sequence_number, op, lit(changed_at), *raw_columns).toDF(
        *TABLE_SCHEMAS[_FEED_BY_KIND[kind]]
    )


def _summarize_diff(comparison_df: DataFrame, kind: str) -> DataFrame:
    in_old, in_new = col("before"), col("after")
    change_type = when(~bool_or(in_old), "added").when(~bool_or(in_new), "removed")
    return (
        comparison_df.groupBy(
            col(_KEY_COLUMN_BY_KIND[kind]).cast("string").alias("record_key")
        )
        .agg(
            change_type.otherwise("changed").alias("change"),
            count_if(~in_old).alias("rows_added"),
            count_if(~in_new).alias("rows_removed"),
        )
        .filter(col("rows_added") + col("rows_removed") > 0)
    )


def diff_extracts(
    spark: SparkSession,
    old_dir: str,
    new_dir: str,
    output_dir: str,
    changed_at: datetime,
    sequence_offset: int = 0,
) -> DataFrame:
    """Write the three change feeds to a new ``output_dir`` and return one row per changed record.

    Sequence numbers start above ``sequence_offset`` and have gaps. If the marts have consumed feeds
    before, pass their highest sequence number, or new changes are treated as duplicate or stale.
    """

    def diff_table(kind: str) -> DataFrame:
        comparison_df = materialize(_compare_extracts(spark, old_dir, new_dir, kind))
        feed_df = _build_change_feed(comparison_df, kind, changed_at, sequence_offset)
        feed_df.write.parquet(f"{output_dir}/{_FEED_BY_KIND[kind]}.parquet")
        return _summarize_diff(comparison_df, kind)

    summaries = run_concurrently(
        spark, (partial(diff_table, kind) for kind in _KEY_COLUMN_BY_KIND)
    )
    return union_with_label(
        {f"raw_{kind}": df for kind, df in zip(_KEY_COLUMN_BY_KIND, summaries)},
        "table_name",
    )
