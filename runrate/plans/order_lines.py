"""Merge incoming rows and corrections into stored tables of clean order lines."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnull, struct, xxhash64

from runrate.functions.dates import month_start
from runrate.functions.parsing import parse_date
from runrate.operators import changes, cleaning
from runrate.operators.bands import get_partition_count
from runrate.operators.conversion import rejected_rows
from runrate.operators.frames import null_safe_semi_join, null_safe_anti_join
from runrate.plans.branches import run_concurrently
from runrate.plans.feeds import ORDER_FEED, get_change_log_name, record_changes
from runrate.plans.quarantine import get_quarantine_name
from runrate.sources.schemas import ORDER_LINE_COLUMNS
from runrate.sources.scratch import materialize, staged
from runrate.sources.warehouse import Draft, Warehouse, collect_distinct_months

CLEAN_ORDERS_TABLE = "clean_orders"

# Larger batches have too many hashes to broadcast, so prefiltering by hash would add a shuffle.
SMALL_BATCH = 500_000


def _with_order_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_month", month_start("orderdate"))


def _prefilter_by_hash(stored_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter a large table of stored lines to those whose hash matches a line in a small batch.

    Joining on all columns would shuffle every stored line. A semi join on the hash leaves very few
    candidates, and runs during the scan if the batch's hashes are small enough to broadcast.
    """
    row_hash = xxhash64(*ORDER_LINE_COLUMNS).alias("digest")
    return stored_lines.select(*ORDER_LINE_COLUMNS, row_hash).join(
        lines.select(row_hash), "digest", "left_semi"
    )


def _read_known_lines(draft: Draft, table: str, raw_orders: DataFrame) -> DataFrame:
    """Read the lines in the table or its change log that could match a line in the batch."""
    # Wrap the month in a struct so that collect_set does not drop nulls.
    month = struct(month_start(parse_date(col("orderdate"))))
    batch_stats = (
        collect_set(month),
        F.min("client_id"),
        F.max("client_id"),
        count("*"),
    )
    month_structs, min_client_id, max_client_id, row_count = raw_orders.agg(
        *batch_stats
    ).first()
    months = {month for (month,) in month_structs}
    known_lines = draft.read(table, months, private=True).select(*ORDER_LINE_COLUMNS)
    if get_change_log_name(table) in draft:
        logged_changes = cleaning.cast_orders(
            draft.read(get_change_log_name(table), months)
        )
        known_lines = known_lines.unionByName(
            logged_changes.select(*ORDER_LINE_COLUMNS)
        )
    # Files are sorted by client, so this lets Parquet skip data outside the batch's client range.
    candidates = known_lines.filter(
        isnull("client_id") | col("client_id").between(min_client_id, max_client_id)
    )
    return (
        _prefilter_by_hash(candidates, cleaning.cast_orders(raw_orders))
        if row_count <= SMALL_BATCH
        else candidates
    )


def land(
    draft: Draft,
    table: str,
    raw_orders: DataFrame,
    to_table_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame | None:
    """Append the new lines in ``raw_orders`` to a table and return them, or None if there are none.

    Deduplication uses only the table and its change log as state, so duplicates are detected
    however late they arrive and deleted lines are not reinserted. Only the batch's months are
    scanned. Unparseable rows are appended to the quarantine table. ``to_table_rows`` converts
    clean lines to rows of the target table.
    """

    def append_new_lines() -> DataFrame | None:
        if table not in draft:
            return draft.append(
                table,
                _with_order_month(to_table_rows(cleaning.clean_orders(raw_orders))),
            )
        lines = to_table_rows(
            cleaning.get_new_orders(
                raw_orders, _read_known_lines(draft, table, raw_orders)
            )
        )
        with staged(draft.spark, _with_order_month(lines)) as new_lines:
            return draft.append(table, new_lines)

    rejected = rejected_rows(raw_orders, "raw_orders")
    append_rejected = partial(draft.append, get_quarantine_name(table), rejected)
    appended, _ = run_concurrently(draft.spark, [append_new_lines, append_rejected])
    return appended


def append_new_orders(draft: Draft, raw_orders: DataFrame) -> None:
    """Clean raw orders and append them to the clean orders table, skipping duplicates."""
    land(draft, CLEAN_ORDERS_TABLE, raw_orders, _with_order_month)


def _get_effective_changes(
    draft: Draft, table: str, new_changes: DataFrame
) -> DataFrame:
    """Return the lines that newly logged changes actually insert or delete, with their ``op``."""
    months = collect_distinct_months(new_changes, "order_month")
    logged_changes = cleaning.cast_orders(
        ORDER_FEED.tail(draft.read(get_change_log_name(table), months), new_changes)
    )
    matching_changes = null_safe_semi_join(
        logged_changes, cleaning.cast_orders(new_changes), ORDER_LINE_COLUMNS
    )
    latest_changes = changes.get_latest_changes(
        matching_changes, ORDER_LINE_COLUMNS, "change_id"
    ).join(new_changes, "change_id", "left_semi")
    with staged(
        draft.spark, latest_changes.select(*ORDER_LINE_COLUMNS, "op")
    ) as staged_changes:
        existing = _prefilter_by_hash(
            draft.read(table, months, private=True), staged_changes
        )
        inserts = null_safe_anti_join(
            staged_changes.filter(col("op") == changes.INSERT),
            existing,
            ORDER_LINE_COLUMNS,
        )
        deletes = null_safe_semi_join(
            staged_changes.filter(col("op") == changes.DELETE),
            existing,
            ORDER_LINE_COLUMNS,
        )
        return materialize(
            _with_order_month(cleaning.flag_revenue_valid(inserts.union(deletes)))
        )


def apply_changes(
    draft: Draft,
    table: str,
    order_changes: DataFrame,
    to_table_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame | None:
    """Merge order changes into a table and return the inserted and deleted lines, if any.

    ``to_table_rows`` converts clean lines to rows of the target table. Unmatched deletes and
    inserts of existing lines are logged but do not modify the table's files.
    """
    new_changes = record_changes(draft, table, ORDER_FEED, order_changes)
    if new_changes is None:
        return None
    effective_changes = _get_effective_changes(draft, table, new_changes)
    if not (months := collect_distinct_months(effective_changes, "order_month")):
        return None
    deletes = effective_changes.filter(col("op") == changes.DELETE).select(
        *ORDER_LINE_COLUMNS
    )
    inserts = effective_changes.filter(col("op") == changes.INSERT).select(
        *cleaning.CLEAN_ORDER_COLUMNS
    )
    draft.replace_rows(table, deletes, to_table_rows(inserts), months)
    return effective_changes


def merge_changes(warehouse: Warehouse, order_changes: DataFrame) -> None:
    """Merge inserts and deletes into the clean orders table."""
    with warehouse.publish() as draft:
        apply_changes(draft, CLEAN_ORDERS_TABLE, order_changes, _with_order_month)
