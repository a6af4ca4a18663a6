"""Track which changes have been processed for each stored table.

Each table has a change log for applied changes and a quarantine table for invalid ones.
The log makes replaying a feed idempotent and prevents a late-arriving change from
overwriting a newer one.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from runrate.operators import changes
from runrate.operators.conversion import has_any_error, get_invalid_rows
from runrate.plans.branches import run_concurrently
from runrate.plans.quarantine import get_quarantine_name
from runrate.sources.warehouse import TABLE_LAYOUTS, Draft, collect_distinct_months


@dataclass(frozen=True)
class FeedSpec:
    """The sequence column and validation rules of a change feed.

    If ``month`` is set, the log is partitioned by it and each batch reads only its own months.
    """

    sequence: str
    faults: Callable[[], dict[str, Column]]
    month: Callable[[], Column] | None = None

    def tail(self, log_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the log entries at or above the batch's minimum sequence number.

        Only these can duplicate or supersede a change in the batch. The log is appended roughly in
        sequence order, so predicate pushdown skips its older Parquet row groups.
        """
        (min_sequence,) = batch_df.agg(F.min(self.sequence)).first()
        return log_df.filter(col(self.sequence) >= lit(min_sequence))


ORDER_FEED = FeedSpec(
    "change_id", changes.order_change_faults, changes.order_change_month
)
SUBSCRIPTION_FEED = FeedSpec("update_id", changes.subscription_update_faults)
PRODUCT_FEED = FeedSpec("update_id", changes.product_update_faults)


def get_change_log_name(table: str) -> str:
    """Return the name of the change log table for ``table``."""
    return f"{table}_changes"


def record_changes(
    draft: Draft, table: str, feed: FeedSpec, batch_df: DataFrame
) -> DataFrame | None:
    """Log or quarantine new changes for ``table`` and return the valid ones, if any."""

    def append_new_rows(target_table: str, df: DataFrame) -> DataFrame | None:
        if target_table in draft:
            months = (
                collect_distinct_months(df, TABLE_LAYOUTS[target_table].month)
                if target_table in TABLE_LAYOUTS
                else None
            )
            existing_df = feed.tail(draft.read(target_table, months), batch_df)
            df = df.join(existing_df, feed.sequence, "left_anti")
        return draft.append(target_table, df.distinct())

    log_table = get_change_log_name(table)
    error_conditions = feed.faults()
    valid_df = batch_df.filter(~has_any_error(error_conditions))
    if feed.month:
        valid_df = valid_df.withColumn(TABLE_LAYOUTS[log_table].month, feed.month())
    logged_df, _ = run_concurrently(
        draft.spark,
        [
            partial(append_new_rows, log_table, valid_df),
            partial(
                append_new_rows,
                get_quarantine_name(log_table),
                get_invalid_rows(batch_df, error_conditions),
            ),
        ],
    )
    return logged_df


def reset_table(
    draft: Draft, table: str, df: DataFrame, recluster: bool = True
) -> None:
    """Overwrite a table from an extract, dropping its change log and quarantined changes."""
    draft.replace(table, df, recluster)
    draft.forget(
        get_change_log_name(table), get_quarantine_name(get_change_log_name(table))
    )
