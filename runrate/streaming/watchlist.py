"""Streaming watchlist of subscriptions with open payments, tolerant of out-of-order updates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from runrate.operators.changes import UPSERT, subscription_update_faults
from runrate.operators.cleaning import clean_subscriptions
from runrate.operators.conversion import has_any_error, get_invalid_rows
from runrate.operators.lifecycle import is_recoverable
from runrate.operators.marts import dim_subscriptions, is_past_grace
from runrate.plans.quarantine import get_quarantine_name
from runrate.sources.warehouse import Draft, Warehouse
from runrate.streaming import sink

WATCHLIST_TABLE = "at_risk_watchlist"
QUARANTINE_TABLE = get_quarantine_name("subscription_updates")


def _build_watchlist_entries(raw_df: DataFrame, as_of: date) -> DataFrame:
    subscriptions = clean_subscriptions(raw_df, as_of, keep=["update_id", "changed_at"])
    return (
        dim_subscriptions(subscriptions, as_of)
        .filter(is_recoverable())
        .withColumnRenamed("update_id", "last_update_id")
        .select(
            "subscription_id",
            "status_raw",
            "expire_date",
            "last_update_id",
            "changed_at",
        )
    )


def _prepare_watchlist(draft: Draft, raw_subscriptions: DataFrame, as_of: date) -> None:
    """Initialize the watchlist from the extract or, if it exists, remove newly churned entries."""
    previous_as_of = date.fromisoformat(
        draft.progress.get("watchlist_as_of", str(as_of))
    )
    if as_of < previous_as_of:
        raise ValueError(
            f"The list is as of {previous_as_of} and cannot go back to {as_of}"
        )
    if WATCHLIST_TABLE not in draft:
        null_update_columns = {
            "update_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp"),
        }
        draft.replace(
            WATCHLIST_TABLE,
            _build_watchlist_entries(
                raw_subscriptions.withColumns(null_update_columns), as_of
            ),
        )
    elif as_of > previous_as_of:
        draft.replace(
            WATCHLIST_TABLE, draft.read(WATCHLIST_TABLE).filter(~is_past_grace(as_of))
        )
    draft.progress["watchlist_as_of"] = str(as_of)


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per subscription, plus each invalid update as its own row.

    The state store also retains deletes, so a late update cannot restore a deleted subscription.
    """
    invalid_update_id = when(
        has_any_error(subscription_update_faults()), col("update_id")
    )
    return (
        updates.groupBy("subscription_id", invalid_update_id.alias("unusable_id"))
        .agg(max_by(struct(*updates.columns), "update_id").alias("latest"))
        .select("latest.*")
    )


def watch_at_risk(
    updates: DataFrame,
    raw_subscriptions: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    every: str | None = None,
) -> StreamingQuery:
    """Stream updates into ``at_risk_watchlist``. Restart with a later ``as_of`` as days pass."""

    def process_batch(draft: Draft, batch_df: DataFrame, _batch_number: int) -> None:
        error_checks = subscription_update_faults()
        invalid_df = get_invalid_rows(batch_df, error_checks)
        if QUARANTINE_TABLE in draft:
            invalid_df = invalid_df.join(
                draft.read(QUARANTINE_TABLE), "update_id", "left_anti"
            )
        draft.append(QUARANTINE_TABLE, invalid_df)

        valid_df = batch_df.filter(~has_any_error(error_checks))
        entries_df = _build_watchlist_entries(
            valid_df.filter(col("op") == UPSERT), as_of
        )
        draft.replace_rows(
            WATCHLIST_TABLE, valid_df.select("subscription_id"), entries_df
        )

    with warehouse.publish() as draft:
        _prepare_watchlist(draft, raw_subscriptions, as_of)
    latest_updates = _get_latest_updates(updates)
    return sink.start(
        latest_updates, warehouse, "watch_at_risk", process_batch, "update", every
    )
