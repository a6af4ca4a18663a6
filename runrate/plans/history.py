"""Maintain the subscription history (SCD Type 2) that each new extract would otherwise overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from runrate.operators.history import build_initial_versions, subscription_history
from runrate.plans.feeds import SUBSCRIPTION_FEED, get_change_log_name, record_changes
from runrate.sources.scratch import materialize
from runrate.sources.warehouse import Warehouse

HISTORY_TABLE = "subscription_history"


def record_history(
    warehouse: Warehouse, subscriptions: DataFrame, updates: DataFrame
) -> None:
    """Apply updates to the history table, initializing it from cleaned ``subscriptions`` if needed.

    Each subscription with a new update is replayed from its initial version and its logged updates,
    so late-arriving updates are applied in the correct order.
    """
    with warehouse.publish() as draft:
        if HISTORY_TABLE not in draft:
            draft.replace(HISTORY_TABLE, build_initial_versions(subscriptions))
        new_updates_df = record_changes(
            draft, HISTORY_TABLE, SUBSCRIPTION_FEED, updates
        )
        if new_updates_df is None:
            return
        affected_ids_df = materialize(
            new_updates_df.select("subscription_id").distinct()
        )
        initial_versions_df = draft.read(HISTORY_TABLE).filter(isnull("valid_from"))
        log_df = draft.read(get_change_log_name(HISTORY_TABLE))
        replay_inputs = (
            df.join(affected_ids_df, "subscription_id", "left_semi")
            for df in (initial_versions_df, log_df)
        )
        draft.replace_rows(
            HISTORY_TABLE, affected_ids_df, subscription_history(*replay_inputs)
        )
