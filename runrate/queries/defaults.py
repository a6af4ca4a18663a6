"""Defaults for queries called without a date or output folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.plans.history import HISTORY_TABLE, record_history
from runrate.plans.models import Models, StoredModels
from runrate.rules import GRACE_DAYS
from runrate.sources.scratch import create_scratch_folder
from runrate.sources.tables import read_table
from runrate.sources.warehouse import Warehouse

# The day after the extracts were taken, and the day after the feeds end.
AS_OF = date(2026, 7, 1)
REFRESHED_AS_OF = date(2026, 10, 1)


def load_models(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    grace_days: int | None = None,
) -> Models:
    """Load the models from a folder containing either raw tables or built marts.

    Built marts use their stored ``as_of`` and ``grace_days`` unless the caller overrides them.
    """
    snapshot = Warehouse(spark, source).snapshot()
    as_of = as_of or date.fromisoformat(snapshot.progress.get("as_of", str(AS_OF)))
    if grace_days is None:
        grace_days = snapshot.progress.get("grace_days", GRACE_DAYS)
    if snapshot.tables():
        return StoredModels(snapshot, as_of, grace_days)
    return Models.from_source(spark, source, as_of, grace_days)


def get_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Return the warehouse at ``output``, or by default a temporary, application-scoped one."""
    return Warehouse(spark, output or create_scratch_folder(spark).location)


def load_subscription_history(
    spark: SparkSession, source: str, output: str | None
) -> DataFrame:
    """Apply the source's updates to the subscription history table and return it."""
    warehouse = get_warehouse(spark, output)
    updates = read_table(spark, source, "subscription_updates")
    record_history(warehouse, load_models(spark, source).stg_subscriptions, updates)
    return warehouse.read(HISTORY_TABLE)
