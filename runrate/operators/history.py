"""Versioned (SCD Type 2) history of each subscription's status and expiry.

A subscription's *events* are its extract row followed by its updates. Each sets a *state*: status
and expiry, or null for a deletion. An event whose state differs from the previous one is a
*change*; it closes the current version and, unless it is a deletion, opens the next.

Updates can be heavily skewed towards one subscription, so events are range-partitioned (see
``ranges``).
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from runrate.functions import money
from runrate.functions.dates import SECONDS_PER_DAY
from runrate.functions.parsing import parse_date
from runrate.operators.changes import UPSERT
from runrate.operators.cleaning import trimmed_status
from runrate.operators.ranges import assign_range_partitions
from runrate.rules import STATUS_CODES

_RANGE_KEYS = ["subscription_id", "range_no"]


def build_initial_versions(subscriptions: DataFrame) -> DataFrame:
    """Build the initial history for cleaned subscriptions that have no updates yet."""
    null_timestamp = lit(None).cast("timestamp")
    return subscriptions.select(
        "subscription_id",
        lit(1).alias("version"),
        "status_raw",
        "expire_date",
        null_timestamp.alias("valid_from"),
        null_timestamp.alias("valid_to"),
        lit(True).alias("is_current"),
        lit(False).alias("was_deleted"),
    )


def _union_events(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Union extract and update events. Extract events have a null ``update_id`` and sort first."""
    extract_events = subscriptions.select(
        "subscription_id", struct("status_raw", "expire_date").alias("state")
    )
    new_state = struct(
        trimmed_status().alias("status_raw"),
        parse_date(col("expire_date")).alias("expire_date"),
    )
    update_events = updates.select(
        "subscription_id",
        when(col("op") == UPSERT, new_state).alias("state"),
        "update_id",
        struct("changed_at", (col("op") != UPSERT).alias("deletes")).alias("moment"),
    )
    return update_events.unionByName(extract_events, allowMissingColumns=True)


def _differs_from_previous(
    state_col: str, previous_state_col: str, window: WindowSpec
) -> Column:
    return ~equal_null(state_col, lag(previous_state_col).over(window))


def _compute_range_boundary_state(events: DataFrame) -> DataFrame:
    """Compute the boundary state for each range partition of a subscription's events.

    Each row records whether the range's first event is a change, the number of versions opened in
    earlier ranges, and when the first change after the range occurred.
    """
    is_inner_change = col("differs") & ~col("is_head")
    range_summaries = events.groupBy(*_RANGE_KEYS).agg(
        max_by("state", "is_head").alias("head_state"),
        max_by("moment", "is_head").alias("head_moment"),
        max_by("state", "position").alias("last_state"),
        count_if(is_inner_change & isnotnull("state")).alias("inner_versions"),
        min_by("moment", when(is_inner_change, col("position"))).alias("inner_moment"),
    )
    asc_window = Window.partitionBy("subscription_id").orderBy("range_no")
    desc_window = Window.partitionBy("subscription_id").orderBy(desc("range_no"))
    preceding = (Window.unboundedPreceding, -1)

    head_changes = col("head_changes")
    version_count = col("inner_versions") + (
        head_changes & isnotnull("head_state")
    ).cast("int")
    first_change = when(head_changes, col("head_moment")).otherwise(col("inner_moment"))
    next_change = last(first_change, ignorenulls=True).over(
        desc_window.rowsBetween(*preceding)
    )
    return range_summaries.withColumn(
        "head_changes", _differs_from_previous("head_state", "last_state", asc_window)
    ).select(
        *_RANGE_KEYS,
        head_changes,
        F.sum(version_count)
        .over(asc_window.rowsBetween(*preceding))
        .alias("earlier_versions"),
        next_change.alias("next_change"),
    )


def subscription_history(subscriptions: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the version history from cleaned subscriptions and valid, deduplicated updates.

    ``was_deleted`` is true for versions closed by a deletion rather than by a newer version.
    """
    range_window = Window.partitionBy(*_RANGE_KEYS).orderBy("update_id")
    position = row_number().over(range_window)
    events = assign_range_partitions(
        _union_events(subscriptions, updates), "subscription_id", "update_id"
    ).withColumns(
        {
            "position": position,
            "is_head": position == 1,
            "differs": _differs_from_previous("state", "state", range_window),
        }
    )
    changes = events.join(_compute_range_boundary_state(events), _RANGE_KEYS).filter(
        when(col("is_head"), col("head_changes")).otherwise(col("differs"))
    )
    version = zeroifnull("earlier_versions") + count("state").over(range_window)
    closing_change = coalesce(lead("moment").over(range_window), "next_change")
    return (
        changes.withColumns({"version": version.cast("int"), "ending": closing_change})
        .filter(isnotnull("state"))
        .select(
            "subscription_id",
            "version",
            "state.*",
            col("moment.changed_at").alias("valid_from"),
            col("ending.changed_at").alias("valid_to"),
            isnull("ending").alias("is_current"),
            col("ending.deletes").eqNullSafe(True).alias("was_deleted"),
        )
    )


def with_next_version(
    versions: DataFrame, history: DataFrame, value: Column
) -> DataFrame:
    """Add a ``next`` column holding ``value`` from the next version in ``history``, if any."""
    # Unlike a window, joining on version distributes a skewed subscription across all tasks.
    previous_version = (col("version") - 1).alias("version")
    next_versions = history.select(
        "subscription_id", previous_version, value.alias("next")
    )
    return versions.join(next_versions, ["subscription_id", "version"], "left")


def status_transitions(history: DataFrame) -> DataFrame:
    """Count transitions between statuses, showing how many outstanding payments are recovered.

    Null statuses are labelled ``NONE`` and unrecognised codes ``OTHER``. A deletion counts as a
    transition to ``DELETED``, even if the subscription is recreated at the same timestamp.
    ``avg_days`` is the mean time since the previous version, and ``share_pct`` is the percentage
    of all transitions from the same status.
    """
    status = col("status_raw")
    status_label = (
        when(status.isNull(), "NONE")
        .when(status.isin(*STATUS_CODES), status)
        .otherwise("OTHER")
    )
    seconds = unix_seconds("valid_to") - unix_seconds("valid_from")
    total_transitions = F.sum("moves").over(Window.partitionBy("from_status"))
    to_status = when(col("was_deleted"), "DELETED").otherwise(col("next"))
    return (
        with_next_version(history.filter(~col("is_current")), history, status_label)
        .withColumns({"from_status": status_label, "to_status": to_status})
        .filter(col("from_status") != col("to_status"))
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("moves"),
            money.ratio(F.sum(seconds), count(seconds) * SECONDS_PER_DAY).alias(
                "avg_days"
            ),
        )
        .withColumn("share_pct", money.percent(col("moves"), total_transitions))
    )
