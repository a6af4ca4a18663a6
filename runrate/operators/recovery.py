"""Payment recovery: the outcome of each unpaid period in the subscription history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    last_day,
    lit,
    max_by,
    min_by,
    when,
)

from runrate import rules
from runrate.functions import money
from runrate.functions.dates import month_start, utc_date
from runrate.operators.history import with_next_version
from runrate.operators.ranges import with_running_count

OUTCOMES = ("recovered", "suspended", "cancelled", "deleted", "other", "still_open")


def _is_unpaid() -> Column:
    return col("status_raw").isin(*rules.AT_RISK_STATUSES)


def _payment_outcome() -> Column:
    """Classify how a version resolves the preceding open payment, or null if it is still unpaid."""
    status = col("status_raw")
    return (
        when(_is_unpaid(), None)
        .when(
            status.isNull() & (col("expire_date") >= utc_date("valid_from")),
            "recovered",
        )
        .when(status.isin(*rules.STATUS_CLASSES["CANCELLED"]), "cancelled")
        .when(status == "SUSPENDED", "suspended")
        .otherwise("other")
    )


def get_unpaid_periods(history: DataFrame) -> DataFrame:
    """Collapse consecutive unpaid versions to their first ``expiry``, ``outcome`` and ``ended_on``."""
    outcome = (
        when(col("was_deleted"), "deleted")
        .when(col("is_current"), "still_open")
        .otherwise(col("next"))
    )
    unpaid_df = with_next_version(
        history.filter(_is_unpaid()), history, _payment_outcome()
    )
    # Gaps and islands: versions in the same period have the same number of preceding period ends.
    period_end_flag = isnotnull("outcome").cast("int")
    numbered_df = with_running_count(
        unpaid_df.withColumn("outcome", outcome),
        "subscription_id",
        ["version"],
        period_end_flag,
    )
    return numbered_df.groupBy("subscription_id", col("preceding").alias("run_no")).agg(
        min_by("expire_date", "version").alias("expiry"),
        F.max("outcome").alias("outcome"),
        max_by(utc_date("valid_to"), "version").alias("ended_on"),
    )


def compute_payment_recovery(
    history: DataFrame,
    start_date: date,
    end_date: date,
    grace_days: int = rules.GRACE_DAYS,
) -> DataFrame:
    """Count unpaid periods by expiry month and outcome, with the grace-period recovery rate.

    The history covers ``start_date`` to ``end_date``. A month's rate is null unless all of its
    grace periods fall within that range, because recoveries outside it cannot be observed.
    """
    outcome = col("outcome")
    month = col("expiry_month")
    is_within_grace = datediff("ended_on", "expiry") <= grace_days
    recovered_in_grace = count_if((outcome == "recovered") & is_within_grace)
    is_fully_observed = (month >= start_date) & (
        datediff(lit(end_date), last_day(month)) >= grace_days
    )
    return (
        get_unpaid_periods(history)
        .withColumn("expiry_month", month_start("expiry"))
        .groupBy(month)
        .agg(
            count("*").alias("runs"),
            *(count_if(outcome == name).alias(name) for name in OUTCOMES),
            recovered_in_grace.alias("recovered_in_grace"),
            when(
                is_fully_observed, money.percent(recovered_in_grace, count("*"))
            ).alias("recovery_pct"),
        )
    )
