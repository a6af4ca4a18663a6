"""Subscription lifecycle: at-risk segments, time-based status changes and survival analysis."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    product,
    when,
    year,
)

from runrate import rules
from runrate.functions import money
from runrate.functions.dates import month_number, month_number_of, months_from
from runrate.operators.cleaning import class_by_expiry
from runrate.operators.in_force import explode_months, terms
from runrate.operators.marts import dim_subscriptions, get_client_subscription_pairs
from runrate.sources.scratch import materialize


def is_recoverable() -> Column:
    """Check whether a subscription has an outstanding payment but has not churned yet."""
    return col("is_at_risk") & ~col("is_churned")


def documented_lifecycle(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return active and churned flags per the documented business rules, alongside the mart values.

    The documented rules count more statuses as active and treat cancellation as immediate churn.
    """
    status = col("status_raw")
    has_active_status = status.isNull() | ~status.isin(
        *rules.DOCUMENTED_INACTIVE_STATUSES
    )
    is_unexpired = (col("expire_date") >= as_of).eqNullSafe(True)
    return subscriptions.select(
        "subscription_id",
        "subscription_status_clean",
        "is_churned",
        (is_unexpired & has_active_status).alias("is_active_documented"),
        (status.eqNullSafe("CANCELLED") | col("is_churned")).alias(
            "is_churned_documented"
        ),
    )


def at_risk_segment(
    subscriptions: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per recoverable subscription and client; the client is null without orders."""
    at_risk = subscriptions.filter(is_recoverable()).select(
        "subscription_id",
        "status_raw",
        "expire_date",
        datediff("expire_date", lit(as_of)).alias("days_to_expiry"),
    )
    # A subscription with many clients skews the join. Spark can split that partition in an inner
    # join but not in a left join.
    matched = materialize(
        get_client_subscription_pairs(orders).join(at_risk, "subscription_id")
    )
    matched_ids = matched.select("subscription_id").distinct()
    unmatched = at_risk.join(matched_ids, "subscription_id", "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def mrr_by_lifecycle(
    facts: DataFrame, subscriptions: DataFrame, month: date
) -> DataFrame:
    """Break down one month's MRR in force by subscription lifecycle class.

    MRR ignores subscription status, so this shows how much is already cancelled or unpaid. Lines
    with a null subscription ID are ``UNLINKED``, and those with an unmatched ID are ``UNKNOWN``.
    """
    active_terms = terms(facts, month).filter(col("end") > month_number_of(month))
    lifecycle_class = coalesce(
        "subscription_status_clean",
        when(isnull("subscription_id"), "UNLINKED").otherwise(rules.UNKNOWN),
    )
    # This unpartitioned window is safe because its input has only one row per class.
    share_pct = money.percent(col("mrr"), F.sum("mrr").over(Window.partitionBy()))
    return (
        active_terms.groupBy("subscription_id")
        .agg(F.sum("mrr").alias("mrr"))
        .join(subscriptions, "subscription_id", "left")
        .groupBy(lifecycle_class.alias("lifecycle_class"))
        .agg(
            count("subscription_id").alias("subscriptions"),
            money.total("mrr").alias("mrr"),
            money.zero_if_null(F.sum(when(is_recoverable(), col("mrr")))).alias(
                "at_risk_mrr"
            ),
        )
        .withColumn("share_pct", share_pct)
    )


def base_by_month(
    subscriptions: DataFrame, as_of: date, grace_days: int = rules.GRACE_DAYS
) -> DataFrame:
    """Compute monthly opening, started, churned and closing subscription counts and churn rate.

    A subscription is counted from its start until it churns, with churn dated by its expiry.
    Subscriptions with no start date, or one after their expiry, are excluded. A month is pending
    while any of its expiries may be in the grace period on ``as_of``, and metrics that depend on
    a pending month are null.
    """
    cutoff_month = month_number_of(as_of)
    first_pending_month = (as_of - timedelta(days=grace_days)).replace(day=1)
    is_final = col("month_date") < first_pending_month
    start_month = month_number("start_date")
    churn_month = when(col("is_churned"), month_number("expire_date"))
    lifetime_spans = (
        subscriptions.filter(~(col("start_date") > col("expire_date")).eqNullSafe(True))
        .filter(start_month < cutoff_month)
        .groupBy(start_month.alias("start"), churn_month.alias("churn"))
        .count()
        .withColumn("end", least(col("churn") + 1, lit(cutoff_month)))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    month = col("month_no")
    opening = count_where(month > col("start"))
    churned = count_where(month == col("churn"))
    return (
        explode_months(lifetime_spans)
        .groupBy("month_date")
        .agg(
            when(col("month_date") <= first_pending_month, opening).alias("opening"),
            count_where(month == col("start")).alias("started"),
            when(is_final, churned).alias("churned"),
            when(is_final, F.sum("count") - churned).alias("closing"),
            when(is_final, money.percent(churned, opening)).alias("churn_rate_pct"),
        )
    )


def roll_forward(
    subscriptions: DataFrame, as_of: date, grace_days: int = rules.GRACE_DAYS
) -> DataFrame:
    """Reclassify the subscription dimension to match a full rebuild on ``as_of``."""
    status = col("subscription_status_clean")
    new_status = when(
        status.isin(*rules.EXPIRY_CLASSES), class_by_expiry(as_of)
    ).otherwise(status)
    reclassified = subscriptions.withColumn("subscription_status_clean", new_status)
    return dim_subscriptions(reclassified, as_of, grace_days)


def get_time_based_changes(
    subscriptions: DataFrame, as_of: date, grace_days: int = rules.GRACE_DAYS
) -> DataFrame:
    """Return subscriptions whose class or churn flag changes by ``as_of`` due to time alone."""
    status = col("subscription_status_clean")
    is_churned = col("is_churned")
    snapshot = subscriptions.withColumns(
        {"status_before": status, "churned_before": is_churned}
    )
    return (
        roll_forward(snapshot, as_of, grace_days)
        .filter(
            (status != col("status_before")) | (is_churned != col("churned_before"))
        )
        .select(
            "subscription_id",
            "expire_date",
            "status_before",
            status.alias("status_after"),
            is_churned.alias("churned_after"),
        )
    )


def survival(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier survival curves per start year, censoring non-churned subscriptions."""
    observation_end = least("expire_date", lit(as_of))
    exit_counts = (
        subscriptions.filter(
            isnotnull("expire_date") & (col("start_date") <= observation_end)
        )
        .groupBy(
            year("start_date").alias("start_year"),
            months_from("start_date", observation_end).alias("age_months"),
        )
        .agg(count("*").alias("exits"), count_if("is_churned").alias("churned"))
    )
    cohort_window = Window.partitionBy("start_year")
    conditional_survival = 1 - col("churned") / col("exposed")
    return exit_counts.withColumn(
        "exposed", F.sum("exits").over(cohort_window.orderBy(desc("age_months")))
    ).select(
        "start_year",
        "age_months",
        "exposed",
        "churned",
        (col("exits") - col("churned")).alias("censored"),
        product(conditional_survival)
        .over(cohort_window.orderBy("age_months"))
        .alias("survival"),
    )
