"""Subscription risk, renewal and survival reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import history, lifecycle, recovery, renewals
from runrate.queries.defaults import (
    AS_OF,
    REFRESHED_AS_OF,
    load_subscription_history,
    load_models,
)
from runrate.rules import GRACE_DAYS


def documented_lifecycle(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compare the documented definitions of active and churned with the marts' lifecycle class."""
    models = load_models(spark, source, as_of)
    return lifecycle.documented_lifecycle(models.dim_subscriptions, models.as_of)


def at_risk_segment(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return unpaid subscriptions that have not churned yet, with the clients to contact."""
    models = load_models(spark, source, as_of)
    return lifecycle.at_risk_segment(
        models.dim_subscriptions, models.order_rows, models.as_of
    )


def renewal_rate(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute the share of terms ending each month that were renewed within the grace period."""
    models = load_models(spark, source, as_of)
    return renewals.compute_renewal_rate(
        models.order_rows, models.as_of, models.grace_days
    )


def grace_period_sensitivity(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute renewal rates for grace periods of 0 to 90 days to evaluate the 30-day default."""
    models = load_models(spark, source, as_of)
    return renewals.compute_grace_sensitivity(models.order_rows, models.as_of)


def subscription_base(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute each month's opening and closing subscription counts and churn rate."""
    models = load_models(spark, source, as_of)
    return lifecycle.base_by_month(
        models.dim_subscriptions, models.as_of, models.grace_days
    )


def mrr_by_lifecycle(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Break down last month's in-force MRR by active, cancelled and unpaid subscriptions."""
    models = load_models(spark, source, as_of)
    orders_df = models.valued_orders
    subscriptions_df = models.dim_subscriptions
    return lifecycle.mrr_by_lifecycle(orders_df, subscriptions_df, models.through)


def subscription_survival(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute subscription survival by start year, treating ongoing subscriptions as censored."""
    models = load_models(spark, source, as_of)
    return lifecycle.survival(models.dim_subscriptions, models.as_of)


def status_transitions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return status transitions in the stored history, such as from unpaid back to normal."""
    return history.status_transitions(load_subscription_history(spark, source, output))


def payment_recovery(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date = AS_OF,
    as_of: date = REFRESHED_AS_OF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return outstanding payment outcomes by month and the recovery rate within the grace period.

    The feed covers ``since`` (inclusive) to ``as_of`` (exclusive).
    """
    history_df = load_subscription_history(spark, source, output)
    return recovery.compute_payment_recovery(
        history_df, since, as_of - timedelta(days=1), grace_days
    )
