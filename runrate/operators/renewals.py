"""Subscription renewal metrics derived from order lines alone.

A *term* is a (subscription, expiry date) pair paid for by at least one order line. Duplicate lines
do not affect the results, so ``orders`` does not need to be deduplicated.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    when,
)

from runrate.functions import money
from runrate.functions.dates import month_start
from runrate.rules import GRACE_DAYS


def filter_term_lines(orders: DataFrame) -> DataFrame:
    """Return dated, recurring subscription lines, including free lines and excluding refunds."""
    recurring_df = orders.filter(
        (col("flag_recurring") == 1) & (col("productprice") >= 0)
    )
    return recurring_df.dropna(subset=["subscription_id", "orderdate", "expiredate"])


def subscription_terms(
    orders: DataFrame, *measures: Column, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return one row per term with ``days_to_renew`` from expiry, ``is_renewed`` and ``measures``.

    A term is renewed if a term with a later expiry was ordered by the end of its grace period. Only
    the earliest such order matters, so a running minimum avoids a self-join.
    """
    # There is one row per expiry date, so the date range bounds each subscription's window size.
    later_terms_window = (
        Window.partitionBy("subscription_id")
        .orderBy(desc("expiredate"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_to_renew = datediff(
        F.min("first_ordered").over(later_terms_window), "expiredate"
    )
    return (
        filter_term_lines(orders)
        .groupBy("subscription_id", "expiredate")
        .agg(F.min("orderdate").alias("first_ordered"), *measures)
        .withColumn("days_to_renew", days_to_renew)
        .withColumn("is_renewed", (col("days_to_renew") <= grace_days).eqNullSafe(True))
    )


def is_past_grace_period(as_of: date, grace_days: int = GRACE_DAYS) -> Column:
    """Return a predicate for terms whose grace period ended before ``as_of``."""
    return col("expiredate") < as_of - timedelta(days=grace_days)


def compute_renewal_rate(
    orders: DataFrame, as_of: date, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Compute the renewal rate per expiry month for terms past their grace period."""
    terms_due = count("*")
    terms_renewed = count_if("is_renewed")
    return (
        subscription_terms(orders, grace_days=grace_days)
        .filter(is_past_grace_period(as_of, grace_days))
        .groupBy(month_start("expiredate").alias("expiry_month"))
        .agg(
            terms_due.alias("terms_due"),
            terms_renewed.alias("terms_renewed"),
            money.percent(terms_renewed, terms_due).alias("renewal_rate_pct"),
        )
    )


def compute_grace_sensitivity(
    orders: DataFrame,
    as_of: date,
    grace_periods: Sequence[int] = (0, 7, 14, 30, 60, 90),
) -> DataFrame:
    """Compute the renewal rate for each candidate grace period, to show the effect of extending it.

    All candidates use the same terms: those past the longest grace period. ``came_back_later``
    counts terms classified as churned under a candidate although a later term was then ordered.
    """
    days_to_renew = col("days_to_renew")
    grace_days = col("grace_days")
    term_count = col("count")
    terms_renewed = F.sum(when(days_to_renew <= grace_days, term_count).otherwise(0))
    return (
        subscription_terms(orders)
        .filter(is_past_grace_period(as_of, max(grace_periods)))
        .groupBy(days_to_renew)
        .count()
        .withColumn("grace_days", explode(lit(list(grace_periods))))
        .groupBy(grace_days)
        .agg(
            F.sum(term_count).alias("terms_due"),
            terms_renewed.alias("terms_renewed"),
            F.sum(when(days_to_renew > grace_days, term_count).otherwise(0)).alias(
                "came_back_later"
            ),
            money.percent(terms_renewed, F.sum(term_count)).alias("renewal_rate_pct"),
        )
    )
