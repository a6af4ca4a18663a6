"""The ten headline revenue KPIs. ``revenue`` is any table of revenue rows (see ``marts``).

To limit skew, clients are counted in two stages. Aggregating by client first reduces a high-volume
client to a few rows per task before the shuffle by month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    min_by,
)

from runrate.functions import money
from runrate.functions.dates import month_start, months_from
from runrate.operators.marts import (
    aggregate_client_months,
    get_client_subscription_pairs,
)
from runrate.rules import RETENTION_OFFSETS


def total_mrr(revenue: DataFrame) -> DataFrame:
    """Sum MRR per month."""
    return revenue.groupBy("month_date").agg(money.total("mrr").alias("total_mrr"))


def mrr_growth(revenue: DataFrame) -> DataFrame:
    """Compute the percentage change in MRR from the previous month that has revenue rows."""
    # This unpartitioned window is safe because its input has only one row per month.
    month_window = Window.orderBy(asc_nulls_first("month_date"))
    mrr = col("mrr")
    previous_mrr = col("prev_mrr")
    return (
        total_mrr(revenue)
        .withColumnRenamed("total_mrr", "mrr")
        .withColumn("prev_mrr", lag(mrr).over(month_window))
        .withColumn("mrr_growth_pct", money.percent(mrr - previous_mrr, previous_mrr))
    )


def new_mrr(revenue: DataFrame) -> DataFrame:
    """Sum clients' first-month MRR per month, isolating revenue from acquisition."""
    return (
        aggregate_client_months(revenue.dropna(subset=["month_date"]))
        .groupBy("client_id")
        .agg(
            F.min("month_date").alias("month_date"),
            min_by("mrr", "month_date").alias("mrr"),
        )
        .groupBy("month_date")
        .agg(money.total("mrr").alias("new_mrr"))
    )


def active_base(subscriptions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row counting active subscriptions and the distinct clients who ordered them."""
    active = subscriptions.filter(col("subscription_status_clean") == "ACTIVE")
    active_pairs = get_client_subscription_pairs(orders).join(
        active, "subscription_id", "left_semi"
    )
    client_ids = active_pairs.select("client_id").distinct()
    combined = client_ids.unionByName(
        active.select("subscription_id"), allowMissingColumns=True
    )
    return combined.agg(
        count("client_id").alias("active_clients"),
        count("subscription_id").alias("active_subscriptions"),
    )


def arpu(revenue: DataFrame) -> DataFrame:
    """Compute the average MRR per ordering client for each month."""
    return (
        aggregate_client_months(revenue)
        .groupBy("month_date")
        .agg(
            money.total("mrr").alias("total_mrr"),
            count("client_id").alias("active_clients"),
        )
        .withColumn("arpu", money.ratio(col("total_mrr"), col("active_clients")))
    )


def _churn_events(subscriptions: DataFrame, month_col: str) -> DataFrame:
    churned = subscriptions.filter("is_churned")
    return churned.select(
        "subscription_id", month_start("expire_date").alias(month_col)
    )


def churned_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Count churned subscriptions by expiry month."""
    events = _churn_events(subscriptions, "churn_month")
    return events.groupBy("churn_month").agg(count("*").alias("churned_subscriptions"))


def customer_churn_rate(
    revenue: DataFrame, subscriptions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute clients with a churned subscription as a percentage of each month's ordering clients.

    Churned clients are not a subset of ordering clients, so the rate can exceed 100%.
    """

    def count_monthly_clients(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("month_date").agg(
            count_distinct("client_id").alias(output_col)
        )

    client_churn = get_client_subscription_pairs(orders).join(
        _churn_events(subscriptions, "month_date"), "subscription_id"
    )
    rate = money.percent(col("churned_clients"), col("active_clients"))
    return (
        count_monthly_clients(revenue, "active_clients")
        .join(
            count_monthly_clients(client_churn, "churned_clients"), "month_date", "left"
        )
        .fillna({"churned_clients": 0})
        .withColumn("churn_rate_pct", rate)
    )


def cross_sell_rate(revenue: DataFrame, min_categories: int = 2) -> DataFrame:
    """Return one row with the share of clients who have bought in ``min_categories`` or more."""
    rate = money.percent(col("cross_sell_clients"), col("total_clients"))
    return (
        revenue.dropna(subset=["product_cat_desc"])
        .groupBy("client_id")
        .agg(count_distinct("product_cat_desc").alias("categories"))
        .agg(
            count("*").alias("total_clients"),
            count_if(col("categories") >= min_categories).alias("cross_sell_clients"),
        )
        .withColumn("cross_sell_rate_pct", rate)
    )


def cohort_retention(
    customers: DataFrame, revenue: DataFrame, offsets: Sequence[int] = RETENTION_OFFSETS
) -> DataFrame:
    """Count clients per cohort who ordered in their join month and at each monthly offset.

    The counts are independent of each other; use ``cohorts.retention_rates`` for true rates.
    """
    age_months = months_from("join_month", "month_date")
    return (
        revenue.select("client_id", "month_date")
        .distinct()
        .join(customers, "client_id")
        .groupBy(col("join_month").alias("cohort_month"))
        .agg(
            count_if(age_months == 0).alias("cohort_size"),
            *(
                count_if(age_months == offset).alias(f"retained_m{offset}")
                for offset in offsets
            ),
        )
    )


def customer_ltv(revenue: DataFrame) -> DataFrame:
    """Return one row with mean client lifespan and a simplified LTV (mean total MRR per client)."""
    lifetimes = revenue.groupBy("client_id").agg(
        (months_from(F.min("month_date"), F.max("month_date")) + 1).alias("lifespan"),
        money.total("mrr").alias("revenue"),
    )
    total_revenue = F.sum("revenue")
    client_count = count("*")
    total_months = F.sum("lifespan").cast(money.WIDE_MONEY)
    lifespan_count = count("lifespan")
    return lifetimes.agg(
        money.ratio(total_months, lifespan_count, places=1).alias(
            "avg_lifespan_months"
        ),
        money.ratio(total_revenue, client_count).alias("avg_total_revenue"),
        # Cross-multiply the ratio of the two means to avoid intermediate rounding.
        money.ratio(total_revenue * lifespan_count, total_months * client_count).alias(
            "avg_monthly_arpu"
        ),
    ).withColumn("simplified_ltv", col("avg_total_revenue"))
