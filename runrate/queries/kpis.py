"""The ten headline KPIs, computed from the raw tables. Monthly series are sorted by month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import kpis
from runrate.queries.defaults import load_models


def total_mrr(spark: SparkSession, source: str) -> DataFrame:
    """Compute total monthly recurring revenue (MRR) per month."""
    return kpis.total_mrr(load_models(spark, source).revenue).orderBy("month_date")


def mrr_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute the percent change in total MRR from the previous month with revenue."""
    return kpis.mrr_growth(load_models(spark, source).revenue).orderBy("month_date")


def new_mrr(spark: SparkSession, source: str) -> DataFrame:
    """Compute MRR from clients in their first month."""
    return kpis.new_mrr(load_models(spark, source).revenue).orderBy("month_date")


def active_base(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Count active subscriptions and the clients who hold them."""
    models = load_models(spark, source, as_of)
    return kpis.active_base(models.dim_subscriptions, models.order_rows)


def arpu(spark: SparkSession, source: str) -> DataFrame:
    """Compute average MRR per ordering client for each month."""
    return kpis.arpu(load_models(spark, source).revenue).orderBy("month_date")


def churned_subscriptions(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Count churned subscriptions per month."""
    subscriptions_df = load_models(spark, source, as_of).dim_subscriptions
    return kpis.churned_subscriptions(subscriptions_df).orderBy("churn_month")


def customer_churn_rate(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return clients with a churned subscription as a percent of each month's ordering clients."""
    models = load_models(spark, source, as_of)
    rates_df = kpis.customer_churn_rate(
        models.purchases, models.dim_subscriptions, models.order_rows
    )
    return rates_df.orderBy("month_date")


def cross_sell_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of clients with purchases in two or more product categories."""
    return kpis.cross_sell_rate(load_models(spark, source).purchases)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Count clients with revenue 0, 3, 6 and 12 months after joining, by cohort month."""
    models = load_models(spark, source)
    return kpis.cohort_retention(models.dim_customers, models.purchases).orderBy(
        "cohort_month"
    )


def customer_ltv(spark: SparkSession, source: str) -> DataFrame:
    """Compute a simple customer lifetime value from mean lifespan and mean total MRR."""
    return kpis.customer_ltv(load_models(spark, source).revenue)
