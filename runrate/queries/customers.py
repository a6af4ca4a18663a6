"""Reports on clients: cohorts, lifetime value, cross-selling and shared ownership."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import breakdowns, client_groups, cohorts, cross_sell, in_force
from runrate.queries.defaults import load_models


def client_summary(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Summarize order activity, revenue, product breadth and subscription health per customer."""
    models = load_models(spark, source, as_of)
    return breakdowns.client_summary(
        models.dim_customers, models.fct_orders, models.dim_subscriptions
    )


def cohort_retention_rates(
    spark: SparkSession, source: str, through: date | None = None
) -> DataFrame:
    """Return the percentage of each monthly cohort that orders 3, 6 and 12 months later."""
    models = load_models(spark, source)
    through = through or models.through
    return cohorts.retention_rates(models.dim_customers, models.purchases, through)


def cohort_revenue_curve(
    spark: SparkSession, source: str, through: date | None = None
) -> DataFrame:
    """Return paying clients and cumulative revenue per client, by cohort and month."""
    models = load_models(spark, source)
    through = through or models.through
    return cohorts.revenue_curve(models.dim_customers, models.valued_orders, through)


def ltv_by_segment(
    spark: SparkSession, source: str, through: date | None = None
) -> DataFrame:
    """Compute LTV per customer segment from in-force revenue, to guide acquisition spend."""
    models = load_models(spark, source)
    through = through or models.through
    return in_force.ltv_by_segment(models.valued_orders, models.dim_customers, through)


def arpu_by_category_count(
    spark: SparkSession, source: str, through: date | None = None
) -> DataFrame:
    """Compute monthly ARPU by number of active categories, to measure the value of cross-selling."""
    models = load_models(spark, source)
    return in_force.arpu_by_category_count(models.fct_orders, through or models.through)


def cross_sell_pairs(
    spark: SparkSession, source: str, min_clients: int = 2
) -> DataFrame:
    """Return cross-category product pairs bought by the same clients, with their lift."""
    return cross_sell.product_pairs(load_models(spark, source).purchases, min_clients)


def cross_sell_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return the categories that clients add after their first, and the time taken to add them."""
    return cross_sell.category_paths(load_models(spark, source).purchases)


def linked_client_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return groups of clients connected through subscriptions that changed owner."""
    return client_groups.linked_client_groups(load_models(spark, source).order_rows)
