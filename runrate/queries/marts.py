"""Standalone queries for the staging models and marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import marts
from runrate.plans.quarantine import quarantine
from runrate.queries.defaults import load_models, get_warehouse
from runrate.sources.tables import read_table


def _quarantine_raw_table(
    spark: SparkSession, source: str, table: str, output: str | None, strict: bool
) -> None:
    with get_warehouse(spark, output).publish() as draft:
        quarantine(draft, table, read_table(spark, source, table), strict)


def clean_orders(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return deduplicated, typed order lines with a recurring revenue flag.

    Rows with unparseable values are quarantined, or fail the run if ``strict`` is set.
    """
    _quarantine_raw_table(spark, source, "raw_orders", output, strict)
    return load_models(spark, source).stg_orders


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return customers with normalized country and segment labels and a migrated account flag."""
    return load_models(spark, source).stg_customers


def clean_subscriptions(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return typed subscriptions with their lifecycle class and at-risk flag."""
    return load_models(spark, source, as_of).stg_subscriptions


def dim_customers(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the customer dimension with cohort months, quarantining unparseable join dates."""
    _quarantine_raw_table(spark, source, "raw_customers", output, strict)
    return load_models(spark, source).dim_customers


def dim_products(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the product dimension with cleaned labels, quarantining unparseable IDs."""
    _quarantine_raw_table(spark, source, "raw_products", output, strict)
    return load_models(spark, source).dim_products


def dim_subscriptions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    grace_days: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the subscription dimension with lifecycle class and churn flag.

    Rows with unparseable dates are quarantined.
    """
    _quarantine_raw_table(spark, source, "raw_subscriptions", output, strict)
    return load_models(spark, source, as_of, grace_days).dim_subscriptions


def fct_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return each order line with its product categories and MRR contribution."""
    return load_models(spark, source).fct_orders


def mrr_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Return the core fact table of MRR per client, order month and product category."""
    return load_models(spark, source).fct_mrr_monthly


def mrr_movements(spark: SparkSession, source: str) -> DataFrame:
    """Classify each client's monthly MRR change relative to their previous month with orders."""
    return marts.mrr_movements(load_models(spark, source).revenue)


def mrr_waterfall(spark: SparkSession, source: str) -> DataFrame:
    """Break down each month's MRR into new, expansion, contraction, churn and flat movements."""
    return load_models(spark, source).fct_mrr_waterfall.orderBy(
        "month_date", "mrr_movement_type"
    )
