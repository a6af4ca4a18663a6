"""Revenue queries beyond the headline KPIs: in-force MRR, net MRR, breakdowns and audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import (
    audits,
    breakdowns,
    client_groups,
    exchange,
    in_force,
    marts,
)
from runrate.queries.defaults import load_models
from runrate.sources.schemas import HIERARCHY_COLUMNS
from runrate.sources.tables import read_table


def net_mrr(spark: SparkSession, source: str) -> DataFrame:
    """Compute MRR per client, month and category, net of refunds recorded in that month."""
    return marts.net_mrr(load_models(spark, source).fct_orders)


def term_spread_mrr(
    spark: SparkSession, source: str, through: date | None = None
) -> DataFrame:
    """Compute in-force MRR per client, month and category by spreading each order over its term."""
    models = load_models(spark, source)
    return in_force.term_spread_mrr(models.fct_orders, through or models.through)


def calendar_waterfall(
    spark: SparkSession, source: str, through: date | None = None
) -> DataFrame:
    """Compute movements between calendar months, which sum to the change in total MRR."""
    models = load_models(spark, source)
    return in_force.calendar_waterfall(models.revenue, through or models.through)


def spread_waterfall(
    spark: SparkSession, source: str, through: date | None = None
) -> DataFrame:
    """Compute in-force MRR movements, treating clients as churned when their paid terms expire."""
    models = load_models(spark, source)
    return in_force.spread_waterfall(models.valued_orders, through or models.through)


def group_waterfall(
    spark: SparkSession, source: str, through: date | None = None
) -> DataFrame:
    """Compute in-force MRR movements, grouping linked clients to exclude transfers from churn."""
    models = load_models(spark, source)
    group_orders_df = client_groups.map_clients_to_groups(
        models.valued_orders, models.order_rows
    )
    return in_force.spread_waterfall(group_orders_df, through or models.through)


def revenue_retention(
    spark: SparkSession, source: str, through: date | None = None
) -> DataFrame:
    """Compute net and gross revenue retention against in-force MRR twelve months earlier."""
    models = load_models(spark, source)
    return in_force.revenue_retention(models.valued_orders, through or models.through)


def mrr_by_segment_country(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly MRR, client count and ARPU by segment and country, with subtotals."""
    models = load_models(spark, source)
    return breakdowns.mrr_by_segment_country(models.revenue, models.dim_customers)


def mrr_hierarchy_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up monthly MRR, clients and subscriptions to each level of the product hierarchy."""
    models = load_models(spark, source)
    bookings_df = marts.with_product_labels(
        marts.bookings(models.valued_orders), models.dim_products, *HIERARCHY_COLUMNS
    )
    return breakdowns.hierarchy_rollup(bookings_df)


def top_mrr_movers(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Return the top clients for each month's new, expansion, contraction and churn movements."""
    models = load_models(spark, source)
    return breakdowns.top_movers(
        marts.mrr_movements(models.revenue), models.dim_customers, top
    )


def mrr_by_currency(spark: SparkSession, source: str) -> DataFrame:
    """Break down monthly MRR by billing currency, since the totals sum unconverted amounts."""
    return audits.mrr_by_currency(load_models(spark, source).stg_orders)


def mrr_in_reporting_currency(spark: SparkSession, source: str) -> DataFrame:
    """Convert monthly MRR to euros at each order date's exchange rate and report the FX impact."""
    rates_df = read_table(spark, source, "exchange_rates")
    return exchange.mrr_in_reporting_currency(
        load_models(spark, source).stg_orders, rates_df
    )


def mrr_exclusion_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile all raw order rows by month as included in MRR or excluded, with the reason."""
    return audits.exclusion_bridge(read_table(spark, source, "raw_orders"))


def late_order_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Split each month's MRR into the amount known at month end and the late-arriving amount."""
    return audits.late_order_restatement(read_table(spark, source, "raw_orders"))
