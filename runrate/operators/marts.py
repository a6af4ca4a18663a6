"""The star schema: three dimensions, the order fact and the two monthly revenue facts.

Many operators take *revenue rows*: any table with ``client_id``, ``month_date`` and ``mrr``, plus
``product_cat_desc`` for category-level metrics. Both the monthly fact and ``bookings`` match this
schema and give the same results, but ``bookings`` avoids the cost of building the monthly fact.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    dense_rank,
    isnotnull,
    isnull,
    lag,
    when,
)

from runrate import rules
from runrate.functions import money
from runrate.functions.dates import month_start
from runrate.functions.orders import is_refund, monthly_amount
from runrate.operators.bands import repartition_by_month_and_client
from runrate.sources.schemas import EXTRACT_SCHEMAS

FCT_ORDERS_COLUMNS = (
    "client_id",
    "ordercode",
    "subscription_id",
    "product_id",
    "product_cat_desc",
    "product_subcat_desc",
    "orderdate",
    "order_month",
    "expiredate",
    "quantity",
    "productprice",
    "duration_months",
    "flag_recurring",
    "is_revenue_valid",
    "mrr_contribution",
)
FACT_LABELS = ("product_cat_desc", "product_subcat_desc")
MONTHLY_GRAIN = ("client_id", "month_date", "product_cat_desc")


def dim_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from cleaned customers, adding the cohort key ``join_month``."""
    return customers.select(
        "client_id",
        "client_country",
        "join_date",
        month_start("join_date").alias("join_month"),
        "segment",
        "is_migration_cohort",
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Build the product dimension by selecting the published columns of the cleaned catalogue."""
    return products.select(*EXTRACT_SCHEMAS["products"])


def is_past_grace(as_of: date, grace_days: int = rules.GRACE_DAYS) -> Column:
    """Check whether a subscription's grace period is over on ``as_of``; false for a null expiry."""
    return (col("expire_date") < as_of - timedelta(days=grace_days)).eqNullSafe(True)


def dim_subscriptions(
    subscriptions: DataFrame, as_of: date, grace_days: int = rules.GRACE_DAYS
) -> DataFrame:
    """Flag cleaned subscriptions as churned if lapsed and past the grace period on ``as_of``."""
    is_retained = col("subscription_status_clean").isin(*rules.RETAINED_CLASSES)
    return subscriptions.withColumn(
        "is_churned", ~is_retained & is_past_grace(as_of, grace_days)
    )


def with_product_labels(
    orders: DataFrame, products: DataFrame, *labels: str
) -> DataFrame:
    """Left join catalogue labels onto order lines; unmatched products get null labels.

    No join hint is used: Spark broadcasts the catalogue when its files are small. Otherwise it
    uses a shuffle join and splits the partitions skewed by best-selling products.
    """
    catalogue = products.select(
        col("product_id").cast("string").alias("product_id"), *labels
    )
    return orders.join(catalogue, "product_id", "left")


def with_mrr_contribution(orders: DataFrame) -> DataFrame:
    """Add ``order_month`` and ``mrr_contribution`` (0 for lines that are invalid or lack a term)."""
    contribution = money.zero_if_null(when(col("is_revenue_valid"), monthly_amount()))
    return orders.withColumns(
        {"order_month": month_start("orderdate"), "mrr_contribution": contribution}
    )


def fct_orders(orders: DataFrame, products: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the order fact: one row per cleaned line, with categories, MRR and ``extra_cols``."""
    facts = with_mrr_contribution(with_product_labels(orders, products, *FACT_LABELS))
    return facts.select(*FCT_ORDERS_COLUMNS, *extra_cols)


def bookings(facts: DataFrame) -> DataFrame:
    """Return the valid lines of an order fact as revenue rows, each booked in its order month."""
    valid_lines = facts.filter("is_revenue_valid")
    return valid_lines.withColumnsRenamed(
        {"order_month": "month_date", "mrr_contribution": "mrr"}
    )


def mrr_monthly(
    facts: DataFrame, *measures: Column, bands: int | None = None
) -> DataFrame:
    """Build the core monthly fact: MRR and extra ``measures`` per client, order month and category.

    To compute two distinct counts, Spark expands each line into three rows and shuffles twice.
    With ``bands``, lines are shuffled once into their output partitions and distinct values are
    counted with ``dense_rank``.
    """
    count_cols = {
        "active_subscriptions": "subscription_id",
        "distinct_products": "product_id",
    }

    def rank_within_group(column: str) -> Column:
        window = Window.partitionBy(*MONTHLY_GRAIN).orderBy(asc_nulls_last(column))
        return when(isnull(column), 0).otherwise(dense_rank().over(window)).cast("long")

    if bands is None:
        lines = bookings(facts)
        counts = [
            count_distinct(column).alias(name) for name, column in count_cols.items()
        ]
    else:
        ranks = {name: rank_within_group(column) for name, column in count_cols.items()}
        lines = bookings(
            repartition_by_month_and_client(facts, bands, "product_cat_desc")
        ).withColumns(ranks)
        counts = [F.max(name).alias(name) for name in count_cols]
    return lines.groupBy(*MONTHLY_GRAIN).agg(
        money.total("mrr").alias("mrr"), *counts, *measures
    )


def net_mrr(facts: DataFrame) -> DataFrame:
    """Compute MRR per client, month and category, net of refunds recorded in that month."""
    refund_amount = when(is_refund(), monthly_amount())
    return (
        facts.filter(col("is_revenue_valid") | is_refund())
        .withColumnRenamed("order_month", "month_date")
        .groupBy(*MONTHLY_GRAIN)
        .agg(
            money.total("mrr_contribution").alias("gross_mrr"),
            money.zero_if_null(F.sum(refund_amount)).alias("refund_mrr"),
        )
        .withColumn("net_mrr", (col("gross_mrr") + col("refund_mrr")).cast(money.MONEY))
    )


def aggregate_client_months(revenue: DataFrame) -> DataFrame:
    """Sum MRR per client and month.

    This protects per-client windows and joins from skew: each client has at most one row per
    month, regardless of its number of order lines.
    """
    return revenue.groupBy("client_id", "month_date").agg(
        money.total("mrr").alias("mrr")
    )


def get_client_subscription_pairs(orders: DataFrame) -> DataFrame:
    """Return distinct client-subscription pairs from order lines, the only link between the two."""
    linked_orders = orders.filter(isnotnull("subscription_id"))
    return linked_orders.select("subscription_id", "client_id").distinct()


def mrr_movements(revenue: DataFrame) -> DataFrame:
    """Classify each client's monthly MRR movement against its previous month with orders.

    Months without orders are skipped, so a client who stops ordering is not classified as churned.
    ``in_force.calendar_waterfall`` compares calendar months instead.
    """
    client_window = Window.partitionBy("client_id").orderBy(
        asc_nulls_first("month_date")
    )
    mrr = col("mrr")
    previous_mrr = col("prev_mrr")
    mrr_change = col("mrr_change")
    movement_type = (
        when(mrr_change > 0, when(previous_mrr.isNull(), "new").otherwise("expansion"))
        .when(previous_mrr.isNotNull() & (mrr == 0), "churn")
        .when((mrr_change < 0) & (mrr > 0), "contraction")
        .otherwise("flat")
        .alias("mrr_movement_type")
    )
    return (
        aggregate_client_months(revenue)
        .withColumn("prev_mrr", lag(mrr).over(client_window))
        .withColumn(
            "mrr_change", (mrr - money.zero_if_null(previous_mrr)).cast(money.MONEY)
        )
        .select("client_id", "month_date", mrr, previous_mrr, movement_type, mrr_change)
    )


def summarize_movements(movements: DataFrame) -> DataFrame:
    """Aggregate movements (one row per client and month) into a waterfall."""
    return movements.groupBy("month_date", "mrr_movement_type").agg(
        count("*").alias("clients"),
        money.total("mrr").alias("total_mrr"),
        money.total("mrr_change").alias("mrr_change"),
    )


def mrr_waterfall(revenue: DataFrame) -> DataFrame:
    """Compute client count, MRR and MRR change per month and ``mrr_movements`` type."""
    return summarize_movements(mrr_movements(revenue))
