"""Checks on the raw tables and marts. Each returns its violations, so an empty result is a pass."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runrate import rules
from runrate.functions.parsing import parse_id, parse_product_id
from runrate.operators import audits, changes, checks, conversion, marts
from runrate.operators.frames import union_with_label
from runrate.plans.branches import run_concurrently
from runrate.plans.quarantine import quarantine, get_quarantine_name
from runrate.queries.defaults import load_models, get_warehouse
from runrate.sources.schemas import RAW_TABLES
from runrate.sources.tables import read_table
from runrate.sources.warehouse import Draft

# Raw codes supported by the revenue and lifecycle rules.
_ACCEPTED_CODES = {
    "raw_orders": {"flag_recurring": (0, 1), "currency": (rules.REPORTING_CURRENCY,)},
    "raw_subscriptions": {"status": (rules.NULL_TEXT, *rules.STATUS_CODES)},
}


def rejected_values(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rejected rows of each raw table and return the unparseable values."""

    def quarantine_rejected_rows(draft: Draft, table: str) -> DataFrame:
        quarantine(draft, table, read_table(spark, source, table))
        return conversion.rejected_values(draft.read(get_quarantine_name(table)), table)

    with get_warehouse(spark, output).publish() as draft:
        values = run_concurrently(
            spark,
            (partial(quarantine_rejected_rows, draft, table) for table in RAW_TABLES),
        )
    return union_with_label(dict(zip(RAW_TABLES, values, strict=True)), "table_name")


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw codes that the revenue and lifecycle rules do not support."""

    def find_unknown_codes(table: str) -> DataFrame:
        check = partial(checks.check_accepted_values, read_table(spark, source, table))
        violations = {
            column: check(column, codes)
            for column, codes in _ACCEPTED_CODES[table].items()
        }
        return union_with_label(violations, "column_name")

    return union_with_label(
        {table: find_unknown_codes(table) for table in _ACCEPTED_CODES}, "table_name"
    )


def check_valid_price(spark: SparkSession, source: str) -> DataFrame:
    """Return the order lines that count as revenue but have no valid price."""
    return checks.check_valid_price(load_models(spark, source).stg_orders)


def check_mrr_non_negative(spark: SparkSession, source: str) -> DataFrame:
    """Return the (client, month, category) cells whose MRR is negative net of refunds."""
    return checks.check_non_negative(
        marts.net_mrr(load_models(spark, source).fct_orders), "net_mrr"
    )


def check_clients_exist(spark: SparkSession, source: str) -> DataFrame:
    """Return the MRR booked to clients who are missing from the customer dimension."""
    models = load_models(spark, source)
    monthly_mrr = models.fct_mrr_monthly.select(*marts.MONTHLY_GRAIN, "mrr")
    return checks.check_clients_exist(monthly_mrr, models.dim_customers)


def check_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """Return the product hierarchy labels that have more than one parent."""
    return checks.check_hierarchy(load_models(spark, source).dim_products)


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return product and subscription ids referenced by orders but missing from their extracts."""
    read_raw = partial(read_table, spark, source)
    product_id = col("product_id")
    subscription_id = col("subscription_id")
    # Each join key is a string on one side and numeric on the other, so compare both as numbers.
    orphans = {
        "product_id": checks.find_orphan_keys(
            read_raw("raw_orders"),
            product_id,
            read_raw("raw_products"),
            parse_product_id(product_id),
        ),
        "subscription_id": checks.find_orphan_keys(
            read_raw("raw_orders"),
            parse_id(subscription_id),
            read_raw("raw_subscriptions"),
            subscription_id,
        ),
    }
    return union_with_label(orphans, "column_name").withColumnRenamed(
        "occurrences", "order_rows"
    )


def ordercode_audit(spark: SparkSession, source: str) -> DataFrame:
    """Classify each repeated order code as a duplicate, a split or a repricing."""
    return audits.ordercode_audit(read_table(spark, source, "raw_orders"))


def reconcile_mrr(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the stored monthly MRR cells that do not match the orders after applying changes.

    An existing table in ``output`` is not modified. If missing, it is first built from the extract.
    """
    models = load_models(spark, source)
    warehouse = get_warehouse(spark, output)
    if "fct_mrr_monthly" not in warehouse.snapshot():
        with warehouse.publish() as draft:
            draft.replace("fct_mrr_monthly", models.fct_mrr_monthly)
    is_invalid = conversion.has_any_error(changes.order_change_faults())
    valid_changes = read_table(spark, source, "order_changes").filter(~is_invalid)
    current_orders = changes.merge_order_changes(models.order_rows, valid_changes)
    facts = marts.fct_orders(current_orders, models.stg_products)
    return audits.reconcile_mrr(warehouse.read("fct_mrr_monthly"), facts)
