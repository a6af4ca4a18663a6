"""Merge change data capture (CDC) feeds into clean tables.

For each order line, subscription or product, the valid change with the highest sequence number is
applied. Merges are therefore idempotent and unaffected by arrival order or duplicate changes.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, max_by, row_number

from runrate.functions import money
from runrate.functions.dates import month_start
from runrate.functions.parsing import parse_date, parse_product_id
from runrate.operators import cleaning, lifecycle, marts
from runrate.operators.conversion import parse_error_conditions
from runrate.operators.frames import union_all
from runrate.rules import GRACE_DAYS
from runrate.sources.schemas import ORDER_LINE_COLUMNS

# CDC operation codes.
INSERT, UPSERT, DELETE = "I", "U", "D"


def _unknown_op(*valid_ops: str) -> dict[str, Column]:
    return {"op": isnull("op") | ~col("op").isin(*valid_ops)}


def order_change_faults() -> dict[str, Column]:
    """Return error conditions for order changes. Deletes also need all values to match a line."""
    return {**_unknown_op(INSERT, DELETE), **parse_error_conditions("raw_orders")}


def order_change_month() -> Column:
    """Return the order month of the line that a change applies to."""
    return month_start(parse_date(col("orderdate")))


def subscription_update_faults() -> dict[str, Column]:
    """Return error conditions for subscription updates. Deletes only need an id."""
    parse_errors = parse_error_conditions("raw_subscriptions")
    is_upsert = col("op") == UPSERT
    return {
        **_unknown_op(UPSERT, DELETE),
        **{n: is_upsert & err for n, err in parse_errors.items()},
    }


def product_update_faults() -> dict[str, Column]:
    """Return error conditions for product updates. An unparseable id is never in the dimension."""
    is_invalid_id = parse_product_id(col("product_id")).isNull()
    return {**_unknown_op(UPSERT, DELETE), "product_id": is_invalid_id}


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the latest change per key. Each task shuffles only its own latest, avoiding skew."""
    newest_first = Window.partitionBy(*keys).orderBy(desc(sequence_col))
    ranked = changes.withColumn("recency", row_number().over(newest_first))
    return ranked.filter(col("recency") == 1).drop("recency")


def merge_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply valid changes to clean order lines. A correction is a delete plus an insert.

    A single aggregation finds each line's latest change and deduplicates ``orders``.
    """
    is_deleted = max_by(col("op") == DELETE, "change_id").eqNullSafe(True)
    lines = (
        orders.select(*ORDER_LINE_COLUMNS)
        .unionByName(cleaning.cast_orders(changes), allowMissingColumns=True)
        .groupBy(*ORDER_LINE_COLUMNS)
        .agg(is_deleted.alias("is_withdrawn"))
        .filter(~col("is_withdrawn"))
    )
    return cleaning.flag_revenue_valid(lines.select(*ORDER_LINE_COLUMNS))


def merge_subscription_updates(
    subscriptions: DataFrame,
    updates: DataFrame,
    as_of: date,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Apply valid updates to the subscription dimension and reclassify all rows on ``as_of``."""
    latest = get_latest_changes(updates, ["subscription_id"], "update_id")
    upserts = cleaning.clean_subscriptions(latest.filter(col("op") == UPSERT), as_of)
    unchanged = subscriptions.join(latest, "subscription_id", "left_anti")
    return lifecycle.roll_forward(unchanged, as_of, grace_days).unionByName(
        marts.dim_subscriptions(upserts, as_of, grace_days)
    )


def merge_product_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply valid updates to the product dimension. Products updated to a null code are removed."""
    latest = get_latest_changes(updates, ["product_id"], "update_id")
    upserts = cleaning.clean_products(latest.filter(col("op") == UPSERT))
    changed_ids = latest.select(parse_product_id(col("product_id")).alias("product_id"))
    return products.join(changed_ids, "product_id", "left_anti").unionByName(upserts)


def find_relabelled_products(
    before: DataFrame, after: DataFrame, *label_cols: str
) -> DataFrame:
    """Return the ids of products whose ``label_cols`` changed, as strings to match order lines."""
    columns = ["product_id", *label_cols]
    versions = before.select(columns).unionByName(after.select(columns))
    return (
        versions.dropna(how="all", subset=list(label_cols))
        .groupBy(columns)
        .count()
        .filter(col("count") == 1)
        .select(col("product_id").cast("string"))
    )


def restate_waterfall(
    waterfall: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Update a waterfall incrementally from all old and new revenue rows of affected clients."""
    amount_cols = ("total_mrr", "mrr_change")
    negated = {name: -col(name) for name in ("clients", *amount_cols)}
    reversals = marts.mrr_waterfall(before).withColumns(negated)
    return (
        union_all([waterfall, reversals, marts.mrr_waterfall(after)])
        .groupBy("month_date", "mrr_movement_type")
        .agg(
            F.sum("clients").alias("clients"),
            *(money.total(n).alias(n) for n in amount_cols)
        )
        .filter(col("clients") > 0)
    )
