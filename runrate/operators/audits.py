"""Audit reports for the revenue figures: exclusions, duplicates, late data and currency mix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    equal_null,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from runrate.functions import money
from runrate.functions.dates import month_start, months_from, utc_date
from runrate.functions.orders import billed, has_term, monthly_amount
from runrate.operators.cleaning import flag_revenue_valid, cast_orders
from runrate.operators.conversion import ORDER_PARSERS, convert
from runrate.operators.exchange import currency_code
from runrate.operators.marts import MONTHLY_GRAIN, bookings, with_mrr_contribution
from runrate.rules import PLACEHOLDER_PRICE
from runrate.sources.schemas import ORDER_LINE_COLUMNS


def count_line_copies(raw_orders: DataFrame, *group_cols: str) -> DataFrame:
    """Count the ``copies`` of each parsed order line per ``group_cols``, including malformed ones."""
    lines = convert(raw_orders, ORDER_PARSERS).groupBy(
        *ORDER_LINE_COLUMNS, "is_readable", *group_cols
    )
    return lines.agg(count("*").alias("copies"))


def ordercode_audit(raw_orders: DataFrame) -> DataFrame:
    """Report whether each repeated order code is due to duplicates, a split or a repricing."""
    items = (
        count_line_copies(raw_orders)
        .filter("is_readable")
        .groupBy("ordercode", "subscription_id", "product_id", "flag_recurring")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("lines"),
            (F.min("productprice") < F.max("productprice")).alias("repriced"),
        )
    )
    # Ids are never negative, so -1 is a safe sentinel for a null subscription.
    subscription = coalesce("subscription_id", lit(-1))
    return (
        items.groupBy("ordercode")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum("lines").alias("distinct_lines"),
            (F.sum("copies") - F.sum("lines")).alias("duplicate_rows"),
            (F.min(subscription) < F.max(subscription)).alias("is_split"),
            (count_if("repriced") > 0).alias("is_repriced"),
        )
        .filter(col("raw_rows") > 1)
    )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def exclusion_bridge(raw_orders: DataFrame) -> DataFrame:
    """Break down all raw rows by order month and outcome: counted in MRR, or exclusion reason."""
    is_readable = col("is_readable")
    copies = col("copies")
    price = col("productprice")
    outcome = (
        when(~is_readable, "rejected")
        .when(_is_not_true(col("flag_recurring") == 1), "not_recurring")
        .when(_is_not_true(col("quantity") > 0), "no_quantity")
        .when(price < 0, "refund")
        .when(_is_not_true(price > PLACEHOLDER_PRICE), "no_price")
        .when(_is_not_true(has_term()), "no_duration")
        .otherwise("counted")
    )
    duplicates = when(is_readable, copies - 1).otherwise(0)
    outcome_counts = array(
        struct(outcome.alias("outcome"), (copies - duplicates).alias("order_rows")),
        struct(lit("duplicate").alias("outcome"), duplicates.alias("order_rows")),
    )
    counted_mrr = when(col("outcome") == "counted", monthly_amount())
    return (
        count_line_copies(raw_orders)
        .select("*", inline(outcome_counts))
        .filter(col("order_rows") > 0)
        .groupBy(month_start("orderdate").alias("month_date"), "outcome")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            money.zero_if_null(F.sum(billed() * col("order_rows"))).alias("billed"),
            money.zero_if_null(F.sum(counted_mrr)).alias("mrr"),
        )
    )


def mrr_by_currency(orders: DataFrame) -> DataFrame:
    """Aggregate monthly MRR by billing currency to show the currency mix of unconverted totals."""
    return (
        bookings(with_mrr_contribution(orders))
        .groupBy("month_date", currency_code().alias("currency"))
        .agg(
            count("*").alias("order_lines"),
            count_distinct("client_id").alias("clients"),
            money.total("mrr").alias("mrr"),
        )
    )


def late_order_restatement(raw_orders: DataFrame) -> DataFrame:
    """Split each month's MRR between orders loaded by month end and late-arriving orders."""
    lines = (
        cast_orders(raw_orders)
        .groupBy(*ORDER_LINE_COLUMNS)
        .agg(F.min("loaded_at").alias("first_seen"))
    )
    arrival_date = utc_date("first_seen")
    is_late, mrr = col("is_late"), col("mrr")
    return (
        bookings(with_mrr_contribution(flag_revenue_valid(lines)))
        .dropna(subset=["orderdate"])
        .withColumn("is_late", months_from("orderdate", arrival_date) > 0)
        .groupBy("month_date")
        .agg(
            money.zero_if_null(F.sum(when(~is_late, mrr))).alias("mrr_at_close"),
            money.zero_if_null(F.sum(when(is_late, mrr))).alias("late_mrr"),
            money.total(mrr).alias("final_mrr"),
            count_if(is_late).alias("late_lines"),
            F.max(when(is_late, datediff(arrival_date, "orderdate"))).alias(
                "max_delay_days"
            ),
        )
    )


def reconcile_mrr(monthly: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the MRR mismatches between a stored monthly fact table and the order fact table."""
    stored = monthly.select(*MONTHLY_GRAIN, col("mrr").alias("stored_mrr"))
    current = bookings(facts).select(*MONTHLY_GRAIN, col("mrr").alias("current_mrr"))
    issue = (
        when(isnull("stored_mrr"), "missing")
        .when(isnull("current_mrr"), "surplus")
        .otherwise("different")
    )
    difference = money.zero_if_null("current_mrr") - money.zero_if_null("stored_mrr")
    # A union and groupBy sums the order lines and matches both sides in a single shuffle.
    return (
        stored.unionByName(current, allowMissingColumns=True)
        .groupBy(*MONTHLY_GRAIN)
        .agg(*(money.total(name).alias(name) for name in ("stored_mrr", "current_mrr")))
        .filter(~equal_null("stored_mrr", "current_mrr"))
        .select(
            *MONTHLY_GRAIN,
            issue.alias("issue"),
            "stored_mrr",
            "current_mrr",
            difference.cast(money.MONEY).alias("difference"),
        )
    )


def category_shifts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the months and categories whose MRR differs between two revenue tables."""
    group_cols = ("month_date", "product_cat_desc")
    old = before.select(*group_cols, col("mrr").alias("mrr_before"))
    new = after.select(*group_cols, col("mrr").alias("mrr_after"))
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                money.zero_if_null(F.sum(name)).alias(name)
                for name in ("mrr_before", "mrr_after")
            )
        )
        .withColumn(
            "mrr_shift", (col("mrr_after") - col("mrr_before")).cast(money.MONEY)
        )
        .filter(col("mrr_shift") != 0)
    )
