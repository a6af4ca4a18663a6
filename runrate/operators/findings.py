"""Measure known data quality issues in the raw billing extracts, before any cleaning."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when, zeroifnull

from runrate.functions import money, text
from runrate.functions.orders import (
    has_placeholder_price,
    has_zero_quantity,
    is_unlinked,
)
from runrate.functions.parsing import parse_date, parse_duration
from runrate.operators.audits import count_line_copies
from runrate.operators.frames import union_with_label
from runrate.operators.profiling import condition_counts
from runrate.rules import MIGRATION_DATES, NULL_TEXT


def order_measures(raw_orders: DataFrame) -> DataFrame:
    """Select the four numeric measures of raw order rows. Unparseable durations become null."""
    duration = parse_duration(col("duration_months")).alias("duration_months")
    return raw_orders.select("productprice", "quantity", "flag_recurring", duration)


def placeholder_by_category(raw_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the distribution of placeholder-priced rows across product categories."""
    count = col("placeholder_rows")
    return (
        raw_orders.filter(has_placeholder_price())
        .groupBy("product_id")
        .agg(F.count("*").alias("placeholder_rows"))
        .join(products.dropna(subset=["product_cat_desc"]), "product_id")
        .groupBy("product_cat_desc")
        .agg(F.sum(count).alias("placeholder_rows"))
        # The unpartitioned window is safe because there is only one row per category here.
        .withColumn(
            "share_pct", money.percent(count, F.sum(count).over(Window.partitionBy()))
        )
    )


def placeholder_by_segment(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of each customer segment's order rows that have the placeholder price."""
    counts = {
        "order_rows": F.count("*"),
        "placeholder_rows": count_if(has_placeholder_price()),
    }
    return (
        raw_orders.groupBy("client_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(customers, "client_id", "left")
        .groupBy("segment")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn(
            "rate_pct", money.percent(col("placeholder_rows"), col("order_rows"))
        )
    )


def _expiry_conditions(as_of: date) -> dict[str, Column]:
    expiry = parse_date(col("expire_date"))
    return {"unexpired": expiry >= as_of, "expired": expiry < as_of}


def expiry_split(raw_subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return one row counting subscriptions that expire on or after ``as_of``, and before it."""
    conditions = _expiry_conditions(as_of)
    return raw_subscriptions.agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )


def unexpired_status_counts(raw_subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Count unexpired subscriptions by raw status, to show how many are actually active."""
    unexpired = raw_subscriptions.filter(_expiry_conditions(as_of)["unexpired"])
    return unexpired.groupBy("status").agg(F.count("*").alias("subscriptions"))


def _order_findings(raw_orders: DataFrame) -> DataFrame:
    conditions = {
        "placeholder_price": has_placeholder_price(),
        "negative_price": col("productprice") < 0,
        "zero_quantity": has_zero_quantity(),
        "one_time": col("flag_recurring") == 0,
        "no_subscription": col("is_unlinked"),
    }
    copies = col("copies")
    affected = {name: when(cond, copies) for name, cond in conditions.items()}
    affected["duplicate_line"] = when(col("is_readable"), copies - 1)
    row_counts = {**affected, "total": copies}
    return (
        # Flag before parsing, which makes missing and unparseable ids indistinguishable.
        count_line_copies(
            raw_orders.withColumn("is_unlinked", is_unlinked()), "is_unlinked"
        )
        .agg(
            *(
                zeroifnull(F.sum(count)).alias(name)
                for name, count in row_counts.items()
            )
        )
        .unpivot("total", list(affected), "finding", "affected")
    )


def findings(
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    raw_products: DataFrame,
    raw_subscriptions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Count the rows affected by each known issue, as reported in the data quality memo."""
    subscription_findings = {
        "no_status": isnull("status") | (col("status") == NULL_TEXT),
        **_expiry_conditions(as_of),
    }
    customer_findings = {
        "no_country": isnull("client_country") | (text.trim("client_country") == ""),
        "migration_join": col("join_date").isin(*MIGRATION_DATES),
    }
    product_findings = {
        "no_code": isnull("product_code"),
        "trailing_commas": col("product_cat_desc").endswith(","),
    }
    counts = {
        "raw_orders": _order_findings(raw_orders),
        "raw_subscriptions": condition_counts(
            raw_subscriptions, subscription_findings, "finding"
        ),
        "raw_customers": condition_counts(raw_customers, customer_findings, "finding"),
        "raw_products": condition_counts(raw_products, product_findings, "finding"),
    }
    share = money.percent(col("affected"), col("total")).alias("share_pct")
    return union_with_label(counts, "table_name").select(
        "table_name", "finding", "affected", "total", share
    )
