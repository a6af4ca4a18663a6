"""Staging layer: cast, trim and deduplicate the raw extracts."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, nullif, when

from runrate import rules
from runrate.functions import text
from runrate.functions.dates import month_start
from runrate.functions.orders import is_revenue_line
from runrate.functions.parsing import parse_date, parse_product_id
from runrate.operators.bands import repartition_by_month_and_client
from runrate.operators.conversion import (
    CUSTOMER_PARSERS,
    ORDER_PARSERS,
    SUBSCRIPTION_PARSERS,
    parse_valid_rows,
)
from runrate.sources.schemas import ORDER_LINE_COLUMNS

CLEAN_ORDER_COLUMNS = (*ORDER_LINE_COLUMNS, "is_revenue_valid")


def cast_orders(raw: DataFrame) -> DataFrame:
    """Cast order rows and drop unparseable ones, keeping duplicates and extra columns."""
    parsed = parse_valid_rows(raw, ORDER_PARSERS)
    return parsed.withColumn("product_id", col("product_id").cast("string"))


def dedupe_orders(orders: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate order lines. Splits and repricings under one order code are distinct lines.

    The shuffle key is the whole line, so large clients cause no skew, and each task deduplicates
    map-side first. Input already partitioned on a subset of its columns is not shuffled again;
    ``partition_cols`` lists any derived columns in that partitioning.
    """
    return (
        orders.select(*ORDER_LINE_COLUMNS, *partition_cols)
        .distinct()
        .drop(*partition_cols)
    )


def flag_revenue_valid(
    orders: DataFrame, price_floor: Decimal = rules.PLACEHOLDER_PRICE
) -> DataFrame:
    """Add ``is_revenue_valid``. Non-revenue lines are kept because they still show activity."""
    return orders.withColumn("is_revenue_valid", is_revenue_line(price_floor))


def clean_orders(raw: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Cast and deduplicate order lines, and flag those that carry recurring revenue.

    With ``num_partitions``, the deduplication shuffle also partitions the lines for writing.
    """
    if num_partitions is None:
        return flag_revenue_valid(dedupe_orders(cast_orders(raw)))
    # Spark evaluates the input of a range shuffle twice, so defer most parsing until after it.
    with_month = raw.withColumn(
        "order_month", month_start(parse_date(col("orderdate")))
    )
    partitioned = repartition_by_month_and_client(
        with_month, num_partitions, "ordercode", "productprice"
    )
    return flag_revenue_valid(dedupe_orders(cast_orders(partitioned), "order_month"))


def get_new_orders(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``clean_orders`` lines that are not in ``existing``, using null-safe equality.

    A single shuffle both deduplicates the lines and matches them against ``existing``.
    """
    incoming = cast_orders(raw).select(
        *ORDER_LINE_COLUMNS, lit(False).alias("is_known")
    )
    combined = incoming.union(existing.select(*ORDER_LINE_COLUMNS, lit(True)))
    # Most lines in a task are distinct, so map-side aggregation would only spill.
    partitioned = combined.repartition("client_id", "ordercode", "subscription_id")
    lines = partitioned.groupBy(*ORDER_LINE_COLUMNS).agg(
        bool_or("is_known").alias("is_known")
    )
    return flag_revenue_valid(lines.filter(~col("is_known")).drop("is_known"))


def clean_customers(
    raw: DataFrame,
    migration_dates: Sequence[str] = rules.MIGRATION_DATES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalize customer labels and flag customers whose join date comes from a migration."""
    flagged = raw.withColumn(
        "is_migration_cohort", col("join_date").isin(*migration_dates)
    )
    return parse_valid_rows(flagged, CUSTOMER_PARSERS).select(
        "client_id",
        text.fill_unknown(text.trim("client_country")).alias("client_country"),
        "join_date",
        text.upper(text.trim("segment")).alias("segment"),
        "is_migration_cohort",
        *keep,
    )


def clean_products(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize product labels and drop products with a null code or an unparseable id."""
    label_cols = (
        "product_code",
        "product_desc",
        "product_subgroup_desc",
        "product_group_desc",
        "product_subcat_desc",
    )
    products = raw.select(
        parse_product_id(col("product_id")).alias("product_id"),
        *(text.trim(name).alias(name) for name in label_cols),
        text.trim(text.strip_trailing_commas("product_cat_desc")).alias(
            "product_cat_desc"
        ),
        *keep,
    )
    return products.dropna(subset=["product_id", "product_code"])


def class_by_expiry(as_of: date) -> Column:
    """Classify a subscription with no status by its expiry date; null if that date is null."""
    expiry = col("expire_date")
    return when(expiry >= as_of, "ACTIVE").when(expiry < as_of, "EXPIRED_SILENT")


def classify_status(
    subscriptions: DataFrame,
    as_of: date,
    status_classes: Mapping[str, Sequence[str]] = rules.STATUS_CLASSES,
) -> DataFrame:
    """Add the lifecycle class and ``is_at_risk``, both based on an exact match of the raw status.

    The billing system only writes a status when an event occurs, so most subscriptions are
    classified by expiry date.
    """
    status = col("status")
    lifecycle_class = coalesce(
        when(status.isNull() | (status == rules.NULL_TEXT), class_by_expiry(as_of)),
        *(when(status.isin(*codes), name) for name, codes in status_classes.items()),
        lit("OTHER"),
    )
    return subscriptions.withColumns(
        {
            "subscription_status_clean": lifecycle_class,
            "is_at_risk": status.isin(*rules.AT_RISK_STATUSES),
        }
    )


def trimmed_status() -> Column:
    """Trim the raw ``status`` for display and convert the string ``NULL`` to null."""
    return nullif(text.trim("status"), lit(rules.NULL_TEXT))


def clean_subscriptions(
    raw: DataFrame, as_of: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast subscriptions and classify them on ``as_of``. ``keep`` lists pass-through columns."""
    return classify_status(parse_valid_rows(raw, SUBSCRIPTION_PARSERS), as_of).select(
        "subscription_id",
        *SUBSCRIPTION_PARSERS,
        trimmed_status().alias("status_raw"),
        "subscription_status_clean",
        "is_at_risk",
        text.trim("product_code").alias("product_code"),
        *keep,
    )
