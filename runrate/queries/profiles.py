"""Data profiling queries for new extracts. All metrics use raw rows, including duplicates."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.functions.orders import (
    has_placeholder_price,
    has_zero_quantity,
    is_unlinked,
)
from runrate.operators import findings, profiling
from runrate.operators.frames import union_with_label
from runrate.queries.defaults import AS_OF, load_models, get_warehouse
from runrate.sources.schemas import RAW_TABLES
from runrate.sources.tables import read_table

_DATE_COLUMNS = {
    "raw_subscriptions": ("creation_date", "start_date", "expire_date"),
    "raw_orders": ("orderdate", "expiredate"),
    "raw_customers": ("join_date",),
}


def _profile_tables(
    tables: Iterable[str], profile_fn: Callable[[str], DataFrame]
) -> DataFrame:
    return union_with_label(
        {table: profile_fn(table) for table in tables}, "table_name"
    )


def _profile_measures(raw_orders_df: DataFrame) -> DataFrame:
    measures_df = findings.order_measures(raw_orders_df)
    return profiling.profile_numeric(measures_df, measures_df.columns)


def findings_report(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Store and return the number of raw rows affected by each known data quality issue."""
    raw_dfs = {table: read_table(spark, source, table) for table in RAW_TABLES}
    return get_warehouse(spark, output).store(
        "findings", findings.findings(**raw_dfs, as_of=as_of)
    )


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Return the data type and completeness of every column in the four extracts."""
    return _profile_tables(
        RAW_TABLES,
        lambda table: profiling.profile_columns(read_table(spark, source, table)),
    )


def profile_text(spark: SparkSession, source: str) -> DataFrame:
    """Return the count, distinct count and most frequent value of every string column."""
    return _profile_tables(
        RAW_TABLES,
        lambda table: profiling.profile_text(read_table(spark, source, table)),
    )


def profile_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the range, mean and quartiles of every date column."""

    def profile_table(table: str) -> DataFrame:
        return profiling.profile_dates(
            read_table(spark, source, table), _DATE_COLUMNS[table]
        )

    return _profile_tables(_DATE_COLUMNS, profile_table)


def profile_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact summary statistics for price, quantity, recurring flag and duration."""
    return _profile_measures(read_table(spark, source, "raw_orders"))


def profile_unlinked_orders(spark: SparkSession, source: str) -> DataFrame:
    """Summarize orders without a subscription to assess whether they represent real revenue."""
    return _profile_measures(
        read_table(spark, source, "raw_orders").filter(is_unlinked())
    )


def value_counts(spark: SparkSession, source: str, top: int = 5) -> DataFrame:
    """Count customers by segment, top countries and top join dates, which reveal migrations."""
    limits_by_column = {"segment": None, "client_country": top, "join_date": top}
    return profiling.value_counts(
        read_table(spark, source, "raw_customers"), limits_by_column
    )


def largest_durations(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Count orders at the longest contract durations to separate real tiers from entry errors."""
    measures_df = findings.order_measures(read_table(spark, source, "raw_orders"))
    top_durations_df = profiling.largest_values(measures_df, "duration_months", top)
    return top_durations_df.withColumnRenamed("occurrences", "order_rows")


def placeholder_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of placeholder prices across product categories."""
    models = load_models(spark, source)
    return findings.placeholder_by_category(
        models.raw("raw_orders"), models.dim_products
    )


def placeholder_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Return the frequency of placeholder prices in each customer segment."""
    models = load_models(spark, source)
    return findings.placeholder_by_segment(
        models.raw("raw_orders"), models.dim_customers
    )


def condition_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Measure the overlap between placeholder-price and zero-quantity order rows."""
    return profiling.condition_overlap(
        read_table(spark, source, "raw_orders"),
        placeholder=has_placeholder_price(),
        zero_quantity=has_zero_quantity(),
    )


def expiry_split(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Count expired and unexpired subscriptions."""
    return findings.expiry_split(read_table(spark, source, "raw_subscriptions"), as_of)


def unexpired_status_counts(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Count unexpired subscriptions by raw status to show how many are actually active."""
    return findings.unexpired_status_counts(
        read_table(spark, source, "raw_subscriptions"), as_of
    )
