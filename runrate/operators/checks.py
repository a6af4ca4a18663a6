"""Generic data quality checks. Each returns its violations, so an empty result is a pass."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from runrate.operators.conversion import get_invalid_rows
from runrate.rules import PLACEHOLDER_PRICE
from runrate.sources.schemas import HIERARCHY_COLUMNS


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in ``columns``, once per null column, named in ``column_name``."""
    violations = get_invalid_rows(rows, {name: isnull(name) for name in columns})
    return violations.select(
        *rows.columns, explode("offending_columns").alias("column_name")
    )


def check_unique(rows: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return duplicate non-null values with their ``occurrences`` and any ``extra_aggs``."""
    return (
        rows.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("occurrences"), *extra_aggs)
        .filter(col("occurrences") > 1)
    )


def check_accepted_values(
    rows: DataFrame, column: str, accepted: Sequence
) -> DataFrame:
    """Return each non-null ``value`` not in ``accepted``, as a string, with its ``occurrences``."""
    return (
        rows.filter(~col(column).isin(*accepted))
        .groupBy(col(column).cast("string").alias("value"))
        .agg(count("*").alias("occurrences"))
    )


def is_negative(column: str) -> Column:
    """Return the predicate used by ``check_non_negative``."""
    return col(column) < 0


def check_non_negative(rows: DataFrame, column: str = "mrr") -> DataFrame:
    """Return rows where ``column`` is negative."""
    return rows.filter(is_negative(column))


def is_valid_without_price(column: str = "productprice") -> Column:
    """Return the predicate used by ``check_valid_price``."""
    return col("is_revenue_valid") & (col(column) <= PLACEHOLDER_PRICE)


def check_valid_price(orders: DataFrame) -> DataFrame:
    """Return order lines flagged as revenue but priced at or below the placeholder price."""
    return orders.filter(is_valid_without_price())


def check_clients_exist(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Return rows whose ``client_id`` is null or missing from the customer dimension."""
    return rows.join(customers, "client_id", "left_anti")


def find_orphan_keys(
    children: DataFrame, child_key: Column, parents: DataFrame, parent_key: Column
) -> DataFrame:
    """Return each non-null child ``key_value`` that has no parent, with its ``occurrences``."""
    # Avoid a join: Spark underestimates the size of a single key column of a compressed table and
    # would broadcast millions of keys through the driver.
    child_keys = children.select(
        child_key.alias("key_value"), lit(False).alias("is_known")
    )
    parent_keys = parents.select(
        parent_key.alias("key_value"), lit(True).alias("is_known")
    )
    return (
        child_keys.unionByName(parent_keys)
        .groupBy("key_value")
        .agg(
            count("key_value").alias("occurrences"),
            bool_or("is_known").alias("is_known"),
        )
        .filter(~col("is_known") & (col("occurrences") > 0))
        .drop("is_known")
    )


def check_hierarchy(
    products: DataFrame, levels: Sequence[str] = HIERARCHY_COLUMNS
) -> DataFrame:
    """Return labels with multiple parents, one row per parent. ``levels`` are ordered top-down."""
    edges = (
        struct(
            lit(level).alias("level"),
            col(level).alias("label"),
            col(parent).alias("parent"),
        )
        for parent, level in pairwise(levels)
    )
    return (
        products.select(inline(array(*edges)))
        .dropna()
        .groupBy("level", "label", "parent")
        .agg(count("*").alias("products"))
        .withColumn("parents", count("*").over(Window.partitionBy("level", "label")))
        .filter(col("parents") > 1)
        .drop("parents")
    )
