"""Parse raw string columns into typed values and identify rows that fail to parse.

A value is *missing* when it is null, blank or the string ``NULL``, and converts to null. Any other
value that its parser rejects is *unparseable*, and its row is excluded from the models.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    isnotnull,
    when,
)

from runrate.functions import text
from runrate.functions.parsing import (
    parse_date,
    parse_duration,
    parse_id,
    parse_product_id,
)
from runrate.operators.frames import pushdown_barrier

Parsers = Mapping[str, Callable[[Column], Column]]

ORDER_PARSERS: Parsers = {
    "orderdate": parse_date,
    "expiredate": parse_date,
    "subscription_id": parse_id,
    "duration_months": parse_duration,
}
CUSTOMER_PARSERS: Parsers = {"join_date": parse_date}
SUBSCRIPTION_PARSERS: Parsers = {
    "creation_date": parse_date,
    "start_date": parse_date,
    "expire_date": parse_date,
}
_PARSERS = {
    "raw_orders": ORDER_PARSERS,
    "raw_customers": CUSTOMER_PARSERS,
    "raw_subscriptions": SUBSCRIPTION_PARSERS,
}


def convert(raw: DataFrame, parsers: Parsers) -> DataFrame:
    """Replace string columns with parsed values and add ``is_readable``. No rows are dropped."""
    parsed = raw.withColumns(
        {f"{name}_value": parse(raw[name]) for name, parse in parsers.items()}
    )
    is_valid = reduce(
        and_, (isnotnull(f"{n}_value") | text.is_missing(n) for n in parsers)
    )
    values = {name: col(f"{name}_value") for name in parsers}
    passthrough_cols = [name for name in raw.columns if name not in parsers]
    converted = parsed.select(
        *passthrough_cols, pushdown_barrier(**values, is_readable=is_valid)
    )
    return converted.select(*raw.columns, "is_readable")


def parse_valid_rows(raw: DataFrame, parsers: Parsers) -> DataFrame:
    """Parse the rows and drop those with an unparseable value."""
    return convert(raw, parsers).filter("is_readable").drop("is_readable")


def parse_error_conditions(table: str) -> dict[str, Column]:
    """Map each parsed column of a raw table to the condition that its value is unparseable."""
    if table == "raw_products":
        is_invalid_id = parse_product_id(col("product_id")).isNull()
        return {"product_id": isnotnull("product_code") & is_invalid_id}
    return {
        name: parse(col(name)).isNull() & ~text.is_missing(name)
        for name, parse in _PARSERS[table].items()
    }


def has_any_error(errors: Mapping[str, Column]) -> Column:
    """Return a predicate that is true when a row meets any of the error conditions."""
    return reduce(or_, errors.values())


def get_invalid_rows(df: DataFrame, errors: Mapping[str, Column]) -> DataFrame:
    """Return rows with any of the ``errors``, adding the error names as ``offending_columns``."""
    names = array(*(when(condition, name) for name, condition in errors.items()))
    return df.filter(has_any_error(errors)).withColumn(
        "offending_columns", array_compact(names)
    )


def rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    """Return the rows of a raw table that cleaning rejects for an unparseable value."""
    return get_invalid_rows(raw, parse_error_conditions(table))


def rejected_values(rejected: DataFrame, table: str) -> DataFrame:
    """Count the rows of ``rejected_rows`` by offending column and its raw value."""
    unpivoted = rejected.unpivot(
        "offending_columns",
        list(parse_error_conditions(table)),
        "column_name",
        "raw_value",
    )
    return (
        unpivoted.filter(array_contains("offending_columns", col("column_name")))
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("occurrences"))
    )
