"""Declare the data quality checks for the ten models and report their failures."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from runrate.operators import checks
from runrate.operators.frames import union_with_label, union_all
from runrate.rules import LIFECYCLE_CLASSES
from runrate.sources.warehouse import Draft

QUALITY_REPORT_TABLE = "quality_report"


class Check(NamedTuple):
    """A data quality check on a single column."""

    name: str
    column: str


def _not_null_checks(*columns: str) -> list[Check]:
    return [Check("not_null", column) for column in columns]


def _primary_key_checks(column: str) -> list[Check]:
    return [Check("not_null", column), Check("unique", column)]


CHECKS: Mapping[str, Sequence[Check]] = {
    "stg_orders": [
        *_not_null_checks("ordercode", "client_id", "is_revenue_valid"),
        Check("valid_price", "productprice"),
    ],
    "stg_customers": _primary_key_checks("client_id"),
    "stg_products": _primary_key_checks("product_id"),
    "stg_subscriptions": [
        *_primary_key_checks("subscription_id"),
        Check("accepted_values", "subscription_status_clean"),
    ],
    "dim_customers": _primary_key_checks("client_id"),
    "dim_products": _primary_key_checks("product_id"),
    "dim_subscriptions": _primary_key_checks("subscription_id"),
    "fct_orders": _not_null_checks("client_id", "is_revenue_valid"),
    "fct_mrr_monthly": [
        *_not_null_checks("client_id", "month_date", "mrr"),
        Check("non_negative", "mrr"),
        Check("client_exists", "client_id"),
    ],
    "fct_mrr_waterfall": _not_null_checks("month_date", "mrr_movement_type"),
}

# Maps each row-level check to its failure condition.
_ROW_CHECKS = {
    "not_null": isnull,
    "non_negative": checks.is_negative,
    "valid_price": checks.is_valid_without_price,
}


def _find_violations(
    check: Check, df: DataFrame, models: Mapping[str, DataFrame]
) -> DataFrame:
    match check.name:
        case "accepted_values":
            return checks.check_accepted_values(df, check.column, LIFECYCLE_CLASSES)
        case "client_exists":
            return checks.check_clients_exist(df, models["dim_customers"])
    raise ValueError(f"Unknown check: {check.name}")


def _build_result_struct(check: Check, failures: Column) -> Column:
    return struct(
        lit(check.name).alias("check_name"),
        lit(check.column).alias("column_name"),
        failures.alias("failures"),
        (failures == 0).alias("passed"),
    )


def _evaluate_row_checks(
    df: DataFrame, row_checks: Sequence[Check], count_rows: bool
) -> DataFrame:
    failure_conditions = {
        check: _ROW_CHECKS[check.name](check.column) for check in row_checks
    }
    results = array(
        *(
            _build_result_struct(check, count_if(condition))
            for check, condition in failure_conditions.items()
        )
    )
    if count_rows:
        return df.agg(results.alias("results"), count("*").alias("row_count"))
    # Spark pushes this filter down, so passing rows skip most of the model's computation.
    return df.filter(reduce(or_, failure_conditions.values())).agg(
        results.alias("results")
    )


def _evaluate_key_checks(df: DataFrame, key: str, count_rows: bool) -> DataFrame:
    """Evaluate a key's not-null and uniqueness checks from a single grouped count."""
    not_null, unique = _primary_key_checks(key)
    occurrences = col("occurrences")
    null_count = zeroifnull(F.sum(when(isnull(key), occurrences)))
    duplicate_key_count = count_if(isnotnull(key) & (occurrences > 1))
    results = array(
        _build_result_struct(not_null, null_count),
        _build_result_struct(unique, duplicate_key_count),
    ).alias("results")
    row_count_aggs = (
        [zeroifnull(F.sum(occurrences)).alias("row_count")] if count_rows else []
    )
    return (
        df.groupBy(key)
        .agg(count("*").alias("occurrences"))
        .agg(results, *row_count_aggs)
    )


def evaluate_model(
    model: str, models: Mapping[str, DataFrame], count_rows: bool = False
) -> DataFrame:
    """Return one row per check on a model. ``count_rows`` adds ``row_count`` to row and key checks.

    ``client_exists`` is skipped if ``models`` does not include the customer dimension.
    """
    df = models[model]
    runnable_checks = [
        c
        for c in CHECKS[model]
        if c.name != "client_exists" or "dim_customers" in models
    ]
    keys = [c.column for c in runnable_checks if c.name == "unique"]
    non_key_checks = [
        c
        for c in runnable_checks
        if not any(c in _primary_key_checks(key) for key in keys)
    ]
    result_dfs = [_evaluate_key_checks(df, key, count_rows) for key in keys]
    if row_checks := [c for c in non_key_checks if c.name in _ROW_CHECKS]:
        result_dfs.append(_evaluate_row_checks(df, row_checks, count_rows))
    for check in (c for c in non_key_checks if c.name not in _ROW_CHECKS):
        result = array(_build_result_struct(check, count("*"))).alias("results")
        result_dfs.append(_find_violations(check, df, models).agg(result))
    report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), result_dfs)
    return report.select(lit(model).alias("model"), inline("results"), "*").drop(
        "results"
    )


def evaluate(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result row per declared check. A failed check does not stop the others."""
    return union_all(evaluate_model(model, models) for model in CHECKS)


def store_report(
    draft: Draft, models: Mapping[str, DataFrame], count_rows: bool = False
) -> bool:
    """Run all checks, write the report and return whether they all passed."""
    report = evaluate(models)
    draft.replace(
        QUALITY_REPORT_TABLE, with_rows_tested(report, models) if count_rows else report
    )
    return draft.read(QUALITY_REPORT_TABLE).filter(~col("passed")).isEmpty()


def with_rows_tested(report: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Add each model's row count to the report as ``rows_tested``."""
    row_counts = {
        model: models[model].agg(count("*").alias("rows_tested")) for model in CHECKS
    }
    return report.join(union_with_label(row_counts, "model"), "model").select(
        "model", "check_name", "column_name", "rows_tested", "failures", "passed"
    )
