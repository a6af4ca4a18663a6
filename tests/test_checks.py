"""Tests that each data quality check reports exactly the injected violations."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from runrate.operators import checks, profiling
from runrate.operators.frames import create_dataframe
from runrate.plans import quality
from runrate.sources.scratch import materialize
from tests.support import get_executed_plan, collect_sorted_rows


def test_not_null_check_reports_one_violation_per_null_column(spark):
    df = create_dataframe(
        spark, [(1, None, None), (2, " ", 7)], "line int, code string, client int"
    )
    violations_df = checks.check_not_null(df, ["code", "client"])
    assert collect_sorted_rows(violations_df, "line", "column_name") == [
        (1, "client"),
        (1, "code"),
    ]


def test_unique_and_accepted_values_checks_ignore_nulls(spark):
    codes = ["EUR", "EUR", "eur", "", None, None]
    df = create_dataframe(spark, [(code,) for code in codes], "code string")
    assert collect_sorted_rows(checks.check_unique(df, "code")) == [("EUR", 2)]
    assert collect_sorted_rows(checks.check_accepted_values(df, "code", ["EUR"])) == [
        ("", 1),
        ("eur", 1),
    ]
    top_values_df = profiling.value_counts(df, {"code": 2}, keep_null=True)
    assert collect_sorted_rows(top_values_df, "place", "value", "share") == [
        (1, None, 1 / 3),
        (2, "EUR", 1 / 3),
    ]


def test_amount_checks_at_boundary_values(spark):
    prices = [Decimal(price) for price in ("-0.0001", "0", "0.01", "0.0101")]
    rows = [*((price, True) for price in prices), (prices[1], False), (None, True)]
    df = create_dataframe(
        spark, rows, "productprice decimal(18,4), is_revenue_valid boolean"
    )
    assert collect_sorted_rows(checks.check_valid_price(df)) == rows[:3]
    assert (
        collect_sorted_rows(checks.check_non_negative(df, "productprice")) == rows[:1]
    )


def test_null_client_id_fails_existence_check_but_is_not_orphan_key(spark):
    df = create_dataframe(spark, [(1,), (2,), (2,), (None,)], "client_id bigint")
    customers_df = create_dataframe(spark, [(1,), (None,)], "client_id bigint")
    assert collect_sorted_rows(checks.check_clients_exist(df, customers_df)) == [
        (None,),
        (2,),
        (2,),
    ]
    join_key = col("client_id")
    assert collect_sorted_rows(
        checks.find_orphan_keys(df, join_key, customers_df, join_key)
    ) == [(2, 2)]


def test_hierarchy_check_flags_only_labels_with_multiple_non_null_parents(spark):
    parent_child_pairs = [
        ("A", "x"),
        ("A", "x"),
        ("B", "x"),
        ("A", "y"),
        (None, "y"),
        ("B", None),
    ]
    products_df = create_dataframe(
        spark, parent_child_pairs, "upper string, lower string"
    )
    violations_df = checks.check_hierarchy(products_df, ["upper", "lower"])
    assert collect_sorted_rows(violations_df) == [
        ("lower", "x", "A", 2),
        ("lower", "x", "B", 1),
    ]


@pytest.mark.parametrize(
    ("size", "missing", "repeated"), [(7, 3, 1), (2, 0, 0), (0, 0, 0)]
)
def test_not_null_and_unique_checks_share_one_scan(spark, size, missing, repeated):
    rows = list(enumerate([1, 2, 2, 2, None, None, None]))
    df = create_dataframe(spark, rows, "line int, client_id bigint").filter(
        col("line") < size
    )
    models = {"dim_customers": materialize(df)}
    report_df = quality.evaluate_model("dim_customers", models, count_rows=True)
    actual = collect_sorted_rows(report_df, "check_name", "failures", "row_count")
    assert actual == [("not_null", missing, size), ("unique", repeated, size)]
    assert get_executed_plan(report_df).count("FileScan") <= 1
