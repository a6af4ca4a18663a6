"""Tests that estimates stay within their error bounds on inputs that exceed sketch capacity."""

from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from runrate.operators import sketches
from runrate.queries import estimates
from tests.support import (
    assert_results_equal,
    make_customer,
    order,
    product,
    collect_sorted_rows,
    run_reference_sql,
    write_source,
)


def test_estimates_distinct_clients_across_overlapping_months(spark):
    revenue_df = spark.range(14 * 30_000).selectExpr(
        "id % 30000 + id div 30000 * 10000 AS client_id",
        "add_months(DATE '2024-01-01', int(id div 30000)) AS month_date",
        "string(NULL) AS product_cat_desc",
    )
    sketch_df = sketches.client_sketches(revenue_df)
    expected_trailing = [30_000 + 10_000 * min(month, 11) for month in range(14)]
    actual_rows = collect_sorted_rows(sketches.trailing_clients(sketch_df))
    assert [row[2] for row in actual_rows] == pytest.approx([30_000] * 14, rel=0.05)
    assert [row[3] for row in actual_rows] == pytest.approx(expected_trailing, rel=0.05)
    march_to_may_df = sketches.estimate_distinct_clients(
        sketch_df, date(2024, 3, 1), date(2024, 5, 1)
    )
    assert collect_sorted_rows(march_to_may_df) == [
        (None, pytest.approx(50_000, rel=0.05))
    ]


def test_client_estimates_ignore_duplicates_and_row_order(spark):
    revenue_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS client_id",
        "add_months(DATE '2024-01-01', int(sqrt(id) / 8)) AS month_date",
        "'Names' AS product_cat_desc",
    )
    duplicated_df = revenue_df.union(revenue_df).repartition(7)
    sketch_dfs = [sketches.client_sketches(df) for df in (revenue_df, duplicated_df)]
    assert_results_equal(*map(sketches.trailing_clients, sketch_dfs))


def test_approx_active_clients_handles_edge_cases(spark, odd_source):
    columns = ("month_date", "product_cat_desc", "client_id")
    monthly_rows = collect_sorted_rows(
        run_reference_sql(odd_source, "mrr_monthly"), *columns
    )
    dated_rows = [row for row in monthly_rows if row[0]]

    def get_expected_count(end_month, category, window_months):
        clients = {
            client
            for month, row_category, client in dated_rows
            if row_category == category
            and 0
            <= (end_month.year - month.year) * 12 + end_month.month - month.month
            < window_months
        }
        return pytest.approx(len(clients), rel=0.05, abs=2)

    assert collect_sorted_rows(estimates.approx_active_clients(spark, odd_source)) == [
        (
            *group_key,
            get_expected_count(*group_key, 1),
            get_expected_count(*group_key, 12),
        )
        for group_key in dict.fromkeys(row[:2] for row in dated_rows)
    ]


def test_price_quantiles_are_within_rank_error_bound(spark):
    df = spark.range(600_000).selectExpr(
        "'Names' AS category",
        "CAST(if(id % 3 = 0, 0.01, hash(id) % 100000 / 7) AS decimal(18,4)) AS productprice",
    )
    prices = np.sort(
        df.selectExpr("bigint(productprice * 10000)").toArrow()[0].to_numpy()
    )
    ((_, count, *quantiles),) = collect_sorted_rows(
        sketches.estimate_price_quantiles(df, "category")
    )
    assert count == len(prices)
    for probability, price in zip(
        [0, 0.25, 0.5, 0.75, 0.99, 1], quantiles, strict=True
    ):
        lower_rank, upper_rank = (
            prices.searchsorted(int(price * 10000), side) for side in ("left", "right")
        )
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (probability + 0.001) * count
            and upper_rank >= (probability - 0.001) * count
        )


def test_approx_price_quantiles_handles_edge_cases(spark, tmp_path):
    max_price = Decimal("99999999999999.9999")
    orders = [
        order(productprice=max_price, orderdate="soon"),
        order(productprice=None, product_id=20),
        *(
            order(productprice=price, product_id=None)
            for price in ("-5", "0.01", "0.01")
        ),
    ]
    products = [product(10), product(20, "Mail")]
    source = write_source(tmp_path, raw_orders=orders, raw_products=products)
    assert collect_sorted_rows(estimates.approx_price_quantiles(spark, source)) == [
        (None, 3, -5, -5, *[Decimal("0.01")] * 4),
        ("Names", 1, *[max_price] * 6),
    ]


def test_finds_frequent_values_in_high_cardinality_column(spark):
    df = spark.range(500_000).selectExpr(
        """CASE WHEN id % 5 = 0 THEN NULL WHEN id % 5 = 1 THEN -1 WHEN id % 250 = 2 THEN -2
           WHEN id % 315 = 3 THEN -3 ELSE id END AS client_id"""
    )
    exact_counts = Counter(
        str(value) for value in df.toArrow()[0].drop_null().to_pylist()
    )
    total = exact_counts.total()
    assert exact_counts["-3"] < 0.004 * total < 0.005 * total <= exact_counts["-2"]
    assert collect_sorted_rows(sketches.find_frequent_values(df, ["client_id"])) == [
        (
            "client_id",
            value,
            pytest.approx(exact_counts[value], abs=0.001 * total),
            total,
        )
        for value in ("-1", "-2")
    ]


def test_approx_frequent_values_handles_edge_cases(spark, tmp_path):
    customers = [
        make_customer(n, join_date=join_date)
        for n, join_date in enumerate(["NULL", "", None])
    ]
    orders = [order(product_id=None)] * 2
    source = write_source(tmp_path, raw_orders=orders, raw_customers=customers)
    assert collect_sorted_rows(estimates.approx_frequent_values(spark, source)) == [
        ("raw_customers", "join_date", "", 1, 2),
        ("raw_customers", "join_date", "NULL", 1, 2),
        ("raw_orders", "client_id", "1", 2, 2),
    ]
