"""Data profiling tests on a small, deliberately dirty extract with manually calculated results."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from runrate.queries import checks, profiles
from tests.support import (
    make_customer,
    order,
    product,
    collect_sorted_rows,
    make_subscription,
    write_source,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write seven orders: a duplicate pair, three placeholder-priced rows and an unparseable pair."""

    def make_placeholder_order(order_date: str, **overrides) -> dict:
        return order(productprice="0.01", orderdate=order_date, **overrides)

    # The unparseable values are synthetic test data.
    invalid_values = {
        "subscription_id": "n/a",
        "orderdate": "2021-02-30",
        "duration_months": "yearly",
    }
    unlinked_values = {"client_id": 2, "product_id": 11, "subscription_id": None}
    return write_source(
        tmp_path_factory.mktemp("dirty"),
        raw_orders=[
            order(),
            order(duration_months="12.0"),
            make_placeholder_order(
                "2024-01-11",
                quantity=0,
                duration_months="120",
                subscription_id=" NULL ",
            ),
            make_placeholder_order(
                "2024-01-20", quantity=None, duration_months="9", **unlinked_values
            ),
            make_placeholder_order("", client_id=404, product_id=404),
            *[order(productprice="-5", quantity=0, flag_recurring=0, **invalid_values)]
            * 2,
        ],
        raw_customers=[
            make_customer(
                1,
                client_country="\N{NO-BREAK SPACE}",
                join_date="2016-10-26",
                segment="B2C",
            ),
            make_customer(
                2, client_country="NA", join_date=" 2016-10-27", segment="B2B"
            ),
        ],
        raw_products=[
            product(10, "Names,,"),
            product(11, "Mail"),
            product("footer", product_code=None),
            product("draft"),
        ],
        raw_subscriptions=[
            make_subscription(1, expire_date="2026-07-01"),
            make_subscription(2, expire_date="2026-06-30", status="NULL"),
            make_subscription(3, status=""),
            make_subscription(4, status="NULL"),
            make_subscription(5, expire_date="soon", status="unpaid"),
        ],
    )


def index_by_column(profile_df: DataFrame) -> dict[str, tuple]:
    return {
        f"{table}.{column}": tuple(stats)
        for table, column, *stats in collect_sorted_rows(profile_df)
    }


def test_missing_value_markers_also_count_as_non_null(spark, source):
    column_stats = index_by_column(profiles.profile_columns(spark, source))
    assert column_stats["raw_orders.subscription_id"] == ("string", 7, 6, 1)
    assert column_stats["raw_orders.quantity"] == ("bigint", 7, 6, 0)
    assert column_stats["raw_customers.client_country"] == ("string", 2, 2, 1)


def test_date_profile_rounds_fractional_days_down(spark, source):
    expected_dates = (date(2024, 1, day) for day in (12, 10, 10, 10, 13, 20))
    column_stats = index_by_column(profiles.profile_dates(spark, source))
    assert column_stats["raw_orders.orderdate"] == (4, 1, 2, *expected_dates)


def test_text_profile_breaks_mode_ties_by_smallest_value(spark, source):
    column_stats = index_by_column(profiles.profile_text(spark, source))
    assert column_stats["raw_orders.orderdate"] == (7, 5, "2021-02-30", 2)
    assert column_stats["raw_subscriptions.status"] == (4, 3, "NULL", 2)
    assert column_stats["raw_orders.renewcode"] == (0, 0, None, None)


def test_largest_durations_returns_top_ten_by_numeric_value(spark, tmp_path):
    orders = [
        order(duration_months=str(months))
        for months in (*range(1, 13), "12.0", "yearly")
    ]
    top_durations_df = profiles.largest_durations(
        spark, write_source(tmp_path, raw_orders=orders)
    )
    assert collect_sorted_rows(top_durations_df) == [
        *((months, 1) for months in range(3, 12)),
        (12, 2),
    ]


def test_placeholder_profiles_exclude_unmatched_products_but_keep_unmatched_clients(
    spark, source
):
    by_category_df = profiles.placeholder_by_category(spark, source)
    assert collect_sorted_rows(by_category_df) == [("Mail", 1, 50), ("Names", 1, 50)]
    by_segment_df = profiles.placeholder_by_segment(spark, source)
    assert collect_sorted_rows(by_segment_df) == [
        (None, 1, 1, 100),
        ("B2B", 1, 1, 100),
        ("B2C", 5, 1, 20),
    ]


def test_null_quantity_is_not_counted_as_zero(spark, source):
    assert collect_sorted_rows(profiles.condition_overlap(spark, source)) == [
        (1, 3, 3, 2, 2)
    ]


def test_unlinked_orders_exclude_unparseable_subscription_ids(spark, source):
    profile_df = profiles.profile_unlinked_orders(spark, source)
    assert collect_sorted_rows(profile_df, "column_name", "n", "p25", "stddev") == [
        ("duration_months", 2, 36.75, pytest.approx(111 / 2**0.5)),
        ("flag_recurring", 2, 1, 0),
        ("productprice", 2, pytest.approx(0.01), pytest.approx(0)),
        ("quantity", 1, 0, None),
    ]


def test_subscription_is_unexpired_on_expiry_date(spark, source):
    assert collect_sorted_rows(profiles.expiry_split(spark, source)) == [(3, 1)]
    status_counts_df = profiles.unexpired_status_counts(spark, source)
    assert collect_sorted_rows(status_counts_df) == [(None, 1), ("", 1), ("NULL", 1)]


def test_rejected_row_is_counted_for_each_unparseable_value(spark, source):
    assert collect_sorted_rows(checks.rejected_values(spark, source)) == [
        ("raw_orders", "duration_months", "yearly", 2),
        ("raw_orders", "orderdate", "2021-02-30", 2),
        ("raw_orders", "subscription_id", "n/a", 2),
        ("raw_products", "product_id", "draft", 1),
        ("raw_subscriptions", "expire_date", "soon", 1),
    ]


def test_findings_count_rejected_rows_but_not_as_duplicates(spark, source):
    assert collect_sorted_rows(
        profiles.findings_report(spark, source), "finding", "affected", "total"
    ) == [
        ("duplicate_line", 1, 7),
        ("expired", 1, 5),
        ("migration_join", 1, 2),
        ("negative_price", 2, 7),
        ("no_code", 1, 4),
        ("no_country", 1, 2),
        ("no_status", 3, 5),
        ("no_subscription", 2, 7),
        ("one_time", 2, 7),
        ("placeholder_price", 3, 7),
        ("trailing_commas", 1, 4),
        ("unexpired", 3, 5),
        ("zero_quantity", 3, 7),
    ]
