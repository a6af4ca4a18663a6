"""Boundary-case tests for reports, using small datasets and manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from runrate.queries import builds, customers, kpis, revenue, subscriptions
from runrate.sources.schemas import EXTRACT_SCHEMAS
from tests.support import (
    at,
    change,
    make_customer,
    order,
    product,
    quote,
    collect_sorted_rows,
    settings,
    make_subscription,
    write_source,
)


def update(
    sequence_number: int, op: str, changed_at: str, subscription_id: int, **overrides
) -> dict:
    return {
        **change(sequence_number, op, make_subscription(subscription_id, **overrides)),
        "changed_at": at(changed_at),
    }


def test_churn_metrics_are_null_for_month_within_grace_period(spark, tmp_path):
    expiry_dates = ["2026-05-31", "2026-06-01", "2027-01-01", "2027-01-01"]
    rows = [
        make_subscription(n, start_date="2026-04-05", expire_date=d)
        for n, d in enumerate(expiry_dates)
    ]
    base_df = subscriptions.subscription_base(
        spark, write_source(tmp_path, raw_subscriptions=rows)
    )
    assert collect_sorted_rows(base_df) == [
        (date(2026, 4, 1), 0, 4, 0, 4, None),
        (date(2026, 5, 1), 4, 0, 1, 3, 25),
        (date(2026, 6, 1), 3, 0, None, None, None),
    ]


@pytest.fixture(scope="module")
def open_payments(tmp_path_factory) -> str:
    """Write five unpaid subscriptions: one paid on day 30, one on day 31, and three deleted."""
    unpaid = [
        make_subscription(n, status="UNPAID", expire_date="2026-07-01")
        for n in range(1, 6)
    ]
    updates = [
        update(
            1, "U", "2026-07-10", 1, status="AWAITING PAYMENT", expire_date="2026-08-01"
        ),
        update(2, "U", "2026-07-31T23:59", 1),
        update(3, "U", "2026-08-01", 2),
        update(4, "D", "2026-07-05", 3),
        update(5, "D", "2026-07-05", 4),
        update(6, "U", "2026-07-05", 4),
        update(7, "D", "2026-07-05", 5),
        update(8, "U", "2026-07-06", 5, status="UNPAID", expire_date="2026-09-01"),
    ]
    source_dir = tmp_path_factory.mktemp("payments")
    return write_source(
        source_dir, raw_subscriptions=unpaid, subscription_updates=updates
    )


def test_delete_counts_as_transition_even_if_subscription_is_restored(
    spark, open_payments
):
    transitions_df = subscriptions.status_transitions(spark, open_payments)
    assert collect_sorted_rows(
        transitions_df, "from_status", "to_status", "moves", "share_pct"
    ) == [
        ("AWAITING PAYMENT", "NONE", 1, 100),
        ("UNPAID", "AWAITING PAYMENT", 1, 20),
        ("UNPAID", "DELETED", 3, 60),
        ("UNPAID", "NONE", 1, 20),
    ]


def test_payment_grace_period_includes_day_30_but_not_day_31(spark, open_payments):
    assert collect_sorted_rows(
        subscriptions.payment_recovery(spark, open_payments)
    ) == [
        (date(2026, 7, 1), 5, 2, 0, 0, 3, 0, 0, 1, 20),
        (date(2026, 9, 1), 1, 0, 0, 0, 0, 0, 1, 0, None),
    ]


def test_exchange_rates_are_forward_filled_corrected_and_compared_to_prior_month(
    spark, tmp_path
):
    quotes = [
        quote(1, "2024-02-29", "USD", "0.5"),
        quote(4, "2024-02-29", " usd", "0.8"),
        quote(2, "2024-03-01", "USD", "0.900005"),
        quote(3, "2024-03-30", "USD", "0"),
        quote(5, "2024-01-01", "EUR", "7"),
    ]
    orders = [
        order(),
        order(currency="USD"),
        order(currency="usd", orderdate="2024-03-31"),
    ]
    source = write_source(tmp_path, raw_orders=orders, exchange_rates=quotes)
    assert collect_sorted_rows(revenue.mrr_in_reporting_currency(spark, source)) == [
        (date(2024, 1, 1), 10, 1, 10, 0, 10),
        (
            date(2024, 3, 1),
            Decimal("9.0001"),
            0,
            Decimal("9.0001"),
            Decimal("1.0001"),
            8,
        ),
    ]


def test_duplicate_keys_fail_staging_checks_and_marts_keep_latest_record(
    spark, tmp_path
):
    files = {
        "customers_10.csv": ["1;PT;;Home", ";PT;;Home"],
        "customers_9.csv": ["1;FR;;Home", "1;ES;;Home"],
        "products_1.csv": ["10;P;;;;;Names", "10;P;;;;;Mail"],
        "orders_1.csv": [";A;;2024-01-10;;;10;1;120;EUR;12;1"] * 2,
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, rows in files.items()
        for line_no, text in enumerate(
            [";".join(EXTRACT_SCHEMAS[name.split("_")[0]]), *rows], start=1
        )
    ]
    session = spark.newSession()
    report_df = builds.build_from_deliveries(
        session, write_source(tmp_path, extract_lines=lines)
    )
    assert report_df.count() == 26
    assert collect_sorted_rows(report_df.filter("not passed").drop("passed")) == [
        ("fct_mrr_monthly", "client_exists", "client_id", 1, 1),
        ("fct_mrr_monthly", "not_null", "client_id", 1, 1),
        ("fct_orders", "not_null", "client_id", 1, 1),
        ("stg_customers", "not_null", "client_id", 4, 1),
        ("stg_customers", "unique", "client_id", 4, 1),
        ("stg_orders", "not_null", "client_id", 1, 1),
        ("stg_products", "unique", "product_id", 2, 1),
    ]
    assert collect_sorted_rows(session.table("dim_customers"), "client_country") == [
        ("ES",)
    ]
    assert collect_sorted_rows(session.table("fct_orders"), "product_cat_desc") == [
        ("Mail",)
    ]


def test_mrr_churns_at_term_end_and_reactivates_on_new_order(spark, tmp_path):
    initial_order = order(duration_months="1.5", productprice="15")
    reactivation_order = order(
        orderdate="2024-05-31", duration_months="1", productprice="4"
    )
    waterfall_df = revenue.spread_waterfall(
        spark, write_source(tmp_path, raw_orders=[initial_order, reactivation_order])
    )
    assert collect_sorted_rows(
        waterfall_df, "month_date", "mrr_movement_type", "mrr_change"
    ) == [
        (date(2024, 1, 1), "new", 10),
        (date(2024, 2, 1), "flat", 0),
        (date(2024, 3, 1), "churn", -10),
        (date(2024, 5, 1), "reactivation", 4),
        (date(2024, 6, 1), "churn", -4),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amount_overflow_error_identifies_order(spark, tmp_path, ansi):
    source = write_source(
        tmp_path, raw_orders=[order(ordercode="HUGE", quantity=10**15)]
    )
    with (
        settings(spark, {"spark.sql.ansi.enabled": ansi}),
        pytest.raises(Exception, match="order HUGE of client 1 is too large"),
    ):
        kpis.total_mrr(spark, source).collect()


def test_renewal_window_includes_day_30_but_not_day_31(spark, tmp_path):
    renewal_dates = {"1": "2025-02-09", "2": "2025-02-10"}
    orders = [order(subscription_id=subscription_id) for subscription_id in "123"] + [
        order(
            subscription_id=subscription_id,
            orderdate=renewal_date,
            expiredate="2026-06-01",
        )
        for subscription_id, renewal_date in renewal_dates.items()
    ]
    rates_df = subscriptions.renewal_rate(
        spark, write_source(tmp_path, raw_orders=orders)
    )
    assert collect_sorted_rows(rates_df) == [(date(2025, 1, 1), 3, 1, Decimal("33.33"))]


def test_retention_excludes_new_clients_and_gross_retention_excludes_expansion(
    spark, tmp_path
):
    purchases = [(1, 2025, "10"), (2, 2025, "30"), (1, 2026, "25"), (3, 2026, "99")]
    orders = [
        order(
            client_id=client_id,
            orderdate=f"{year}-06-15",
            duration_months="1",
            productprice=price,
        )
        for client_id, year, price in purchases
    ]
    retention_df = revenue.revenue_retention(
        spark, write_source(tmp_path, raw_orders=orders)
    )
    assert collect_sorted_rows(retention_df) == [
        (date(2026, 6, 1), 2, 1, 40, 25, Decimal("62.5"), 25)
    ]


def test_survival_censors_active_and_grace_period_subscriptions(spark, tmp_path):
    expiry_dates = [
        "2026-02-01",
        "2026-06-01",
        "2030-01-01",
        "2030-01-01",
        "2026-01-30",
    ]
    rows = [
        make_subscription(n, start_date="2026-01-31", expire_date=d)
        for n, d in enumerate(expiry_dates)
    ]
    source = write_source(tmp_path, raw_subscriptions=rows)
    assert collect_sorted_rows(subscriptions.subscription_survival(spark, source)) == [
        (2026, 1, 4, 1, 0, pytest.approx(0.75)),
        (2026, 5, 3, 0, 1, pytest.approx(0.75)),
        (2026, 6, 2, 0, 2, pytest.approx(0.75)),
    ]


def test_cohort_includes_inactive_clients_and_excludes_revenue_before_join_month(
    spark, tmp_path
):
    cohort_customers = [
        make_customer(1, join_date="2026-04-30"),
        make_customer(2, join_date="2026-04-01"),
    ]
    source = write_source(
        tmp_path,
        raw_customers=[*cohort_customers, make_customer(3, join_date="2016-10-26")],
        raw_orders=[
            order(orderdate="2026-03-10", duration_months="3", productprice="30")
        ],
    )
    cohort_month = date(2026, 4, 1)
    assert collect_sorted_rows(customers.cohort_revenue_curve(spark, source)) == [
        (cohort_month, 0, 2, 1, 10, 10, 5),
        (cohort_month, 1, 2, 1, 10, 20, 10),
        (cohort_month, 2, 2, 0, 0, 20, 10),
    ]


def test_rollup_distinguishes_unmatched_product_from_grand_total(spark, tmp_path):
    orders = [order(), order(product_id=404, productprice="240", subscription_id=None)]
    source = write_source(tmp_path, raw_orders=orders, raw_products=[product(10)])
    top_levels_df = revenue.mrr_hierarchy_rollup(spark, source).filter("depth <= 1")
    assert collect_sorted_rows(
        top_levels_df, "depth", "product_cat_desc", "mrr", "clients", "subscriptions"
    ) == [
        (0, None, 30, 1, 1),
        (1, None, 20, 1, 0),
        (1, "Names", 10, 1, 1),
    ]
