"""Tests for audit, breakdown and lifecycle reports against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from runrate.queries import builds, checks, customers, revenue, subscriptions
from tests.support import (
    at,
    change,
    make_customer,
    order,
    product,
    collect_sorted_rows,
    make_subscription,
    write_source,
)

JANUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 3, 4))
LAST_MONTH = date(2026, 6, 1)
A_THIRD = Decimal("33.33")
TWO_THIRDS = Decimal("66.67")
CATALOGUE = [product(10, "Names"), product(11, "Mail"), product(12, "Hosting")]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that queries the given tables and CATALOGUE, optionally selecting columns."""

    def run_query(query, *columns: str, **tables) -> list[tuple]:
        source = write_source(tmp_path, raw_products=CATALOGUE, **tables)
        return collect_sorted_rows(query(spark, source), *columns)

    return run_query


def one_month(day: str, **values) -> dict:
    return order(orderdate=day, duration_months="1", productprice="10", **values)


def held(*states: tuple[str | None, str | None]) -> list[dict]:
    """Build subscription rows from (status, expiry date) pairs, with IDs starting at 1."""
    return [
        make_subscription(n, status=status, expire_date=expiry)
        for n, (status, expiry) in enumerate(states, 1)
    ]


def test_kpi_report_includes_every_metric_even_if_null(report):
    rows = report(
        builds.kpi_report,
        raw_orders=[
            order(),
            order(orderdate="2024-04-01", product_id=11, productprice="180"),
            order(
                orderdate="2024-04-30",
                client_id=2,
                subscription_id="101",
                productprice="60",
            ),
        ],
        raw_customers=[make_customer(1), make_customer(2, join_date="2024-04-30")],
        raw_subscriptions=[
            make_subscription(100),
            make_subscription(101, expire_date="2024-04-30"),
        ],
    )
    assert len(rows) == len({row[:3] for row in rows}) == 40
    assert set(rows) >= {
        ("total_mrr", APRIL, "total_mrr", 20),
        ("mrr_growth", JANUARY, "mrr_growth_pct", None),
        ("mrr_growth", APRIL, "mrr_growth_pct", 100),
        ("new_mrr", APRIL, "new_mrr", 5),
        ("active_base", None, "active_clients", 1),
        ("arpu", APRIL, "arpu", 10),
        ("churned_subscriptions", APRIL, "churned_subscriptions", 1),
        ("customer_churn_rate", APRIL, "churn_rate_pct", 50),
        ("cross_sell_rate", None, "cross_sell_rate_pct", 50),
        ("cohort_retention", JANUARY, "retained_m3", 1),
        ("customer_ltv", None, "avg_monthly_arpu", 6),
    }


def test_documented_lifecycle_trims_status_but_is_case_sensitive(report):
    subscription_rows = held(
        ("UNPAID", "2026-07-01"),
        (" CANCELLED ", "2027-01-01"),
        ("cancelled", "2027-01-01"),
        (None, None),
        (None, "2026-05-31"),
        (None, "2026-06-01"),
    )
    columns = ("subscription_id", "is_active_documented", "is_churned_documented")
    rows = report(
        subscriptions.documented_lifecycle,
        *columns,
        raw_subscriptions=subscription_rows,
    )
    active = (True, False)
    churned = (False, True)
    neither = (False, False)
    assert [row[1:] for row in rows] == [
        active,
        churned,
        active,
        neither,
        churned,
        neither,
    ]


def test_at_risk_segment_lists_all_clients_of_unpaid_subscription_until_churn(report):
    subscription_rows = held(
        ("UNPAID", "2026-06-01"),
        ("UNPAID", "2026-05-31"),
        (" UNPAID", "2027-01-01"),
        ("AWAITING PAYMENT", None),
    )
    orders = [
        order(subscription_id="1", client_id=1 + n // 2, quantity=2 - n)
        for n in range(3)
    ]
    columns = ("subscription_id", "client_id", "days_to_expiry")
    assert report(
        subscriptions.at_risk_segment,
        *columns,
        raw_subscriptions=subscription_rows,
        raw_orders=orders,
    ) == [(1, 1, -30), (1, 2, -30), (4, None, None)]


def test_current_mrr_is_grouped_by_subscription_lifecycle(report):
    active_orders = [
        order(orderdate="2025-07-01", subscription_id=n)
        for n in ("1", "2", "404", None)
    ]
    assert report(
        subscriptions.mrr_by_lifecycle,
        raw_orders=[*active_orders, order(orderdate="2025-06-30", subscription_id="1")],
        raw_subscriptions=held((None, "2026-07-01"), ("UNPAID", "2026-07-01")),
    ) == [
        ("ACTIVE", 1, 10, 0, 25),
        ("SUSPENDED", 1, 10, 10, 25),
        ("UNKNOWN", 1, 10, 0, 25),
        ("UNLINKED", 0, 10, 0, 25),
    ]


def test_each_grace_period_includes_its_last_day(report):
    orders = [order(subscription_id=n) for n in "123"] + [
        order(subscription_id=n, orderdate=renewal_date, expiredate="2026-05-01")
        for n, renewal_date in {"1": "2025-01-17", "2": "2025-02-10"}.items()
    ]
    assert report(subscriptions.grace_period_sensitivity, raw_orders=orders) == [
        (0, 3, 0, 2, 0),
        *((days, 3, 1, 1, A_THIRD) for days in (7, 14, 30)),
        *((days, 3, 2, 0, TWO_THIRDS) for days in (60, 90)),
    ]


def test_ownership_transfer_is_neither_churn_nor_new_business(report):
    orders = [one_month("2026-05-01"), one_month("2026-06-01", client_id=2)]
    columns = ("month_date", "mrr_movement_type", "mrr_change")
    assert report(revenue.group_waterfall, *columns, raw_orders=orders) == [
        (date(2026, 5, 1), "new", 10),
        (LAST_MONTH, "flat", 0),
    ]


def test_cohort_retention_requires_exact_month_and_is_null_for_future_months(report):
    assert report(
        customers.cohort_retention_rates,
        raw_customers=[make_customer(n, join_date="2025-12-31") for n in (1, 2, 3)],
        raw_orders=[
            order(orderdate="2026-03-01"),
            order(orderdate="2026-06-30", client_id=2, duration_months="0"),
            order(orderdate="2026-04-01", client_id=3),
        ],
    ) == [(date(2025, 12, 1), False, 3, 1, 1, None, A_THIRD, A_THIRD, None)]


def test_customer_lifespan_includes_gaps_and_is_capped_at_last_closed_month(report):
    assert report(
        customers.ltv_by_segment,
        raw_customers=[make_customer(n, segment="B2B") for n in (1, 2, 3)],
        raw_orders=[
            *map(one_month, ("2024-01-31", "2024-04-01")),
            order(client_id=2, orderdate="2026-06-01"),
            order(client_id=404),
        ],
    ) == [(None, 1, 12, 120, 10), ("B2B", 2, Decimal("2.5"), 15, 6)]


def test_unmatched_product_adds_revenue_but_no_category(report):
    purchases = [(1, 10), (1, 11), (1, 404), (2, 404), (3, 404)]
    orders = [
        order(orderdate="2026-06-01", client_id=c, product_id=p) for c, p in purchases
    ]
    assert report(customers.arpu_by_category_count, raw_orders=orders) == [
        (LAST_MONTH, 0, 2, 20, 10, TWO_THIRDS),
        (LAST_MONTH, 2, 1, 30, 30, A_THIRD),
    ]


def test_zero_revenue_order_links_client_to_subscription(report):
    rows = report(
        customers.client_summary,
        raw_customers=[make_customer(n) for n in (1, 2, 3)],
        raw_subscriptions=held(
            (None, "2027-01-01"), (None, "2025-01-01"), ("UNPAID", None)
        ),
        raw_orders=[
            *[order(subscription_id="1")] * 2,
            order(subscription_id="2", orderdate="2024-03-05", product_id=404),
            order(
                subscription_id="3", orderdate="2024-06-01", product_id=11, quantity=0
            ),
            order(subscription_id="1", client_id=2, quantity=0),
        ],
    )
    assert [row[4:] for row in rows] == [
        (3, JANUARY, MARCH, 20, 1, 1, 1, 1),
        (1, None, None, 0, 0, 1, 0, 0),
        (0, None, None, 0, 0, 0, 0, 0),
    ]


def test_cross_sell_paths_start_from_every_first_month_category(report):
    purchases = [
        (1, 1, 10),
        (1, 1, 11),
        (1, 4, 12),
        (2, 1, 10),
        (2, 3, 12),
        (3, 1, 10),
        (3, 2, 10),
    ]
    orders = [
        order(client_id=c, orderdate=f"2024-0{m}-10", product_id=p)
        for c, m, p in purchases
    ]
    assert report(customers.cross_sell_paths, raw_orders=orders) == [
        ("Mail", "Hosting", 1, 1, 100, 3),
        ("Names", "Hosting", 2, 3, TWO_THIRDS, Decimal("2.5")),
    ]


def test_null_segment_is_distinguished_from_subtotals(report):
    assert report(
        revenue.mrr_by_segment_country,
        *("level", "segment", "client_country", "total_mrr", "arpu"),
        raw_customers=[make_customer(1, segment="B2B")],
        raw_orders=[order(), order(client_id=404), order(client_id=404, product_id=11)],
    ) == [
        ("country", None, "PT", 10, 10),
        ("country", None, "UNKNOWN", 20, 20),
        ("segment", None, None, 20, 20),
        ("segment", "B2B", None, 10, 10),
        ("segment_country", None, "UNKNOWN", 20, 20),
        ("segment_country", "B2B", "PT", 10, 10),
        ("total", None, None, 30, 15),
    ]


def test_top_movers_computes_share_over_all_clients_and_breaks_ties_by_lowest_id(
    report,
):
    assert report(
        revenue.top_mrr_movers,
        *("place", "client_id", "segment", "share_pct"),
        raw_customers=[make_customer(11), make_customer(12, segment="B2B")],
        raw_orders=[
            order(client_id=n, quantity=9 if n == 12 else 1) for n in range(1, 13)
        ],
    ) == [(1, 12, "B2B", 45), *((n + 1, n, None, 5) for n in range(1, 10))]


def test_audit_classifies_duplicate_order_codes(report):
    second_row_overrides = {
        "copy": {"duration_months": "12.0"},
        "no price": {"productprice": None},
        "repriced": {"productprice": "60"},
        "split": {"subscription_id": None, "productprice": "60"},
        "unreadable": {"duration_months": "yearly"},
    }
    orders = [
        order(ordercode=code, **overrides)
        for code in second_row_overrides
        for overrides in ({}, second_row_overrides[code])
    ]
    assert report(checks.ordercode_audit, raw_orders=orders) == [
        ("copy", 2, 1, 1, False, False),
        ("no price", 2, 2, 0, False, False),
        ("repriced", 2, 2, 0, False, True),
        ("split", 2, 2, 0, True, False),
    ]


def test_exclusion_bridge_uses_first_matching_reason(report):
    orders = [
        *[order(), order(duration_months="yearly")] * 2,
        order(flag_recurring=0, quantity=0),
        order(quantity=-1, productprice="-5"),
        order(productprice="-5"),
        order(productprice="0.01", duration_months="0"),
        order(duration_months="0"),
    ]
    assert [
        row[1:] for row in report(revenue.mrr_exclusion_bridge, raw_orders=orders)
    ] == [
        ("counted", 1, 120, 10),
        ("duplicate", 1, 120, 0),
        ("no_duration", 1, 120, 0),
        ("no_price", 1, Decimal("0.01"), 0),
        ("no_quantity", 1, 5, 0),
        ("not_recurring", 1, 0, 0),
        ("refund", 1, -5, 0),
        ("rejected", 2, 240, 0),
    ]


def test_currency_codes_are_normalized_after_deduplication(report):
    orders = [order(currency=code) for code in ("usd", "usd", " USD", "", None)]
    assert report(revenue.mrr_by_currency, raw_orders=orders) == [
        (JANUARY, "UNKNOWN", 2, 1, 20),
        (JANUARY, "USD", 2, 1, 20),
    ]


def test_redelivered_order_is_not_counted_as_late_arriving(report):
    orders = [
        order(loaded_at=at("2024-01-31T23:59")),
        order(loaded_at=at("2024-05-01")),
        order(loaded_at=at("2024-02-01"), quantity=2),
    ]
    rows = report(revenue.late_order_restatement, raw_orders=orders)
    assert rows == [(JANUARY, 10, 20, 30, 1, 22)]


def test_reconciliation_reports_unmatched_rows_even_with_zero_mrr(report):
    assert report(
        checks.reconcile_mrr,
        *("client_id", "issue", "stored_mrr", "current_mrr", "difference"),
        raw_orders=[order(), order(client_id=2), order(client_id=4, product_id=404)],
        order_changes=[
            change(1, "D", order()),
            change(2, "I", order(client_id=2, ordercode="B")),
            change(3, "I", order(client_id=3, duration_months="0")),
        ],
    ) == [
        (1, "surplus", 10, None, -10),
        (2, "different", 10, 20, 10),
        (3, "missing", None, 0, 0),
    ]
