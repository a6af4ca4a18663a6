"""Tests against hand-calculated results for four clients and twelve order rows."""

from datetime import date
from decimal import Decimal as D

import pytest

from runrate.operators import cleaning, in_force, kpis, marts
from runrate.plans.models import Models
from tests.support import (
    make_customer,
    make_df,
    order,
    product,
    collect_sorted_rows,
    make_subscription,
)

AS_OF = date(2024, 7, 1)
JAN, FEB, MAR, APR, MAY = (date(2024, month, 1) for month in range(1, 6))

ORDER_COLUMNS = (
    *("client_id", "ordercode", "orderdate", "subscription_id", "product_id"),
    *("quantity", "productprice", "duration_months", "flag_recurring"),
)
ORDERS = [
    (1, "A", "2024-01-10", "100", 10, 1, "120", "12", 1),
    (1, "A", "2024-01-10", "100", 10, 1, "120", "12.0", 1),
    (1, "B", "2024-02-05", "101", 20, 2, "10", "1", 1),
    (1, "C", "2024-02-20", "100", 10, 1, "-24", "12", 1),
    (1, "D", "2024-04-05", "NULL", 20, 1, "5", "1", 1),
    (2, "E", "2024-01-20", "102", 10, 1, "10", "1", 1),
    (2, "F", "2024-04-20", "103", 10, 1, "10", "1", 1),
    (2, "G", "2024-05-20", "103", 10, 1, "10", "0", 1),
    (3, "H", "2024-02-01", "104", 99, 1, "10", "3", 1),
    (4, "I", "2024-01-15", "105", 20, 1, "0.01", "12", 1),
    (4, "I", "2024-01-15", "106", 20, 0, "9", "12", 1),
    (4, "J", "2024-02-15", "NULL", 10, 1, "50", "12", 0),
]
SUBSCRIPTIONS = {
    100: ("2025-01-10", None),
    101: ("2024-03-05", "NULL"),
    102: ("2024-02-20", "CANCELLED"),
    103: ("2024-05-31", "UNPAID"),
    104: ("2024-06-01", None),
    105: ("2024-07-01", "NULL"),
    106: ("2025-01-15", " CANCELLED "),
    107: ("2020-01-01", "OWNER CHANGED"),
    108: (None, None),
    109: ("2026-01-01", None),
}
TABLES = {
    "raw_orders": [order(**dict(zip(ORDER_COLUMNS, values))) for values in ORDERS],
    "raw_customers": [
        make_customer(1),
        make_customer(
            2, client_country="  ", join_date="2024-01-20", segment=" agency\t"
        ),
        make_customer(3, client_country=None, join_date="NULL"),
        make_customer(4, join_date="2016-10-27"),
    ],
    "raw_products": [
        product(10, "Names,,,,"),
        product(20, "Mail,"),
        {"product_id": "junk"},
    ],
    "raw_subscriptions": [
        make_subscription(subscription_id, expire_date=expiry, status=status)
        for subscription_id, (expiry, status) in SUBSCRIPTIONS.items()
    ],
}


@pytest.fixture(scope="module")
def models(spark):
    return Models(lambda table: make_df(spark, table, TABLES[table]), AS_OF)


def test_cleaning_keeps_invalid_rows_and_removes_duplicates(models):
    assert (
        collect_sorted_rows(models.stg_orders, "is_revenue_valid")
        == [(False,)] * 4 + [(True,)] * 7
    )


def test_dimensions(models):
    products = collect_sorted_rows(
        models.dim_products, "product_id", "product_cat_desc"
    )
    assert products == [(10, "Names"), (20, "Mail")]
    assert collect_sorted_rows(models.dim_customers.drop("join_date")) == [
        (1, "PT", JAN, "HOME", False),
        (2, "UNKNOWN", JAN, "AGENCY", False),
        (3, "UNKNOWN", None, "HOME", False),
        (4, "PT", date(2016, 10, 1), "HOME", True),
    ]


def test_subscription_status_at_expiry_and_grace_period_boundaries(models):
    columns = (
        "subscription_id",
        "subscription_status_clean",
        "is_at_risk",
        "is_churned",
    )
    assert collect_sorted_rows(models.dim_subscriptions, *columns) == [
        (100, "ACTIVE", None, False),
        (101, "EXPIRED_SILENT", False, True),
        (102, "CANCELLED", False, True),
        (103, "SUSPENDED", True, True),
        (104, "EXPIRED_SILENT", None, False),
        (105, "ACTIVE", False, False),
        (106, "OTHER", False, False),
        (107, "IN_TRANSITION", False, False),
        (108, "OTHER", None, False),
        (109, "ACTIVE", None, False),
    ]


def test_grace_period_and_price_floor_are_configurable(models):
    no_grace_df = marts.dim_subscriptions(models.stg_subscriptions, AS_OF, grace_days=0)
    assert no_grace_df.filter("is_churned").count() == 4
    high_floor_df = cleaning.flag_revenue_valid(models.stg_orders, price_floor=D(100))
    assert high_floor_df.filter("is_revenue_valid").count() == 1


def test_monthly_mrr_fact(models):
    assert collect_sorted_rows(models.fct_mrr_monthly) == [
        (1, JAN, "Names", 10, 1, 1),
        (1, FEB, "Mail", 20, 1, 1),
        (1, APR, "Mail", 5, 0, 1),
        (2, JAN, "Names", 10, 1, 1),
        (2, APR, "Names", 10, 1, 1),
        (2, MAY, "Names", 0, 1, 1),
        (3, FEB, None, D("3.3333"), 1, 1),
    ]


def test_refund_is_netted_in_month_issued(models):
    refunds_df = marts.net_mrr(models.fct_orders).filter("refund_mrr <> 0")
    assert collect_sorted_rows(refunds_df) == [(1, FEB, "Names", 0, -2, -2)]


def test_waterfall_compares_months_with_orders(models):
    assert collect_sorted_rows(models.fct_mrr_waterfall) == [
        (JAN, "new", 2, 20, 20),
        (FEB, "expansion", 1, 20, 10),
        (FEB, "new", 1, D("3.3333"), D("3.3333")),
        (APR, "contraction", 1, 5, -15),
        (APR, "flat", 1, 10, 0),
        (MAY, "churn", 1, 0, -10),
    ]


def test_calendar_waterfall_includes_months_without_orders(models):
    assert collect_sorted_rows(
        in_force.calendar_waterfall(models.fct_mrr_monthly, through=MAY)
    ) == [
        (JAN, "new", 2, 20, 20),
        (FEB, "churn", 1, 0, -10),
        (FEB, "expansion", 1, 20, 10),
        (FEB, "new", 1, D("3.3333"), D("3.3333")),
        (MAR, "churn", 2, 0, D("-23.3333")),
        (APR, "reactivation", 2, 15, 15),
        (MAY, "churn", 2, 0, -15),
    ]


def test_mrr_is_spread_across_term_months(models):
    spread_df = in_force.term_spread_mrr(models.fct_orders, through=MAY)
    expected_totals = [20, D("33.3333"), D("13.3333"), D("28.3333"), 10]
    assert collect_sorted_rows(kpis.total_mrr(spread_df)) == list(
        zip([JAN, FEB, MAR, APR, MAY], expected_totals)
    )


@pytest.mark.parametrize(
    ("kpi", "column", "values"),
    [
        (kpis.total_mrr, "total_mrr", [20, D("23.3333"), 15, 0]),
        (kpis.mrr_growth, "mrr_growth_pct", [None, D("16.67"), D("-35.71"), -100]),
        (kpis.new_mrr, "new_mrr", [20, D("3.3333")]),
        (kpis.arpu, "arpu", [10, D("11.67"), D("7.5"), 0]),
    ],
)
def test_monthly_kpis(models, kpi, column, values):
    series = collect_sorted_rows(kpi(models.fct_mrr_monthly), "month_date", column)
    assert series == list(zip([JAN, FEB, APR, MAY], values))


def test_subscription_kpis(models):
    subscriptions_df = models.dim_subscriptions
    orders_df = models.stg_orders
    assert collect_sorted_rows(kpis.active_base(subscriptions_df, orders_df)) == [
        (2, 3)
    ]
    assert collect_sorted_rows(kpis.churned_subscriptions(subscriptions_df)) == [
        (FEB, 1),
        (MAR, 1),
        (MAY, 1),
    ]
    churn_rates_df = kpis.customer_churn_rate(
        models.fct_mrr_monthly, subscriptions_df, orders_df
    )
    assert collect_sorted_rows(churn_rates_df) == [
        (JAN, 2, 0, 0),
        (FEB, 2, 1, 50),
        (APR, 2, 0, 0),
        (MAY, 1, 1, 100),
    ]


def test_client_kpis(models):
    monthly_df = models.fct_mrr_monthly
    assert collect_sorted_rows(kpis.cross_sell_rate(monthly_df)) == [(2, 1, 50)]
    assert collect_sorted_rows(kpis.customer_ltv(monthly_df)) == [
        (D("3.3"), D("19.44"), D("5.83"), D("19.44"))
    ]
    cohorts_df = kpis.cohort_retention(models.dim_customers, monthly_df)
    assert collect_sorted_rows(cohorts_df) == [(None, 0, 0, 0, 0), (JAN, 2, 2, 0, 0)]
