"""Tests for incremental jobs: rebuild parity, minimal rewrites, idempotency and recovery."""

from datetime import date

import pytest

from runrate.plans import history, intake, order_lines
from runrate.plans.build import build
from runrate.plans.models import Models
from runrate.plans.totals import store_totals
from runrate.sources.tables import read_table
from tests.support import (
    assert_results_equal,
    at,
    change,
    make_customer,
    make_df,
    order,
    product,
    collect_sorted_rows,
    run_reference_sql,
    stopped,
    make_subscription,
)

AS_OF, LATER = date(2026, 7, 1), date(2026, 10, 1)
JAN, FEB, MAR, JUN = (date(2024, month, 1) for month in (1, 2, 3, 6))

JANUARY_ORDER = order()
FEBRUARY_ORDER = order(ordercode="B", orderdate="2024-02-10", productprice="240")
MARCH_ORDER = order(client_id=2, ordercode="C", orderdate="2024-03-10", product_id=20)
JUNE_ORDER = order(ordercode="D", orderdate="2024-06-10", productprice="180")
UNDATED_ORDER = order(client_id=2, ordercode="E", orderdate=None)
BASE_TABLES = {
    "raw_orders": [JANUARY_ORDER, FEBRUARY_ORDER, MARCH_ORDER, JUNE_ORDER],
    "raw_customers": [make_customer(1), make_customer(2)],
    "raw_products": [product(10), product(20, "Mail")],
    "raw_subscriptions": [
        make_subscription(100),
        make_subscription(101, expire_date="2026-08-01"),
    ],
}


def make_models(spark, as_of=AS_OF, **overrides):
    return Models(
        lambda table: make_df(spark, table, {**BASE_TABLES, **overrides}[table]), as_of
    )


def feeds(spark, **tables):
    return {table: make_df(spark, table, rows) for table, rows in tables.items()}


@pytest.fixture
def built(spark, warehouse):
    build(warehouse, make_models(spark))
    with warehouse.publish() as draft:
        store_totals(draft)
    return warehouse


def test_merge_changes_recovers_after_interruption(spark, warehouse):
    with warehouse.publish() as draft:
        order_lines.append_new_orders(
            draft, make_df(spark, "raw_orders", [JANUARY_ORDER, FEBRUARY_ORDER])
        )
    malformed_change = change(3, "I", order(expiredate="never"))
    valid_changes = [change(1, "D", JANUARY_ORDER), change(2, "I", JUNE_ORDER)]
    changes_df = make_df(spark, "order_changes", [*valid_changes, malformed_change])
    with stopped():
        order_lines.merge_changes(warehouse, changes_df)
    order_lines.merge_changes(warehouse, changes_df)
    assert collect_sorted_rows(warehouse.read("clean_orders"), "ordercode") == [
        ("B",),
        ("D",),
    ]
    assert collect_sorted_rows(
        warehouse.read("quarantine_clean_orders_changes"), "change_id"
    ) == [(3,)]


def test_ingest_counts_late_rows_once_and_skips_unchanged_partitions(spark, warehouse):
    april = at("2024-04-01")
    late_order = order(ordercode="L", subscription_id="101", loaded_at=april)
    april_batch = [
        {**FEBRUARY_ORDER, "loaded_at": april},
        late_order,
        order(orderdate="soon", loaded_at=april),
    ]
    raw_dfs = (
        make_df(
            spark,
            "raw_orders",
            [JANUARY_ORDER, FEBRUARY_ORDER, MARCH_ORDER, *april_batch],
        ),
        make_df(spark, "raw_products", BASE_TABLES["raw_products"]),
    )
    intake.ingest(warehouse, *raw_dfs, until=april)
    initial_snapshot = warehouse.snapshot()
    with stopped():
        intake.ingest(warehouse, *raw_dfs)
    intake.ingest(warehouse, *raw_dfs)

    assert collect_sorted_rows(warehouse.read(intake.MONTHLY_MRR_TABLE)) == [
        (1, JAN, "Names", 20, 2, 1, 1),
        (1, FEB, "Names", 20, 1, 1, 0),
        (2, MAR, "Mail", 10, 1, 1, 0),
    ]
    unchanged_folders = warehouse.snapshot().folders(
        intake.MONTHLY_MRR_TABLE, {FEB, MAR}
    )
    assert unchanged_folders == initial_snapshot.folders(
        intake.MONTHLY_MRR_TABLE, {FEB, MAR}
    )
    assert warehouse.read("quarantine_revenue_lines").count() == 1

    snapshot_before_rerun = warehouse.snapshot()
    intake.ingest(warehouse, *raw_dfs, until=april)
    intake.ingest(warehouse, *raw_dfs)
    assert warehouse.snapshot().changed_since(snapshot_before_rerun) == []


def test_history_matches_reference_across_batches_and_partitions(
    spark, warehouse, odd_source, many_ranges
):
    subscriptions_df = Models.from_source(spark, odd_source, AS_OF).stg_subscriptions
    updates_df = read_table(spark, odd_source, "subscription_updates")
    history.record_history(
        warehouse, subscriptions_df, updates_df.filter("update_id % 3 = 0")
    )
    history.record_history(warehouse, subscriptions_df, updates_df)
    assert_results_equal(
        warehouse.read(history.HISTORY_TABLE),
        run_reference_sql(odd_source, "subscription_versions"),
    )

    snapshot_before_rerun = warehouse.snapshot()
    history.record_history(warehouse, subscriptions_df, updates_df)
    assert warehouse.snapshot().changed_since(snapshot_before_rerun) == []


def test_history_version_spans_partitions_of_no_op_updates(
    spark, warehouse, many_ranges
):
    statuses = ["UNPAID"] * 300 + ["LOST"] * 100
    rows = [
        change(n, "U", make_subscription(100, status=status))
        for n, status in enumerate(statuses)
    ]
    subscriptions_df = make_models(spark, raw_subscriptions=[]).stg_subscriptions
    history.record_history(
        warehouse, subscriptions_df, make_df(spark, "subscription_updates", rows)
    )
    versions = collect_sorted_rows(
        warehouse.read(history.HISTORY_TABLE), "version", "status_raw", "valid_to"
    )
    assert versions == [(1, "UNPAID", rows[300]["changed_at"]), (2, "LOST", None)]
