"""Tests that streams match batch results regardless of micro-batch boundaries or interruptions."""

import os
import random
from datetime import date

import pytest
from runrate.sources.tables import stream_table
from runrate.streaming import watchlist
from tests.support import (
    change,
    append_source_file,
    make_df,
    collect_sorted_rows,
    run_reference_sql,
    make_subscription,
    write_source,
)


def count_unreadable_orders(source):
    return (
        run_reference_sql(source, "converted_orders")["readable"]
        .to_pylist()
        .count(False)
    )


def count_invalid_updates(source):
    return (
        run_reference_sql(source, "subscription_feed").num_rows
        - run_reference_sql(source, "usable_updates").num_rows
    )


def test_running_watchlist_stream_applies_updates(spark, warehouse, tmp_path):
    def make_unpaid(subscription_id):
        return make_subscription(subscription_id, status="UNPAID")

    def process_and_collect(*updates):
        append_source_file(source, "subscription_updates", updates)
        query.processAllAvailable()
        return collect_sorted_rows(
            warehouse.read(watchlist.WATCHLIST_TABLE),
            "subscription_id",
            "last_update_id",
        )

    source = write_source(tmp_path / "source")
    query = watchlist.watch_at_risk(
        stream_table(spark, source, "subscription_updates"),
        make_df(spark, "raw_subscriptions", [make_unpaid(1), make_unpaid(2)]),
        warehouse,
        as_of=date(2026, 10, 1),
        every="100 milliseconds",
    )
    try:
        upsert_and_delete = (
            change(7, "U", make_unpaid(3)),
            change(8, "D", make_unpaid(2)),
        )
        assert process_and_collect(*upsert_and_delete) == [(1, None), (3, 7)]
        assert process_and_collect(
            change(5, "U", make_unpaid(2)), change(9, "U", make_subscription(1))
        ) == [(3, 7)]
    finally:
        query.stop()
