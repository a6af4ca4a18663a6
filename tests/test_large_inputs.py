"""Tests for scalability: what jobs send to the driver, shuffle and write."""

from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, xxhash64

from runrate.operators import bands, checks, cleaning
from runrate.plans import build, order_lines
from runrate.plans.models import Models
from runrate.queries.defaults import AS_OF
from runrate.sources.delimited import read_extract
from tests.support import (
    assert_results_equal,
    get_executed_plan,
    make_df,
    order,
    product,
    collect_sorted_rows,
    run_reference_sql,
)

JAN, MAR = date(2024, 1, 1), date(2024, 3, 1)


@pytest.fixture
def plans(monkeypatch) -> dict[str, list[str]]:
    """Capture the physical plan of each write, keyed by table.

    Also lowers the minimum range partition size so that a few rows span several partitions.
    """
    plans_by_table = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        table_path, is_table_write, _ = path.rpartition("/_loads/")
        if is_table_write:
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            plans_by_table[table_path.rpartition("/")[2]].append(plan)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(bands, "MIN_BAND_ROWS", 1)
    return plans_by_table


def count_shuffles(plan: str) -> int:
    return plan.count("- Exchange ")


def test_find_orphan_keys_does_not_broadcast_parent_table(spark):
    child_df = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (None,)], "id long")
    parent_df = spark.range(2, 100).union(spark.range(2, 3))
    orphans_df = checks.find_orphan_keys(child_df, col("id"), parent_df, col("id"))
    assert collect_sorted_rows(orphans_df) == [(1, 2)]
    assert "Broadcast" not in get_executed_plan(orphans_df)


def test_fct_orders_is_written_with_one_shuffle(spark, warehouse, odd_source, plans):
    build.build(warehouse, Models.from_source(spark, odd_source, AS_OF), ["fct_orders"])
    assert_results_equal(
        warehouse.read("fct_orders"), run_reference_sql(odd_source, "fct_orders")
    )
    assert [count_shuffles(plan) for plan in plans["fct_orders"]] == [1]


def test_fct_orders_is_range_partitioned_after_large_catalogue_join(
    spark, warehouse, odd_source, plans, monkeypatch
):
    monkeypatch.setattr(build, "SMALL_CATALOGUE", 0)
    build.build(warehouse, Models.from_source(spark, odd_source, AS_OF), ["fct_orders"])
    assert_results_equal(
        warehouse.read("fct_orders"), run_reference_sql(odd_source, "fct_orders")
    )
    (plan,) = plans["fct_orders"]
    assert plan.index("rangepartitioning") < plan.index("Join")


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(bands, "MAX_BAND_ROWS", 10)
    assert [
        bands.get_partition_count(spark.range(row_count)) for row_count in (0, 11, 1000)
    ] == [1, 2, 100]


def test_get_new_orders_drops_duplicate_and_existing_rows_in_one_shuffle(spark):
    stored_rows = [order(), order(ordercode="B", orderdate=None, subscription_id=None)]
    incoming_rows = [
        *stored_rows,
        order(duration_months="12.0"),
        order(quantity=2),
        order(quantity=2),
    ]
    existing_df = cleaning.cast_orders(
        make_df(spark, "raw_orders", [*stored_rows, order(ordercode="C")])
    )
    new_df = cleaning.get_new_orders(
        make_df(spark, "raw_orders", incoming_rows), existing_df
    )
    assert_results_equal(
        new_df, cleaning.clean_orders(make_df(spark, "raw_orders", [order(quantity=2)]))
    )
    assert count_shuffles(get_executed_plan(new_df)) == 1


def test_large_redelivered_batch_appends_only_new_rows(
    spark, warehouse, odd_source, monkeypatch
):
    monkeypatch.setattr(order_lines, "SMALL_BATCH", 0)
    raw_df = Models.from_source(spark, odd_source, AS_OF).raw("raw_orders")
    for batch_df in (raw_df.filter(xxhash64("ordercode") % 2 == 0), raw_df):
        with warehouse.publish() as draft:
            order_lines.append_new_orders(draft, batch_df)
    assert_results_equal(
        warehouse.read("clean_orders"), run_reference_sql(odd_source, "clean_orders")
    )


def test_staged_extracts_and_warehouse_tables_use_zstd_compression(
    spark, warehouse, tmp_path
):
    def get_compression_codecs(df, column):
        files = (
            pq.ParquetFile(file.removeprefix("file://")) for file in df.inputFiles()
        )
        row_groups = (
            file.metadata.row_group(0) for file in files if column in file.schema.names
        )
        return {row_group.column(0).compression for row_group in row_groups}

    extract_path = tmp_path / "customers.csv"
    extract_path.write_text("client_id;client_country;join_date;segment\n7;PT;;Home\n")
    customers_df = read_extract(spark, str(extract_path), "customers")
    assert get_compression_codecs(customers_df, "line_text") == {"ZSTD"}
    assert get_compression_codecs(
        warehouse.store("raw_customers", customers_df), "client_id"
    ) == {"ZSTD"}
