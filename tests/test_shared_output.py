"""Tests that jobs sharing an output folder keep it consistent and rewrite only changed data."""

from datetime import date
from pathlib import Path

import pytest

from runrate.plans import intake
from runrate.plans.build import build, register_release_views
from runrate.plans.extract_diff import diff_extracts
from runrate.plans.full_run import full_run
from runrate.plans.models import Models
from runrate.queries import revenue
from runrate.queries.defaults import AS_OF
from runrate.sources import warehouse as storage
from runrate.sources.schemas import EXTRACT_SCHEMAS
from runrate.sources.tables import read_table
from runrate.sources.warehouse import Warehouse
from tests.support import (
    at,
    change,
    append_source_file,
    make_df,
    order,
    product,
    collect_sorted_rows,
    write_source,
)

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
FEBRUARY_ORDER = order(ordercode="B", orderdate="2024-02-10", productprice="240")
BASE_TABLES = {"raw_orders": [order()], "raw_products": [product(10)]}


def test_full_run_rebuilds_table_overwritten_by_another_job(spark, warehouse, tmp_path):
    extract_dir = tmp_path / "files"
    extract_dir.mkdir()
    for extract_name, columns in EXTRACT_SCHEMAS.items():
        rows = "7;PT;;Home\n" if extract_name == "customers" else ""
        (extract_dir / f"{extract_name}.csv").write_text(f"{';'.join(columns)}\n{rows}")
    full_run(warehouse, str(extract_dir), AS_OF)
    empty_models = Models(lambda table: make_df(spark, table, []), AS_OF)
    other_job_snapshot = build(warehouse, empty_models, ["dim_customers"])
    full_run(warehouse, str(extract_dir), AS_OF)
    assert collect_sorted_rows(warehouse.read("dim_customers"), "client_id") == [(7,)]
    assert "raw_customers" not in warehouse.snapshot().changed_since(other_job_snapshot)


def test_ingest_includes_rows_with_out_of_order_load_timestamps(
    spark, warehouse, tmp_path
):
    source = write_source(tmp_path / "source", raw_orders=[order(orderdate="soon")])
    for load_date in ("2099-01-01", "2024-06-01", "2024-01-10"):
        append_source_file(
            source, "raw_orders", [order(ordercode=load_date, loaded_at=at(load_date))]
        )
        raw_dfs = (
            read_table(spark, source, table) for table in ("raw_orders", "raw_products")
        )
        intake.ingest(warehouse, *raw_dfs)
    assert collect_sorted_rows(
        warehouse.read(intake.MONTHLY_MRR_TABLE), "mrr", "last_run"
    ) == [(30, 2)]
    assert warehouse.read("quarantine_revenue_lines").count() == 1


def test_new_session_reads_staging_and_fact_views_by_name(spark, warehouse, tmp_path):
    source = write_source(
        tmp_path / "source", raw_orders=[order()], raw_products=[product(10)] * 2
    )
    build(warehouse, Models.from_source(spark, source, AS_OF))
    reader_session = spark.newSession()
    register_release_views(Warehouse(reader_session, warehouse.root))
    assert [
        reader_session.table(name).count() for name in ("stg_orders", "fct_orders")
    ] == [1, 2]
    with pytest.raises(Exception, match="READ_THIS_TABLE_BY_NAME"):
        spark.read.parquet(f"{warehouse.root}/fct_mrr_monthly").collect()


def test_small_updates_rewrite_one_file_and_limit_folder_count(
    spark, warehouse, many_ranges, monkeypatch
):
    def make_monthly_df(start_id: int, end_id: int, category: str):
        columns = ("id AS client_id", f"DATE '{JAN}' AS month_date")
        return spark.range(start_id, end_id).selectExpr(
            *columns, f"'{category}' AS product_cat_desc"
        )

    monkeypatch.setattr(storage, "MAX_LOADS", 3)
    table = "fct_mrr_monthly"
    original_files = set(
        warehouse.store(table, make_monthly_df(0, 800, "old")).inputFiles()
    )
    for update_count, client in enumerate((50, 250, 450, 650), start=1):
        with warehouse.publish() as draft:
            updates_df = make_monthly_df(client, client + 1, "new")
            draft.replace_rows(table, updates_df.select("client_id"), updates_df, {JAN})
        assert (
            len(draft.retired(table)) == update_count and len(draft.folders(table)) <= 3
        )

    Warehouse(spark, warehouse.root).remove_superseded()
    assert all(Path(file.removeprefix("file://")).exists() for file in original_files)
    warehouse.remove_superseded(keep_releases=2)
    assert warehouse.unused_folders() and not warehouse.unused_folders(keep_releases=2)
    warehouse.remove_superseded()
    assert warehouse.unused_folders() == []
    current_df = warehouse.read(table)
    assert len(original_files & set(current_df.inputFiles())) == len(original_files) - 4
    assert collect_sorted_rows(current_df.groupBy("product_cat_desc").count()) == [
        ("new", 4),
        ("old", 796),
    ]
