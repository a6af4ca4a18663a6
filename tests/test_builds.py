"""Tests for the full, checked and file-based builds and the data quality checks between stages."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from runrate.plans import quality
from runrate.plans.build import build, read_published_models
from runrate.plans.checked_build import BUILD_STATUS_TABLE, checked_build
from runrate.plans.full_run import full_run
from runrate.plans.models import MARTS, STAGING_MODELS, Models
from runrate.plans.quarantine import UnreadableValueError
from runrate.queries import builds, marts
from runrate.sources.delimited import write_extract
from runrate.sources.schemas import EXTRACT_SCHEMAS, SchemaError
from runrate.sources.tables import check_raw_tables
from tests.support import (
    assert_results_equal,
    make_customer,
    append_source_file,
    make_df,
    order,
    product,
    collect_sorted_rows,
    stopped,
    make_subscription,
    write_source,
)

AS_OF = date(2026, 7, 1)
CLEAN_TABLES = {
    "raw_orders": [order()],
    "raw_customers": [make_customer(1)],
    "raw_products": [product(10)],
    "raw_subscriptions": [make_subscription(100)],
}


def make_models(spark, **tables):
    return Models(
        lambda table: make_df(spark, table, {**CLEAN_TABLES, **tables}[table]), AS_OF
    )


def statuses(warehouse, status):
    return {
        model
        for model, model_status, *_ in collect_sorted_rows(
            warehouse.read(BUILD_STATUS_TABLE)
        )
        if model_status == status
    }


def test_published_models_match_lazy_models(spark, warehouse):
    models = make_models(
        spark, raw_orders=[order(), order(currency="GBP"), order(orderdate=None)]
    )
    for name, published_df in read_published_models(build(warehouse, models)).items():
        assert_results_equal(published_df, getattr(models, name))


def test_build_registers_views_and_quarantines_whole_rows(spark, warehouse, tmp_path):
    source = write_source(
        tmp_path,
        raw_orders=[order(), order(orderdate="soon", duration_months="yearly")],
        raw_customers=[make_customer(1, join_date="n/a")],
        raw_products=[product("draft-7"), product("junk", product_code=None)],
        raw_subscriptions=[make_subscription(100, start_date="2021-02-30")],
    )
    builds.build_marts(spark, source, warehouse.root)
    assert collect_sorted_rows(spark.sql("SELECT currency FROM stg_orders")) == [
        ("EUR",)
    ]
    expected = {
        "orders": ("orderdate", "soon", ["orderdate", "duration_months"]),
        "customers": ("join_date", "n/a", ["join_date"]),
        "products": ("product_id", "draft-7", ["product_id"]),
        "subscriptions": ("start_date", "2021-02-30", ["start_date"]),
    }
    for entity, (column, value, offending_columns) in expected.items():
        quarantine_df = warehouse.read(f"quarantine_raw_{entity}")
        assert collect_sorted_rows(quarantine_df, column, "offending_columns") == [
            (value, offending_columns)
        ]


def test_strict_run_fails_and_publishes_nothing(spark, warehouse, tmp_path):
    source = write_source(
        tmp_path, raw_orders=[order(), order(duration_months="yearly")]
    )
    with pytest.raises(UnreadableValueError, match="duration_months holds 'yearly'"):
        marts.clean_orders(spark, source, warehouse.root, strict=True)
    assert warehouse.snapshot().tables() == []


def test_schema_validation_rejects_missing_tables_and_mismatched_columns(
    spark, tmp_path
):
    for table in ("raw_orders", "raw_products", "raw_subscriptions"):
        append_source_file(tmp_path, table, [])
    with pytest.raises(SchemaError, match="lacks raw_customers"):
        check_raw_tables(spark, str(tmp_path))
    spark.sql("SELECT '1' AS client_id").write.parquet(
        f"{tmp_path}/raw_customers.parquet"
    )
    with pytest.raises(
        SchemaError, match="client_id should be bigint but is string.*absent"
    ):
        check_raw_tables(spark, str(tmp_path))


def test_interrupted_build_preserves_previous_marts_until_rerun(spark, warehouse):
    def get_published_months():
        return collect_sorted_rows(warehouse.read("fct_mrr_monthly"), "month_date")

    build(warehouse, make_models(spark))
    updated_models = make_models(spark, raw_orders=[order(orderdate="2025-05-05")])
    with stopped():
        build(warehouse, updated_models)
    assert get_published_months() == [(date(2024, 1, 1),)]
    build(warehouse, updated_models)
    assert get_published_months() == [(date(2025, 5, 1),)]


def test_every_declared_check_detects_invalid_rows(spark):
    # Append two invalid rows to each model so that every check has a violation to detect.
    invalid_values = {
        "productprice": 0.01,
        "mrr": -1,
        "subscription_status_clean": "UNHEARD OF",
    }

    def add_invalid_rows(df):
        overrides = {
            name: lit(value)
            for name, value in invalid_values.items()
            if name in df.columns
        }
        nulls_df = df.select(*(lit(None).alias(name) for name in df.columns))
        return df.union(df.withColumns(overrides)).union(nulls_df)

    models = make_models(spark).by_name(*STAGING_MODELS, *MARTS)
    assert (
        collect_sorted_rows(quality.evaluate(models), "failures", "passed")
        == [(0, True)] * 26
    )
    report_df = quality.evaluate(
        {name: add_invalid_rows(df) for name, df in models.items()}
    )
    assert collect_sorted_rows(report_df, "failures", "passed") == [(1, False)] * 26


def test_client_exists_check_ignores_skipped_dimension(spark, warehouse):
    assert not checked_build(
        warehouse, make_models(spark, raw_customers=[make_customer(None)])
    )
    assert statuses(warehouse, "failed") == {"stg_customers"}
    assert statuses(warehouse, "skipped") == {"dim_customers"}


def test_full_run_resumes_after_completed_stages(spark, warehouse, tmp_path):
    extract_dir = str(tmp_path / "files")

    def export_extract(entity, rows, name):
        write_extract(
            make_df(spark, f"raw_{entity}", rows).drop("loaded_at"),
            f"{extract_dir}/{name}",
        )

    for entity in EXTRACT_SCHEMAS:
        export_extract(entity, CLEAN_TABLES[f"raw_{entity}"], entity)
    with stopped(once_published=True):
        full_run(warehouse, extract_dir, AS_OF)
    load_snapshot = warehouse.snapshot()
    assert "fct_orders" not in load_snapshot

    assert full_run(warehouse, extract_dir, AS_OF)
    assert warehouse.snapshot().folders("raw_orders") == load_snapshot.folders(
        "raw_orders"
    )
    assert warehouse.read(quality.QUALITY_REPORT_TABLE).count() == 26

    export_extract("orders", [order(client_id=404)], "orders_late")
    assert not full_run(warehouse, extract_dir, AS_OF)
    assert collect_sorted_rows(warehouse.read("fct_mrr_waterfall"), "total_mrr") == [
        (20,)
    ]
