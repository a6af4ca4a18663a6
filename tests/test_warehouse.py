"""Tests that table publishing is atomic, partitions by month and never deletes files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit

from runrate.sources.scratch import materialize, create_scratch_folder, staged
from runrate.sources.warehouse import ConcurrentWriteError
from tests.support import (
    assert_results_equal,
    get_executed_plan,
    collect_sorted_rows,
    stopped,
)

TABLE = "fct_mrr_monthly"
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


def make_monthly_mrr_df(spark, months, clients=3):
    return spark.range(clients).select(
        (col("id") * 7919 % clients).alias("client_id"),
        explode(lit(months)).alias("month_date"),
        lit("Names").alias("product_cat_desc"),
    )


def test_tables_and_progress_are_published_atomically(spark, warehouse):
    with warehouse.publish() as draft:
        draft.replace("first", spark.range(1))
        draft.replace("second", draft.read("first"))
        draft.progress["position"] = 7
        assert warehouse.snapshot().tables() == []
    snapshot = warehouse.snapshot()
    assert (snapshot.tables(), snapshot.progress) == (
        ["first", "second"],
        {"position": 7},
    )


def test_interrupted_write_keeps_last_release_and_reports_orphan_folder(
    spark, warehouse
):
    warehouse.store("numbers", spark.range(1))
    with stopped():
        warehouse.store("numbers", spark.range(5))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,)]
    (orphan_folder,) = warehouse.unused_folders()
    assert spark.read.parquet(orphan_folder).count() == 5


def test_reader_is_isolated_from_later_releases(spark, warehouse):
    previous_df = warehouse.store("numbers", spark.range(1))
    warehouse.store("numbers", spark.range(5))
    assert (previous_df.count(), warehouse.read("numbers").count()) == (1, 5)


def test_stale_writer_raises_concurrent_write_error(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.publish() as stale_draft:
        stale_draft.replace("numbers", spark.range(1))
        warehouse.store("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == 2


def test_reading_one_month_prunes_other_partitions(spark, warehouse):
    df = make_monthly_mrr_df(spark, [JAN, FEB, None])
    stored_df = warehouse.store(TABLE, df)
    assert_results_equal(stored_df, df)
    february_files = warehouse.snapshot().read(TABLE, {FEB}).inputFiles()
    assert february_files and all("=2024-02-01/" in file for file in february_files)
    plan = get_executed_plan(stored_df.filter(col("month_date") == FEB))
    assert "PartitionFilters: [isnotnull(month_date" in plan


def test_files_are_range_partitioned_and_sorted_by_client(
    spark, warehouse, many_ranges
):
    warehouse.store(TABLE, make_monthly_mrr_df(spark, [JAN], clients=1000))
    files = Path(warehouse.root).rglob("*.parquet")
    clients_per_file = sorted(
        pq.ParquetFile(file).read()["client_id"].to_pylist() for file in files
    )
    assert len(clients_per_file) > 1
    assert [client for clients in clients_per_file for client in clients] == list(
        range(1000)
    )


def test_replace_months_drops_emptied_partitions_and_keeps_others(spark, warehouse):
    warehouse.store(TABLE, make_monthly_mrr_df(spark, [JAN, FEB, None]))
    january_folders = warehouse.snapshot().folders(TABLE, {JAN})
    with warehouse.publish() as draft:
        draft.replace_months(TABLE, make_monthly_mrr_df(spark, [MAR]), {FEB, MAR, None})
    assert_results_equal(warehouse.read(TABLE), make_monthly_mrr_df(spark, [JAN, MAR]))
    assert warehouse.snapshot().folders(TABLE, {JAN}) == january_folders
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "month_date=2024-02-01",
        "month_date=__HIVE_DEFAULT_PARTITION__",
    ]


def test_compaction_merges_only_fragmented_partitions(spark, warehouse):
    with warehouse.publish() as fragmented:
        fragmented.append(TABLE, make_monthly_mrr_df(spark, [JAN, FEB]))
        fragmented.append(TABLE, make_monthly_mrr_df(spark, [FEB]))
    with warehouse.publish() as compacted:
        compacted.compact(TABLE)
    assert_results_equal(compacted.read(TABLE), fragmented.read(TABLE))
    assert len(compacted.folders(TABLE)) == 2
    assert compacted.folders(TABLE, {JAN}) == fragmented.folders(TABLE, {JAN})


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark, spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()
