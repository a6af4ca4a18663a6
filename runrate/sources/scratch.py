"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from runrate.sources.folder import TemporaryFolder

# Parquet options for large tables: much smaller files than the default, at about the same speed.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="runrate-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir``."""
    return TemporaryFolder(spark, _get_checkpoint_dir(spark))


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, folder: TemporaryFolder, **options: str
) -> DataFrame:
    location = f"{folder.location}/rows"
    rows.write.options(**options).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute ``rows`` once by writing them to shared storage and reading them back.

    This truncates the lineage and gives Spark accurate size statistics, so downstream joins can
    broadcast a small result or split the skewed partitions of a large one. ``options`` are passed
    to the Parquet writer.
    """
    return _write_and_read_back(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession), **options
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on context exit, for jobs that run many batches."""
    folder = create_scratch_folder(spark)
    try:
        yield _write_and_read_back(spark, rows, folder)
    finally:
        folder.remove()
