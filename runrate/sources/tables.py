"""Read input tables from a source folder, each stored as a ``<table>.parquet`` file or folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runrate.sources.folder import Folder
from runrate.sources.schemas import (
    FEED_TABLES,
    RAW_TABLES,
    TABLE_SCHEMAS,
    SchemaError,
    to_ddl,
    require_columns,
)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table with its declared schema to avoid schema inference from file footers."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
        f"{source}/{table}.parquet"
    )


def _check_table_schema(spark: SparkSession, source: str, table: str) -> None:
    stored_df = spark.read.parquet(f"{source}/{table}.parquet")
    # A timestamp stored without a time zone is read as UTC.
    actual_schema = {
        name: data_type.removesuffix("_ntz") for name, data_type in stored_df.dtypes
    }
    require_columns(table, actual_schema, TABLE_SCHEMAS[table])


def _list_existing_tables(
    spark: SparkSession, source: str, tables: Sequence[str]
) -> list[str]:
    entries = Folder(spark, source).names()
    return [table for table in tables if f"{table}.parquet" in entries]


def check_raw_tables(spark: SparkSession, source: str) -> None:
    """Raise ``SchemaError`` unless all four extracts exist and have their declared columns."""
    if missing_tables := set(RAW_TABLES).difference(
        _list_existing_tables(spark, source, RAW_TABLES)
    ):
        raise SchemaError(f"{source} lacks {', '.join(sorted(missing_tables))}")
    for table in RAW_TABLES:
        _check_table_schema(spark, source, table)


def read_feeds(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the change feeds present in the source folder after validating their schemas."""
    feeds = _list_existing_tables(spark, source, FEED_TABLES)
    if not feeds:
        raise SchemaError(f"{source} holds none of {', '.join(FEED_TABLES)}")
    for feed in feeds:
        _check_table_schema(spark, source, feed)
    return {feed: read_table(spark, source, feed) for feed in feeds}


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # Spark requires a literal path to be a folder, but a glob pattern can match a single file.
    name = f"{table}.parquet"
    path = (
        f"{source}/{{{name}}}"
        if Folder(spark, source).has_file(name)
        else f"{source}/{name}"
    )
    # The default maxFileAge would silently skip files moved in with a timestamp over a week old.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        .options(**options)
        .parquet(path)
    )
