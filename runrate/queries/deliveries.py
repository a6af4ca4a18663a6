"""Load and validate delivered files, whose lines are stored in the ``extract_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from runrate.operators import checks, deliveries
from runrate.operators.frames import union_with_label, union_all
from runrate.plans import load
from runrate.queries.defaults import get_warehouse
from runrate.sources.scratch import materialize
from runrate.sources.tables import read_table


def _parse_delivered_rows(
    spark: SparkSession, source: str, *kinds: str
) -> dict[str, DataFrame]:
    lines = deliveries.filter_by_kind(
        read_table(spark, source, "extract_lines"), *kinds
    )
    classified = deliveries.classify_lines(
        lines, materialize(deliveries.parse_file_headers(lines))
    )
    return {
        kind: deliveries.loaded_rows(deliveries.filter_by_kind(classified, kind), kind)
        for kind in kinds
    }


def load_extracts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load all files into typed raw tables and return loaded, rejected and skipped line counts."""
    lines = read_table(spark, source, "extract_lines")
    return load.load_lines(get_warehouse(spark, output), lines).read(
        load.LOAD_SUMMARY_TABLE
    )


def read_order_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load only the order files and return their rows with the source file and line number."""
    lines = deliveries.filter_by_kind(
        read_table(spark, source, "extract_lines"), "orders"
    )
    return load.load_lines(get_warehouse(spark, output), lines, ["orders"]).read(
        "raw_orders"
    )


def repair_headers(spark: SparkSession, source: str) -> DataFrame:
    """Return the original and repaired column names for each file."""
    lines = read_table(spark, source, "extract_lines")
    return deliveries.repair_headers(deliveries.parse_file_headers(lines))


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return the delivered rows with a null in a required key column."""
    required_columns = deliveries.REQUIRED_COLUMNS
    return union_all(
        checks.check_not_null(df, required_columns[kind]).select(
            "file_name", "line_no", "column_name"
        )
        for kind, df in _parse_delivered_rows(spark, source, *required_columns).items()
    )


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return the duplicate customer, product and subscription keys in the delivered files."""

    def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
        key_values = df.select(col(key).cast("string").alias("key_value"), "file_name")
        return checks.check_unique(
            key_values, "key_value", count_distinct("file_name").alias("files")
        )

    unique_keys = deliveries.UNIQUE_KEYS
    rows_by_kind = _parse_delivered_rows(spark, source, *unique_keys)
    return union_with_label(
        {
            kind: find_duplicate_keys(rows_by_kind[kind], key)
            for kind, key in unique_keys.items()
        },
        "kind",
    )
