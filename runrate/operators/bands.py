"""Repartition into bounded-size partitions (bands), regardless of the session's partition count."""

from math import ceil

from pyspark.sql import DataFrame

# Approximate row limits per partition. Partitions only go below the maximum to keep all cores busy.
MAX_BAND_ROWS, MIN_BAND_ROWS = 400_000, 5_000


def get_partition_count(df: DataFrame) -> int:
    """Choose a partition count for a table that is cheap to count, such as one read from Parquet."""
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1, min(cores, row_count // MIN_BAND_ROWS), ceil(row_count / MAX_BAND_ROWS)
    )


def repartition_by_month_and_client(
    orders: DataFrame, bands: int, *extra_cols: str
) -> DataFrame:
    """Range-partition orders by month and client, matching the storage layout of the fact tables.

    Large clients are split on ``extra_cols``. Grouping by all these columns needs no further shuffle.
    """
    return orders.repartitionByRange(bands, "order_month", "client_id", *extra_cols)


def repartition_by_client(monthly: DataFrame, bands: int) -> DataFrame:
    """Hash-partition monthly rows by client, so subsequent per-client steps share one shuffle.

    Skew is limited because a client's row count is bounded by the number of months and categories.
    """
    return monthly.repartition(bands, "client_id")
