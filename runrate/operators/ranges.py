"""Ordered calculations over groups too large for a single task.

A window function processes each group in one task. Here the rows are instead split into range
partitions of roughly equal size. Windows run within each partition, and one summary row per group
and partition supplies the offsets and totals from the other partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from runrate.sources.scratch import materialize


def assign_range_partitions(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``range_no``, non-decreasing in sort order. Materializes the result to keep it stable."""
    partitioned_df = df.repartitionByRange(*order_by)
    return materialize(partitioned_df.withColumn("range_no", spark_partition_id()))


def with_running_count(
    df: DataFrame,
    group: str,
    order_by: Sequence[Column | str],
    weight: Column,
    **totals: Column
) -> DataFrame:
    """Add ``preceding``, the running sum of ``weight`` per group, excluding the current row.

    Each entry in ``totals`` adds a column with the sum of its expression over the whole group.
    """
    partitioned_df = assign_range_partitions(df, group, *order_by)
    frame_bounds = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(group)
    prior_ranges_window = group_window.orderBy("range_no").rowsBetween(*frame_bounds)
    prior_rows_window = (
        Window.partitionBy(group, "range_no")
        .orderBy(*order_by)
        .rowsBetween(*frame_bounds)
    )
    offsets_df = partitioned_df.groupBy(group, "range_no").agg(
        F.sum(F.sum(weight)).over(prior_ranges_window).alias("carried"),
        *(
            F.sum(F.sum(expr)).over(group_window).alias(name)
            for name, expr in totals.items()
        ),
    )
    return (
        partitioned_df.withColumn("preceding", F.sum(weight).over(prior_rows_window))
        .join(offsets_df, [group, "range_no"])
        .withColumn("preceding", zeroifnull("carried") + zeroifnull("preceding"))
        .drop("range_no", "carried")
    )
