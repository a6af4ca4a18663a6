"""Approximate aggregations using fixed-size sketches, for tables too large for routine exact counts.

Each task sketches its own rows and only the sketches are shuffled, so skew is not a problem. They
are merged in salt buckets first, because one task could not merge the output of a million others.
"""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from runrate.functions import money

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_HLL_PRECISION = 14

# The rank error of a KLL sketch of this size rarely exceeds 0.02 percent.
_KLL_SIZE = 16_384

_NUM_SALT_BUCKETS = 1024


def _group_by_salted_keys(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("lane", spark_partition_id() % _NUM_SALT_BUCKETS).groupBy(
        *keys, "lane"
    )


def client_sketches(revenue: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct clients per month and category."""
    group_keys = ("month_date", "product_cat_desc")
    return (
        _group_by_salted_keys(revenue.dropna(subset=["month_date"]), *group_keys)
        .agg(hll_sketch_agg("client_id", _HLL_PRECISION).alias("clients"))
        .groupBy(*group_keys)
        .agg(hll_union_agg("clients").alias("clients"))
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # The estimate of an incrementally built sketch depends on insertion order. After a self-union
    # it depends only on the registers, so it is deterministic for a given set of clients.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_distinct_clients(
    sketches: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Estimate distinct clients per category over an inclusive range of months."""
    return (
        sketches.filter(col("month_date").between(start_month, end_month))
        .groupBy("product_cat_desc")
        .agg(_estimate_distinct_count(hll_union_agg("clients")).alias("clients"))
    )


def trailing_clients(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct clients per category for each month and its trailing ``months``."""
    month_offset = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(
            add_months("month_date", month_offset).alias("month_date"),
            "product_cat_desc",
        )
        .agg(
            F.max(
                when(month_offset == 0, _estimate_distinct_count(col("clients")))
            ).alias("clients_month"),
            _estimate_distinct_count(hll_union_agg("clients")).alias(
                f"clients_{months}m"
            ),
        )
        .dropna(subset=["clients_month"])
    )


def estimate_price_quantiles(
    df: DataFrame, group_column: str, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of ``productprice`` per group. Each estimate is an observed price."""
    # The sketch stores integers exactly, whereas large prices would lose precision as doubles.
    price_units = money.to_units(col("productprice"))

    def estimate_percentile(percentile: int) -> Column:
        quantile_units = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return money.from_units(quantile_units).alias(f"p{percentile}")

    return (
        _group_by_salted_keys(df.filter(isnotnull("productprice")), group_column)
        .agg(
            count("*").alias("n"),
            F.min("productprice").alias("min_price"),
            F.max("productprice").alias("max_price"),
            kll_sketch_agg_bigint(price_units, _KLL_SIZE).alias("sketch"),
        )
        .groupBy(group_column)
        .agg(
            F.sum("n").alias("n"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
        .select(
            group_column,
            "n",
            "min_price",
            *map(estimate_percentile, percentiles),
            "max_price",
        )
    )


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find values making up at least ``min_share`` of a column, using a single-pass sketch.

    Count error is at most ``max_error`` of the column's non-null rows. There are no false
    negatives, and no value is reported with a share below ``min_share - 2 * max_error``.
    """
    threshold = min_share - max_error
    # A frequent-items sketch tracking n values has an error of at most 3.5 / n of the row count.
    max_items_tracked = lit(ceil(3.5 / max_error))
    top_k = lit(ceil(1 / (threshold - max_error)))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )

    strings_df = df.select(*(col(name).cast("string") for name in columns))
    unpivoted_df = strings_df.unpivot([], None, "column_name", "value").filter(
        isnotnull("value")
    )
    return (
        _group_by_salted_keys(unpivoted_df, "column_name")
        .agg(
            count("*").alias("total_rows"),
            call_function(
                "approx_top_k_accumulate", col("value"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "commonest"
            ),
        )
        .select(
            "column_name",
            inline("commonest").alias("value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= col("total_rows") * threshold)
    )
