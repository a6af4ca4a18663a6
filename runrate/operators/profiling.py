"""Exact column profiling for any table.

Value statistics are derived from a single frequency table of the requested columns. This takes one
scan, and partial aggregation reduces a skewed value to one row per task before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    desc,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from runrate.functions import text
from runrate.functions.parsing import parse_date
from runrate.operators.frames import create_dataframe
from runrate.operators.ranges import with_running_count

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each ``value`` per ``column_name``, including nulls.

    Every column gets a null row, even with 0 occurrences, so no column is missing from a profile.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    names_df = create_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return (
        unpivoted_df.withColumn("is_row", lit(True))
        .unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(F.count("is_row").alias("occurrences"))
    )


def _occurrences_where(condition: Column) -> Column:
    return when(condition, col("occurrences")).otherwise(0)


def _non_null_occurrences() -> Column:
    return _occurrences_where(isnotnull("value"))


def _quantile(probability: float) -> Column:
    """Aggregate a frequency table with running counts into a linearly interpolated quantile."""
    position = (col("overall") - 1) * probability
    cumulative_count = col("preceding") + _non_null_occurrences()

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(cumulative_count > rank, col("value")))

    lower = value_at_rank(floor(position))
    upper = value_at_rank(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's data type and completeness, counting missing-value placeholders."""

    def profile_column(name: str, data_type: str) -> Column:
        is_missing_text = text.is_missing(name) if data_type == "string" else lit(False)
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("non_null"),
            count_if(isnotnull(name) & is_missing_text).alias("missing_text"),
        )

    profiles = array(
        *(profile_column(name, data_type) for name, data_type in df.dtypes)
    )
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of numeric columns.

    Spark's exact ``percentile`` holds all distinct values in one task; this keeps them distributed.
    """
    value = col("value")
    count = F.sum(_non_null_occurrences())
    totals = {
        "overall": _non_null_occurrences(),
        "value_sum": value * _non_null_occurrences().cast("decimal(19,0)"),
    }
    ranked_df = with_running_count(
        frequencies(df, columns),
        "column_name",
        ["value"],
        _non_null_occurrences(),
        **totals,
    )
    mean = try_divide(col("value_sum").cast("double"), "overall")
    squared_deviations = F.sum(_non_null_occurrences() * (value - mean) ** 2)
    return ranked_df.groupBy("column_name").agg(
        count.alias("n"),
        F.max(mean).alias("mean"),
        when(count > 1, sqrt(try_divide(squared_deviations, count - 1))).alias(
            "stddev"
        ),
        F.min(value).cast("double").alias("min_value"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max(value).cast("double").alias("max_value"),
    )


def profile_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the range, mean and exact quartiles of date strings, and count unparseable values."""
    # Aggregate the raw strings first so that each distinct one is parsed only once.
    daily_counts_df = (
        frequencies(df, columns)
        .groupBy(
            "column_name",
            text.is_missing("value").alias("is_missing"),
            unix_date(parse_date(col("value"))).alias("value"),
        )
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    # There is one row per day, so the date range bounds the size of each window partition.
    column_window = Window.partitionBy("column_name")
    ranked_df = daily_counts_df.withColumns(
        {
            "preceding": F.sum(_non_null_occurrences()).over(
                column_window.orderBy("value")
            )
            - _non_null_occurrences(),
            "overall": F.sum(_non_null_occurrences()).over(column_window),
        }
    )
    is_missing = col("is_missing")
    count = F.sum(_non_null_occurrences())
    epoch_day_sum = F.sum(col("value") * _non_null_occurrences())
    statistics = {
        "mean_date": try_divide(
            epoch_day_sum.cast("decimal(19,0)"), count.cast("decimal(16,0)")
        ),
        "min_date": F.min("value"),
        **{name: _quantile(probability) for name, probability in QUARTILES.items()},
        "max_date": F.max("value"),
    }
    return ranked_df.groupBy("column_name").agg(
        count.alias("n"),
        F.sum(_occurrences_where(is_missing)).alias("missing"),
        F.sum(_occurrences_where(isnull("value") & ~is_missing)).alias("unreadable"),
        *(
            date_from_unix_date(floor(epoch_day).cast("int")).alias(name)
            for name, epoch_day in statistics.items()
        ),
    )


def profile_text(df: DataFrame) -> DataFrame:
    """Compute each string column's count, distinct count and mode (the smallest value on ties)."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    sort_key = struct((-col("occurrences")).alias("rarity"), "value")
    most_frequent = F.min(when(isnotnull("value"), sort_key))
    return (
        frequencies(df, string_columns)
        .groupBy("column_name")
        .agg(
            F.sum(_non_null_occurrences()).alias("n"),
            F.count("value").alias("distinct_values"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )


def value_counts(
    df: DataFrame, limits: Mapping[str, int | None], keep_null: bool = False
) -> DataFrame:
    """Return ranked value counts and shares per column, breaking ties by ascending value.

    ``limits`` maps each column to the number of most frequent values to return, or None for all.
    """
    is_included = col("occurrences") > 0 if keep_null else isnotnull("value")
    counts_df = frequencies(df, list(limits)).filter(is_included)
    order_by = [desc("occurrences"), "value"]
    ranked_df = with_running_count(
        counts_df, "column_name", order_by, lit(1), total=col("occurrences")
    )
    limit = coalesce(
        *(when(col("column_name") == name, n) for name, n in limits.items())
    )
    return ranked_df.filter(limit.isNull() | (col("preceding") < limit)).select(
        "column_name",
        "value",
        (col("preceding") + 1).cast("int").alias("place"),
        "occurrences",
        (col("occurrences") / col("total")).alias("share"),
    )


def largest_values(df: DataFrame, column: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest distinct values of a column with their ``occurrences``."""
    counts_df = df.groupBy(column).agg(F.count(column).alias("occurrences"))
    return counts_df.filter(col("occurrences") > 0).orderBy(desc(column)).limit(top_n)


def condition_overlap(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return one row with the overlapping, total and exclusive counts of two named conditions."""
    first, second = conditions.values()
    overlap_count = count_if(first & second)
    return df.agg(
        overlap_count.alias("both_rows"),
        *(
            count_if(condition).alias(f"{name}_total")
            for name, condition in conditions.items()
        ),
        *(
            (count_if(condition) - overlap_count).alias(f"{name}_only")
            for name, condition in conditions.items()
        ),
    )


def condition_counts(
    df: DataFrame, conditions: Mapping[str, Column], label_column: str
) -> DataFrame:
    """Count the ``affected`` and ``total`` rows for each named condition in a single scan."""
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    wide_df = df.agg(F.count("*").alias("total"), *counts)
    return wide_df.unpivot("total", list(conditions), label_column, "affected")
