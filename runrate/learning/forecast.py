"""Twelve-month forecast of booked MRR by category.

Most terms are annual, so the best predictor of a month is the same month in previous years. The
forecast is their weighted mean, with each adjusted for the category's average yearly growth.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from runrate.functions import money
from runrate.functions.dates import months_from

# Weight of each past year relative to the following year. The lookback is unbounded.
YEARLY_DECAY = 0.5


def _build_mrr_histories(revenue_df: DataFrame, origins: Sequence[date]) -> DataFrame:
    """For each origin and category, map month offsets to MRR and count full years of history."""
    offset = col("offset")
    return (
        revenue_df.dropna(subset=["month_date", "product_cat_desc"])
        .groupBy("product_cat_desc", "month_date")
        .agg(money.total("mrr").alias("mrr"))
        .withColumn("origin_month", explode(lit(list(origins))))
        .withColumn("offset", months_from("origin_month", "month_date"))
        .groupBy("origin_month", "product_cat_desc")
        .agg(
            map_from_entries(collect_list(struct(offset, "mrr"))).alias("mrr"),
            floor((1 - F.min(offset)) / 12).cast("int").alias("whole_years"),
            F.min(offset).alias("first_offset"),
        )
        .filter(col("first_offset") <= 0)
    )


def _sum_up_to(upper_bound: Column, term_fn: Callable[[Column], Column]) -> Column:
    return aggregate(
        sequence(lit(1), upper_bound), lit(0.0), lambda acc, n: acc + term_fn(n)
    )


def _exponential_weighted_mean(
    years: Column, value_fn: Callable[[Column], Column]
) -> Column:
    """Return the exponentially weighted mean of ``value_fn`` over yearly lags 1 to ``years``."""
    weighted_sum = _sum_up_to(years, lambda lag: YEARLY_DECAY**lag * value_fn(lag))
    return weighted_sum / _sum_up_to(years, lambda lag: YEARLY_DECAY**lag)


def forecast_mrr(
    revenue_df: DataFrame, origins: Sequence[date], actuals_through: date
) -> DataFrame:
    """Forecast the twelve months after each origin month using all history through that month.

    ``actual_mrr`` is populated up to ``actuals_through``, so early origins serve as backtests.
    """

    def mrr_at(offset: Column) -> Column:
        return money.zero_if_null(try_element_at("mrr", offset))

    def monthly_mean(lag: Column) -> Column:
        return _sum_up_to(lit(12), lambda month: mrr_at(month - 12 * lag)) / 12

    step = col("step")
    years = greatest("whole_years", lit(1))
    growth = _exponential_weighted_mean(
        years - 1, lambda lag: monthly_mean(lag) - monthly_mean(lag + 1)
    )
    forecast = _exponential_weighted_mean(
        years, lambda lag: mrr_at(step - 12 * lag) + col("growth") * lag
    )
    month = add_months("origin_month", step)
    return (
        _build_mrr_histories(revenue_df, origins)
        .withColumn("growth", when(years > 1, growth).otherwise(0.0))
        .withColumn("step", explode(sequence(lit(1), lit(12))))
        .select(
            "origin_month",
            "product_cat_desc",
            month.alias("month_date"),
            greatest(forecast, lit(0.0)).alias("forecast_mrr"),
            when(month <= actuals_through, mrr_at(step)).alias("actual_mrr"),
        )
    )
