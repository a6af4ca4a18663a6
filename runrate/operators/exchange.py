"""Convert MRR to the reporting currency and measure how much of its change is due to FX rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    isnull,
    lag,
    lead,
    least,
    max_by,
    sequence,
    when,
)

from runrate.functions import money, text
from runrate.functions.dates import months_from
from runrate.functions.parsing import parse_date
from runrate.operators.marts import bookings, with_mrr_contribution
from runrate.rules import REPORTING_CURRENCY, UNKNOWN
from runrate.sources.scratch import materialize


def currency_code() -> Column:
    """Return the trimmed, upper-cased ``currency``, defaulting to ``UNKNOWN``."""
    return text.fill_unknown(text.upper(text.trim("currency")))


def daily_rates(quotes: DataFrame) -> DataFrame:
    """Forward-fill each currency's ``rate`` for every ``day`` from its first to last valid quote.

    Each day uses the latest quote on or before it, and corrections override the original quote.
    Filling gaps here, where the date range bounds the row count, makes the lookup an equi-join.
    """
    day = col("day")
    next_quote_date = lead(day).over(Window.partitionBy("currency").orderBy(day))
    return (
        quotes.withColumns(
            {"currency": currency_code(), "day": parse_date(col("rate_date"))}
        )
        .filter(
            day.isNotNull() & (col("rate_to_eur") > 0) & (col("currency") != UNKNOWN)
        )
        .groupBy("currency", day)
        .agg(max_by("rate_to_eur", "rate_id").alias("rate"))
        .withColumn("until", coalesce(date_sub(next_quote_date, 1), day))
        .select("currency", explode(sequence(day, "until")).alias("day"), "rate")
    )


def _with_converted_mrr(
    lines: DataFrame, rates: DataFrame, day: Column, name: str
) -> DataFrame:
    """Add each line's MRR converted at the rate as of ``day``; null if there was no quote yet."""
    mrr = col("mrr")
    converted = when(col("currency") == REPORTING_CURRENCY, mrr).otherwise(
        mrr * col("rate")
    )
    return (
        lines.withColumn("day", least(day, "last_quoted"))
        .join(rates, ["currency", "day"], "left")
        .withColumn(name, converted.cast(money.MONEY))
        .drop("day", "rate")
    )


def mrr_in_reporting_currency(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute monthly MRR at order-date exchange rates, and its month-over-month change.

    ``fx_effect`` is the gain on the month's lines relative to the rates of one month earlier, and
    ``business_change`` is the remainder. Lines without a rate are counted but excluded from MRR.
    """
    rates = materialize(daily_rates(quotes))
    order_date = col("orderdate")
    lines = (
        bookings(with_mrr_contribution(orders))
        .filter(order_date.isNotNull())
        .withColumn("currency", currency_code())
        .join(
            rates.groupBy("currency").agg(F.max("day").alias("last_quoted")),
            "currency",
            "left",
        )
        .transform(_with_converted_mrr, rates, order_date, "value")
        .transform(
            _with_converted_mrr, rates, add_months(order_date, -1), "earlier_value"
        )
    )
    monthly_totals = lines.groupBy("month_date").agg(
        money.zero_if_null(F.sum("value")).alias("mrr_eur"),
        count_if(isnull("value")).alias("unconverted_lines"),
        money.zero_if_null(F.sum(col("value") - col("earlier_value"))).alias(
            "fx_effect"
        ),
    )
    by_month = Window.orderBy("month_date")
    is_consecutive = months_from(lag("month_date").over(by_month), "month_date") == 1
    change = col("mrr_eur") - money.zero_if_null(
        when(is_consecutive, lag("mrr_eur").over(by_month))
    )
    return monthly_totals.select(
        "month_date",
        "mrr_eur",
        "unconverted_lines",
        change.cast(money.MONEY).alias("mrr_change"),
        "fx_effect",
        (change - col("fx_effect")).cast(money.MONEY).alias("business_change"),
    )
