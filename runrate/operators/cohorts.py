"""Retention and revenue by join-month cohort, including clients who never ordered."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
)

from runrate.functions import money
from runrate.functions.dates import month_number, month_number_of, months_from
from runrate.operators.in_force import (
    explode_months,
    aggregate_active_spans,
    sum_overlapping_spans,
    terms,
)
from runrate.rules import RETENTION_OFFSETS


def retention_rates(
    customers: DataFrame,
    revenue: DataFrame,
    end_date: date,
    offsets: Sequence[int] = RETENTION_OFFSETS,
) -> DataFrame:
    """Compute the percentage of each cohort that orders exactly ``offsets`` months after joining.

    Migrated accounts form separate cohorts, as their join date is not their acquisition date.
    Metrics for months after ``end_date`` are null, since they cannot be known yet.
    """
    # Each set holds at most one entry per calendar month, however many lines a client has.
    activity = revenue.groupBy("client_id").agg(
        collect_set("month_date").alias("months")
    )

    def count_retained(offset: int) -> Column:
        has_order = array_contains("months", add_months("join_month", offset))
        return when(
            months_from("join_month", lit(end_date)) >= offset, count_if(has_order)
        )

    cohort_size = count("*")
    return (
        customers.dropna(subset=["join_month"])
        .join(activity, "client_id", "left")
        .groupBy("join_month", "is_migration_cohort")
        .agg(
            cohort_size.alias("cohort_size"),
            *(count_retained(n).alias(f"retained_m{n}") for n in offsets),
            *(
                money.percent(count_retained(n), cohort_size).alias(f"rate_m{n}_pct")
                for n in offsets
            ),
        )
        .withColumnRenamed("join_month", "cohort_month")
    )


def revenue_curve(customers: DataFrame, facts: DataFrame, end_date: date) -> DataFrame:
    """Compute each cohort's paying clients and cumulative active MRR for every month since joining.

    Migrated accounts and revenue from before a client's join month are excluded.
    """
    members = customers.filter(
        isnotnull("join_month") & ~col("is_migration_cohort")
    ).select("client_id", col("join_month").alias("cohort_month"))
    cohort_month_no = month_number("cohort_month")
    # Model membership as a span too, so that months without revenue still get a row.
    member_spans = members.select(
        "cohort_month",
        cohort_month_no.alias("start"),
        lit(month_number_of(end_date) + 1).alias("end"),
        lit(1).alias("cohort_size"),
    )
    revenue_spans = (
        aggregate_active_spans(terms(facts, end_date), ["client_id"])
        .join(members, "client_id")
        .withColumns(
            {"start": greatest("start", cohort_month_no), "active_clients": lit(1)}
        )
    )
    spans = member_spans.unionByName(revenue_spans, allowMissingColumns=True).filter(
        "start < end"
    )
    curve = explode_months(
        sum_overlapping_spans(
            spans, ["cohort_month"], ["cohort_size", "active_clients", "mrr"]
        )
    )

    cohort_window = Window.partitionBy("cohort_month").orderBy("month_no")
    cumulative_mrr = F.sum("mrr").over(cohort_window).cast(money.MONEY)
    return curve.select(
        "cohort_month",
        (col("month_no") - cohort_month_no).alias("months_since_join"),
        "cohort_size",
        "active_clients",
        "mrr",
        cumulative_mrr.alias("cumulative_mrr"),
        money.ratio(cumulative_mrr, col("cohort_size")).alias("revenue_per_client"),
    )
