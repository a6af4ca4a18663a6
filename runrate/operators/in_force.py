"""Revenue in force: each order line counts in every month of its term, not just its order month.

A *span* is a row covering the half-open interval [``start``, ``end``) of month numbers. It can
represent a line's term or a period of constant client MRR. All shuffles here operate on spans, so
a ten-year contract costs no more to process than a monthly one; spans are only exploded into
monthly rows at the end.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from runrate.functions import money
from runrate.functions.dates import month_from_number, month_number, month_number_of
from runrate.functions.orders import has_term
from runrate.operators.marts import (
    bookings,
    aggregate_client_months,
    summarize_movements,
)


def terms(facts: DataFrame, through: date) -> DataFrame:
    """Convert valid order lines to spans, truncated after the month of ``through``."""
    cutoff_month = month_number_of(through) + 1
    paid_until = col("start") + ceil("duration_months").cast("int")
    return (
        bookings(facts)
        .withColumn("start", month_number("month_date"))
        .filter(has_term() & (col("start") < cutoff_month))
        .withColumn("end", least(paid_until, lit(cutoff_month)))
    )


def sum_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the overlapping spans of each key into consecutive, non-overlapping spans.

    Gaps are returned as spans whose measures are 0. Null measures are treated as 0.
    """
    # Sum money as integer units, which is as exact as a wide decimal and much faster.
    money_cols = [
        name for name, dtype in spans.select(*measures).dtypes if dtype == money.MONEY
    ]
    amounts = {name: zeroifnull(name) for name in measures}
    start_delta = struct(
        "start", *(amount.alias(name) for name, amount in amounts.items())
    )
    end_delta = struct(
        col("end").alias("start"),
        *((-amount).alias(name) for name, amount in amounts.items()),
    )

    # Pre-aggregate the deltas so each window partition has at most one row per month.
    key_window = Window.partitionBy(*keys).orderBy("start")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumns({name: money.to_units(col(name)) for name in money_cols})
        .select(*keys, inline(array(start_delta, end_delta)))
        .groupBy(*keys, "start")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            "start",
            lead("start").over(key_window).alias("end"),
            *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
        )
        .dropna(subset=["end"])
        .withColumns({name: money.from_units(col(name)) for name in money_cols})
    )


def _with_member_spans(
    spans: DataFrame, keys: Sequence[str], count_cols: Mapping[str, str]
) -> DataFrame:
    """Return the ``mrr`` spans plus indicator spans that sum to distinct counts.

    Each distinct value of a counted column gets spans of value 1 that cover its months exactly
    once. To avoid double counting, each term counts only after the value's earlier terms end.
    """
    copy_index = col("copy")
    is_amount = col("is_amount")
    member_cols = (
        when(copy_index == index, col(column)).alias(name)
        for index, (name, column) in enumerate(count_cols.items())
    )
    # With one row per (start, end) pair, the date range bounds each window partition's size.
    preceding_window = (
        Window.partitionBy(*keys, copy_index, *count_cols)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("copy", explode(lit(list(range(len(count_cols))))))
        .groupBy(*keys, copy_index, *member_cols, "start", "end")
        .agg(money.total("mrr").alias("mrr"))
        .withColumn(
            "counts_from", greatest("start", F.max("end").over(preceding_window))
        )
        .withColumn("is_amount", explode(lit([True, False])))
        .filter(
            when(is_amount, copy_index == 0).otherwise(col("counts_from") < col("end"))
        )
        .select(
            *keys,
            when(is_amount, col("start")).otherwise(col("counts_from")).alias("start"),
            "end",
            when(is_amount, col("mrr")).alias("mrr"),
            *(
                (~is_amount & isnotnull(name)).cast("int").alias(name)
                for name in count_cols
            ),
        )
    )


def aggregate_active_spans(
    term_spans: DataFrame, keys: Sequence[str], **count_cols: str
) -> DataFrame:
    """Return the spans in which each key has at least one active term, with their total ``mrr``.

    Each ``name=column`` keyword adds an exact distinct count of that column over the active terms.
    """
    spans = (
        _with_member_spans(term_spans, keys, count_cols) if count_cols else term_spans
    )
    totals = sum_overlapping_spans(
        spans.withColumn("running", lit(1)), keys, ["running", "mrr", *count_cols]
    )
    return totals.filter(col("running") > 0).drop("running")


def explode_months(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per month, adding ``month_no`` and ``month_date``."""
    months = spans.withColumn("month_no", explode(sequence("start", col("end") - 1)))
    return months.withColumn("month_date", month_from_number(col("month_no")))


def term_spread_mrr(facts: DataFrame, through: date) -> DataFrame:
    """Build the monthly fact on revenue in force: a 120.00 annual line adds 10.00 per month."""
    count_cols = {
        "active_subscriptions": "subscription_id",
        "distinct_products": "product_id",
    }
    spans = aggregate_active_spans(
        terms(facts, through), ["client_id", "product_cat_desc"], **count_cols
    )
    return explode_months(spans).select(
        "client_id", "month_date", "product_cat_desc", "mrr", *count_cols
    )


def _reconciling_waterfall(client_spans: DataFrame, through: date) -> DataFrame:
    """Compute movements between calendar months from non-overlapping spans of client MRR."""
    window = Window.partitionBy("client_id").orderBy("start")
    start = col("start")
    end = col("end")
    mrr = col("mrr")
    previous_end = lag(end).over(window)
    ends_in_churn = ~end.eqNullSafe(lead(start).over(window)) & (
        end <= month_number_of(through)
    )
    paid_spans = client_spans.filter(mrr > 0).select(
        start,
        # Extend a span with no adjacent successor by one month to record its churn.
        (end + ends_in_churn.cast("int")).alias("end"),
        end.alias("paid_until"),
        mrr,
        when(previous_end == start, lag(mrr).over(window))
        .otherwise(0)
        .alias("mrr_before"),
        previous_end.isNull().alias("is_first"),
    )

    month = col("month_no")
    current_mrr = when(month < col("paid_until"), mrr).otherwise(0)
    previous_mrr = when(month == start, col("mrr_before")).otherwise(mrr)
    movement_type = (
        when(current_mrr == 0, "churn")
        .when(previous_mrr == 0, when(col("is_first"), "new").otherwise("reactivation"))
        .when(current_mrr > previous_mrr, "expansion")
        .when(current_mrr < previous_mrr, "contraction")
        .otherwise("flat")
    )
    movements = explode_months(paid_spans).select(
        "month_date",
        movement_type.alias("mrr_movement_type"),
        current_mrr.alias("mrr"),
        (current_mrr - previous_mrr).alias("mrr_change"),
    )
    return summarize_movements(movements)


def calendar_waterfall(revenue: DataFrame, through: date) -> DataFrame:
    """Build a waterfall with churn and reactivation that reconciles to the change in total MRR."""
    month = month_number("month_date")
    monthly = aggregate_client_months(revenue.filter(month <= month_number_of(through)))
    return _reconciling_waterfall(
        monthly.withColumns({"start": month, "end": month + 1}), through
    )


def spread_waterfall(facts: DataFrame, through: date) -> DataFrame:
    """Build ``calendar_waterfall`` on revenue in force: clients churn when their paid terms end."""
    return _reconciling_waterfall(
        aggregate_active_spans(terms(facts, through), ["client_id"]), through
    )


def revenue_retention(
    facts: DataFrame, through: date, lookback_months: int = 12
) -> DataFrame:
    """Compute revenue retention against the same clients' MRR in force ``lookback_months`` ago.

    Net retention includes expansion, whereas gross retention caps each client at its baseline MRR.
    """
    # Union the terms with a time-shifted copy to avoid a self-join on monthly rows.
    current_spans = terms(facts, through).select("client_id", "start", "end", "mrr")
    shifted_spans = current_spans.select(
        "client_id",
        (col("start") + lookback_months).alias("start"),
        (col("end") + lookback_months).alias("end"),
        col("mrr").alias("base"),
    )
    combined = current_spans.unionByName(shifted_spans, allowMissingColumns=True)
    spans = sum_overlapping_spans(combined, ["client_id"], ["mrr", "base"]).filter(
        col("base") > 0
    )
    capped_mrr = least("mrr", "base")
    return (
        explode_months(spans)
        .filter(col("month_no") <= month_number_of(through))
        .groupBy("month_date")
        .agg(
            count("*").alias("base_clients"),
            count_if(col("mrr") > 0).alias("retained_clients"),
            money.total("base").alias("base_mrr"),
            money.total("mrr").alias("current_mrr"),
            money.percent(F.sum("mrr"), F.sum("base")).alias("net_retention_pct"),
            money.percent(F.sum(capped_mrr), F.sum("base")).alias(
                "gross_retention_pct"
            ),
        )
    )


def ltv_by_segment(facts: DataFrame, customers: DataFrame, through: date) -> DataFrame:
    """Compute mean lifespan and lifetime revenue per customer segment, using revenue in force."""
    lifetimes = (
        terms(facts, through)
        .groupBy("client_id")
        .agg(
            (F.max("end") - F.min("start")).alias("lifespan"),
            F.sum(col("mrr") * (col("end") - col("start"))).alias("revenue"),
        )
    )
    client_count = count("*")
    total_months = F.sum("lifespan")
    total_revenue = F.sum("revenue")
    return (
        lifetimes.join(customers, "client_id", "left")
        .groupBy("segment")
        .agg(
            client_count.alias("clients"),
            money.ratio(total_months, client_count, places=1).alias(
                "avg_lifespan_months"
            ),
            money.ratio(total_revenue, client_count).alias("ltv"),
            money.ratio(total_revenue, total_months).alias("avg_monthly_arpu"),
        )
    )


def arpu_by_category_count(facts: DataFrame, through: date) -> DataFrame:
    """Compute monthly ARPU on revenue in force, by each client's number of active categories."""
    spans = aggregate_active_spans(
        terms(facts, through), ["client_id"], categories="product_cat_desc"
    )
    client_count = col("clients")
    total_clients = F.sum(client_count).over(Window.partitionBy("month_date"))
    return (
        explode_months(spans)
        .groupBy("month_date", col("categories").cast("int").alias("categories"))
        .agg(count("*").alias("clients"), money.total("mrr").alias("total_mrr"))
        .withColumn("arpu", money.ratio(col("total_mrr"), client_count))
        .withColumn("client_share_pct", money.percent(client_count, total_clients))
    )
