"""Revenue breakdowns by customer, product hierarchy and top MRR movers."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    grouping_id,
    isnotnull,
    lag,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from runrate.functions import money
from runrate.operators.lifecycle import is_recoverable
from runrate.operators.marts import (
    aggregate_client_months,
    get_client_subscription_pairs,
)
from runrate.rules import UNKNOWN
from runrate.sources.schemas import HIERARCHY_COLUMNS


def mrr_by_segment_country(revenue: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly MRR, clients and ARPU by segment and country, with subtotals.

    A client has one segment and one country, so subtotals can be summed from the finest grain.
    """
    base_totals = (
        aggregate_client_months(revenue)
        .join(customers, "client_id", "left")
        .fillna({"client_country": UNKNOWN})
        .groupBy("month_date", "segment", "client_country")
        .agg(F.sum("mrr").alias("mrr"), count("*").alias("clients"))
    )
    levels = {
        "segment_country": ["month_date", "segment", "client_country"],
        "segment": ["month_date", "segment"],
        "country": ["month_date", "client_country"],
        "total": ["month_date"],
    }
    return (
        base_totals.groupingSets(
            list(levels.values()), "month_date", "segment", "client_country"
        )
        .agg(
            lit(list(levels))[grouping_id()].alias("level"),
            money.total("mrr").alias("total_mrr"),
            F.sum("clients").alias("active_clients"),
        )
        .select(
            "month_date",
            "level",
            "segment",
            "client_country",
            "total_mrr",
            "active_clients",
        )
        .withColumn("arpu", money.ratio(col("total_mrr"), col("active_clients")))
    )


def _leaf_totals(lines: DataFrame, id_col: str) -> DataFrame:
    """Aggregate MRR and id counts by month, hierarchy path and the depth from which an id is new.

    With an id's paths sorted, a path is that id's first in a group from the depth at which it
    diverges from the previous path. Counting it only from that depth makes distinct counts additive.
    """
    # There is one row per path, so the catalogue size bounds each window partition.
    path_window = Window.partitionBy("month_date", id_col).orderBy(*HIERARCHY_COLUMNS)
    divergence_depth = when(row_number().over(path_window) == 1, 0)
    for depth, label in enumerate(HIERARCHY_COLUMNS, start=1):
        divergence_depth = divergence_depth.when(
            ~equal_null(label, lag(label).over(path_window)), depth
        )
    return (
        lines.groupBy("month_date", id_col, *HIERARCHY_COLUMNS)
        .agg(F.sum("mrr").alias("mrr"))
        .withColumn("new_from", divergence_depth)
        .groupBy("month_date", *HIERARCHY_COLUMNS, "new_from")
        .agg(F.sum("mrr").alias("mrr"), count(id_col).alias(f"{id_col}_count"))
    )


def hierarchy_rollup(lines: DataFrame) -> DataFrame:
    """Roll up monthly MRR and exact client and subscription counts to every hierarchy depth.

    ``lines`` are bookings with all four labels. A ``rollup`` with two distinct counts would expand
    each line into fifteen rows; here only the per-path totals are exploded by depth.
    """
    leaves = _leaf_totals(lines, "client_id").unionByName(
        _leaf_totals(lines, "subscription_id").drop("mrr"), allowMissingColumns=True
    )
    depth = col("depth")

    def count_distinct_ids(id_col: str) -> Column:
        return zeroifnull(F.sum(when(depth >= col("new_from"), col(f"{id_col}_count"))))

    labels = (
        when(depth >= level, col(label)).alias(label)
        for level, label in enumerate(HIERARCHY_COLUMNS, start=1)
    )
    return (
        leaves.withColumn(
            "depth", explode(sequence(lit(0), lit(len(HIERARCHY_COLUMNS))))
        )
        .groupBy("month_date", depth, *labels)
        .agg(
            money.total("mrr").alias("mrr"),
            count_distinct_ids("client_id").alias("clients"),
            count_distinct_ids("subscription_id").alias("subscriptions"),
        )
    )


def client_summary(
    customers: DataFrame, facts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Summarise order activity, revenue, category count and subscription status per customer."""
    is_valid = col("is_revenue_valid")
    activity = facts.groupBy("client_id").agg(
        count("*").alias("order_lines"),
        F.min(when(is_valid, col("order_month"))).alias("first_month"),
        F.max(when(is_valid, col("order_month"))).alias("last_month"),
        money.total("mrr_contribution").alias("total_mrr"),
        count_distinct(when(is_valid, col("product_cat_desc"))).alias("categories"),
    )
    status_conditions = {
        "active_subscriptions": col("subscription_status_clean") == "ACTIVE",
        "churned_subscriptions": col("is_churned"),
        "at_risk_subscriptions": is_recoverable(),
    }
    status_flags = subscriptions.filter(reduce(or_, status_conditions.values())).select(
        "subscription_id",
        *(condition.alias(name) for name, condition in status_conditions.items()),
    )
    status_counts = (
        get_client_subscription_pairs(facts)
        .join(status_flags, "subscription_id")
        .groupBy("client_id")
        .agg(*(count_if(name).alias(name) for name in status_conditions))
    )
    return (
        customers.select("client_id", "segment", "client_country", "join_month")
        .join(activity, "client_id", "left")
        .join(status_counts, "client_id", "left")
        .fillna(0, ["order_lines", "total_mrr", "categories", *status_conditions])
    )


def top_movers(
    movements: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` clients per month and movement type, with their share of the MRR change."""
    group_cols = ["month_date", "mrr_movement_type"]
    changes = movements.filter(isnotnull("month_date") & (col("mrr_change") != 0))
    # Spark pushes the rank limit down to each task, so few rows of a large month are shuffled.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.abs("mrr_change").desc(), "client_id"
    )
    top_clients = changes.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals = changes.groupBy(*group_cols).agg(F.sum("mrr_change").alias("all_changes"))
    return (
        top_clients.join(totals, group_cols)
        .join(customers, "client_id", "left")
        .select(
            *group_cols,
            "place",
            "client_id",
            "segment",
            "mrr_change",
            money.percent(col("mrr_change"), col("all_changes")).alias("share_pct"),
        )
    )
