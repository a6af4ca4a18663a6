"""Group clients that are linked by subscriptions that changed owner.

The groups are the connected components of a graph. All join inputs are materialized, which lets
Spark broadcast the small ones and split the skewed partition of a heavily shared subscription.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from runrate.operators import marts
from runrate.operators.graphs import connected_components
from runrate.sources.scratch import materialize


def _build_client_edges(client_subs: DataFrame) -> DataFrame:
    """Link each client of a shared subscription to its lowest client id, not to every other one."""
    shared = materialize(
        client_subs.dropna(subset=["subscription_id"])
        .groupBy("subscription_id")
        .agg(F.min("client_id").alias("a"), F.max("client_id").alias("largest"))
        .filter(col("a") < col("largest"))
    )
    edges = client_subs.join(shared, "subscription_id").select(
        "a", col("client_id").alias("b")
    )
    return edges.filter(col("a") < col("b")).distinct()


def _linked_clients(client_subs: DataFrame) -> DataFrame:
    """Return the clients that share a subscription, with their group id and size."""
    members = materialize(
        connected_components(_build_client_edges(client_subs)).toDF(
            "client_id", "leader"
        )
    )
    groups = members.groupBy("leader").agg(
        F.min("client_id").alias("group_id"), count("*").alias("group_size")
    )
    return members.join(materialize(groups), "leader").drop("leader")


def linked_client_groups(orders: DataFrame) -> DataFrame:
    """Return each client's group id (the lowest client id) and group size (1 if unlinked)."""
    client_subs = materialize(orders.select("client_id", "subscription_id").distinct())
    return (
        client_subs.select("client_id")
        .distinct()
        .join(_linked_clients(client_subs), "client_id", "left")
        .select(
            "client_id",
            coalesce("group_id", "client_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def map_clients_to_groups(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Replace each ``client_id`` in ``df`` with its group id, derived from ``orders``."""
    linked = materialize(
        _linked_clients(materialize(marts.get_client_subscription_pairs(orders)))
    )
    joined = df.join(linked, "client_id", "left")
    group_id = coalesce("group_id", "client_id")
    return joined.withColumn("client_id", group_id).select(df.columns)
