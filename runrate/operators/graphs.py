"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges nodes with their neighbours, removing a constant fraction of them. A chain
of any length converges in O(log n) progressively cheaper iterations. All join inputs are
materialized, so Spark can broadcast small tables and split partitions skewed by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from runrate.sources.scratch import materialize


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: itself or a neighbour, whichever has the lowest seeded hash."""
    priority_a = xxhash64(lit(seed), "a")
    priority_b = xxhash64(lit(seed), "b")
    edge_leader = when(priority_a < priority_b, col("a")).otherwise(col("b"))
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(min_by(edge_leader, least(priority_a, priority_b)).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace edge endpoints with their leaders, dropping self-loops and duplicate edges."""
    leader_cols = ("leader_a", "leader_b")
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .select(least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b"))
        .filter(col("a") < col("b"))
        .distinct()
    )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its component's ``leader``."""
    edges = materialize(edges)
    if edges.isEmpty():
        return edges.toDF("node", "leader")
    leaders = materialize(_select_leaders(edges, seed))
    leader_components = connected_components(_contract_edges(edges, leaders), seed + 1)
    return leaders.join(
        leader_components.toDF("leader", "final"), "leader", "left"
    ).select("node", coalesce("final", "leader").alias("leader"))
