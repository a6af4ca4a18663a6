"""Predict which category each client is most likely to add next.

Clients tend to adopt categories in a similar order. For each pair of categories A and B, the model
estimates a transition probability: how often clients whose newest category was A, and who did not
yet hold B, added B next. Estimates with few observations are smoothed towards a popularity prior.

A client's *state* is the categories they hold and the newest among them. Clients in the same state
are aggregated and scored together, so the cost scales with the number of states, not clients.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    explode,
    isnotnull,
    lead,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from runrate.operators.cross_sell import first_category_purchases
from runrate.sources.scratch import materialize

_STATE_COLUMNS = ["held", "newest"]

# Weight of the popularity prior, as a pseudo-count of observations.
_PRIOR_WEIGHT = 5


def _build_state_transitions(revenue_df: DataFrame, cutoff: date) -> DataFrame:
    """Return each state a client reached before ``cutoff``, with the categories added next.

    ``moved_on`` is true if that next transition also happened before ``cutoff``.
    """
    # One row per client and category, so window and array sizes are bounded by the category count.
    client_window = Window.partitionBy("client_id").orderBy("adopted")
    return (
        first_category_purchases(revenue_df)
        .withColumn(
            "held", sort_array(collect_list("product_cat_desc").over(client_window))
        )
        .groupBy("client_id", "adopted", "held")
        .agg(sort_array(collect_list("product_cat_desc")).alias("newest"))
        .withColumns(
            {
                "added": lead("newest").over(client_window),
                "moved_on": (lead("adopted").over(client_window) < cutoff).eqNullSafe(
                    True
                ),
            }
        )
        .filter(col("adopted") < cutoff)
    )


def _generate_candidates(states_df: DataFrame, popularity_df: DataFrame) -> DataFrame:
    """Explode each state into pairs of a newest category (``origin``) and one not held (``option``)."""
    categories = popularity_df.agg(collect_list("option")).scalar()
    return (
        states_df.withColumn("lacking", array_except(categories, "held"))
        .withColumn("origin", explode("newest"))
        .withColumn("option", explode("lacking"))
    )


def recommend_categories(revenue_df: DataFrame, cutoff: date) -> DataFrame:
    """Recommend a category each client does not yet hold, using the months before ``cutoff``.

    Clients who hold every category are omitted. For evaluation, ``added_later`` indicates whether
    the client went on to add any category.
    """
    states_df = materialize(_build_state_transitions(revenue_df, cutoff))
    transitions_df = states_df.filter("moved_on")
    current_df = states_df.filter(~col("moved_on"))

    client_counts_df = (
        current_df.select(explode("held").alias("option")).groupBy("option").count()
    )
    share = col("count") / F.sum("count").over(Window.partitionBy())
    popularity_df = client_counts_df.select("option", share.alias("popularity"))

    chosen_count = when(array_contains("added", col("option")), col("count"))
    transition_counts_df = (
        _generate_candidates(
            transitions_df.groupBy(*_STATE_COLUMNS, "added").count(), popularity_df
        )
        .groupBy("origin", "option")
        .agg(F.sum(chosen_count).alias("chosen"), F.sum("count").alias("open"))
    )
    probability = (zeroifnull("chosen") + _PRIOR_WEIGHT * col("popularity")) / (
        zeroifnull("open") + _PRIOR_WEIGHT
    )
    recommendations_df = (
        _generate_candidates(
            current_df.select(*_STATE_COLUMNS).distinct(), popularity_df
        )
        .join(transition_counts_df, ["origin", "option"], "left")
        .join(popularity_df, "option")
        .groupBy(*_STATE_COLUMNS)
        .agg(
            min_by("option", struct(-probability, "option")).alias(
                "recommended_category"
            )
        )
    )
    return current_df.join(materialize(recommendations_df), _STATE_COLUMNS).select(
        "client_id",
        size("held").alias("categories_held"),
        isnotnull("added").alias("added_later"),
        "recommended_category",
    )
