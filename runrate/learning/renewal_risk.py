"""Predict the lapse probability of each subscription term as of its order date.

The model is a logistic regression on a few coarse categorical features. Terms with identical
features are pre-aggregated, so training runs on a small weighted table regardless of history size.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    floor,
    isnull,
    lit,
    log2,
    struct,
    when,
)

from runrate.operators.marts import with_product_labels
from runrate.operators.renewals import is_past_grace_period, subscription_terms
from runrate.rules import PLACEHOLDER_PRICE
from runrate.sources.scratch import materialize

FEATURE_COLUMNS = (
    "term_band",
    "duration_band",
    "tenure_band",
    "is_first_purchase",
    "is_free",
    "product_cat_desc",
    "segment",
)

_NUM_HASH_FEATURES = 4096
_REGULARIZATION = 0.001


def _log_bucket(value: Column, per_doubling: int = 1) -> Column:
    """Bucket a value on a logarithmic scale. Return null unless it is positive."""
    return floor(log2(value) * per_doubling)


def build_term_features(
    orders_df: DataFrame, products_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return each term's label and ``FEATURE_COLUMNS``, with no lookahead past its first order."""
    first_line = F.min(
        struct(
            "orderdate",
            "client_id",
            "product_id",
            "duration_months",
            isnull("renewcode").alias("is_first_purchase"),
            (col("productprice") <= PLACEHOLDER_PRICE).alias("is_free"),
        )
    )
    running_term_count = count("*").over(
        Window.partitionBy("subscription_id").orderBy("orderdate")
    )
    terms_df = (
        subscription_terms(orders_df, first_line.alias("first_line"))
        .select("subscription_id", "expiredate", "is_renewed", "first_line.*")
        .withColumn("term_band", _log_bucket(running_term_count, per_doubling=2))
        .join(customers_df, "client_id", "left")
    )
    bucket_columns = {
        "duration_band": _log_bucket(col("duration_months")),
        "tenure_band": _log_bucket(floor(datediff("orderdate", "join_date") / 365) + 1),
    }
    features_df = with_product_labels(
        terms_df, products_df, "product_cat_desc"
    ).withColumns(bucket_columns)
    return features_df.select(
        "subscription_id",
        "expiredate",
        (~col("is_renewed")).alias("lapsed"),
        # Encode nulls as empty strings so that missing values form their own category.
        *(concat_ws("", feature).alias(feature) for feature in FEATURE_COLUMNS),
    )


def _score(terms_df: DataFrame, history: DataFrame) -> DataFrame:
    """Train on the outcomes in ``history`` and add ``lapse_probability`` to ``terms_df``."""
    label = col("lapsed").cast("double").alias("label")
    training_df = materialize(
        history.groupBy(*FEATURE_COLUMNS, label).agg(count("*").alias("terms"))
    )
    label_counts = dict(training_df.groupBy("label").sum("terms").collect())
    if len(label_counts) < 2:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        base_rate = (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
        return terms_df.withColumn("lapse_probability", lit(base_rate))

    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="terms", regParam=_REGULARIZATION, tol=1e-4
    )
    scored_df = (
        Pipeline(stages=[hasher, regression]).fit(training_df).transform(terms_df)
    )
    return scored_df.withColumn("lapse_probability", vector_to_array("probability")[1])


def predict_lapse_risk(
    orders_df: DataFrame,
    products_df: DataFrame,
    customers_df: DataFrame,
    training_cutoff: date,
    as_of: date,
) -> DataFrame:
    """Score terms expiring on or after ``training_cutoff``, training on outcomes final by then.

    For evaluation, ``lapsed`` holds the actual outcome if it is known on ``as_of``, otherwise null.
    """
    terms_df = materialize(build_term_features(orders_df, products_df, customers_df))
    upcoming_df = terms_df.filter(col("expiredate") >= training_cutoff)
    return _score(
        upcoming_df, history=terms_df.filter(is_past_grace_period(training_cutoff))
    ).select(
        "subscription_id",
        "expiredate",
        when(is_past_grace_period(as_of), col("lapsed")).alias("lapsed"),
        "lapse_probability",
    )
