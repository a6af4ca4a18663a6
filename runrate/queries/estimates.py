"""Approximate aggregations and machine learning queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runrate.functions.dates import shift_month
from runrate.learning.forecast import forecast_mrr
from runrate.learning.next_category import recommend_categories
from runrate.learning.renewal_risk import predict_lapse_risk
from runrate.operators import marts, sketches
from runrate.operators.frames import union_with_label
from runrate.queries.defaults import load_models, get_warehouse
from runrate.sources.tables import read_table

_FREQUENT_VALUE_COLUMNS = {
    "raw_orders": ("client_id", "product_id"),
    "raw_customers": ("join_date",),
}


def approx_active_clients(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store client sketches by month and category; return monthly and trailing-year estimates."""
    sketches_df = sketches.client_sketches(load_models(spark, source).purchases)
    stored_df = get_warehouse(spark, output).store("client_sketches", sketches_df)
    return sketches.trailing_clients(stored_df)


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate price quartiles and upper quantiles per product category over all raw order rows."""
    models = load_models(spark, source)
    orders_df = models.raw("raw_orders").join(models.dim_products, "product_id", "left")
    return sketches.estimate_price_quantiles(orders_df, "product_cat_desc")


def approx_frequent_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the most frequent clients, products and join dates, with approximate counts."""
    frequent_values_by_table = {
        table: sketches.find_frequent_values(read_table(spark, source, table), columns)
        for table, columns in _FREQUENT_VALUE_COLUMNS.items()
    }
    return union_with_label(frequent_values_by_table, "table_name")


def renewal_risk_model(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Predict lapse probability for recent and active terms, training on terms over a year old."""
    models = load_models(spark, source, as_of)
    training_cutoff = shift_month(models.as_of, -12)
    inputs = (models.order_rows, models.dim_products, models.dim_customers)
    return predict_lapse_risk(*inputs, training_cutoff, models.as_of)


def mrr_forecast(
    spark: SparkSession, source: str, through: date | None = None
) -> DataFrame:
    """Forecast MRR per category for the next twelve months and backtest on the past twelve."""
    models = load_models(spark, source)
    through = through or models.through
    revenue_df = marts.bookings(models.fct_orders)
    return forecast_mrr(
        revenue_df, [shift_month(through, -12), shift_month(through, 0)], through
    )


def next_category_model(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Recommend each client's next category, training as of a year ago to allow backtesting."""
    models = load_models(spark, source, as_of)
    return recommend_categories(models.purchases, shift_month(models.as_of, -12))
