"""Full build of six materialized marts and four staging views from four raw tables."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from runrate.functions import money
from runrate.operators import marts
from runrate.operators.bands import get_partition_count, repartition_by_client
from runrate.operators.frames import union_with_label
from runrate.plans.branches import run_concurrently
from runrate.plans.feeds import reset_table
from runrate.plans.models import (
    FACT_AMOUNT_COLUMNS,
    MARTS,
    STAGING_MODELS,
    Models,
    StoredModels,
)
from runrate.plans.quarantine import quarantine
from runrate.plans.totals import MRR_TOTALS_TABLE, store_totals
from runrate.sources.folder import Folder
from runrate.sources.tables import read_table
from runrate.sources.warehouse import TABLE_LAYOUTS, Draft, Snapshot, Warehouse

# Maps each mart to the raw table whose valid rows it is built from.
RAW_TABLE_BY_MART = {
    "dim_customers": "raw_customers",
    "dim_products": "raw_products",
    "dim_subscriptions": "raw_subscriptions",
    "fct_orders": "raw_orders",
}

# Progress key recording which marts a checked build skipped, and why.
OUTDATED_MARTS_KEY = "outdated_marts"

# Progress key recording each mart's version at build time and its source folder, if any.
BUILT_MARTS_KEY = "built_marts"

# Each of these depends on the previous one, so all must be built from the same input.
REVENUE_MARTS = ("dim_products", *FACT_AMOUNT_COLUMNS)

# Broadcast the product dimension up to this row count, so order lines stay partitioned by client.
SMALL_CATALOGUE = 100_000


def build_stored_order_fact(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build the order fact table, including the private columns of its storage layout."""
    return marts.fct_orders(orders, products, *TABLE_LAYOUTS["fct_orders"].private)


def store_mart(draft: Draft, models: Models, mart: str) -> None:
    """Build and write one mart. Each monthly fact reads its stored upstream fact table."""
    is_prepartitioned = mart == "fct_mrr_monthly" or (
        mart == "fct_orders" and models.dim_products.count() <= SMALL_CATALOGUE
    )

    def build_order_fact() -> DataFrame:
        products_df = (
            broadcast(models.dim_products) if is_prepartitioned else models.dim_products
        )
        return build_stored_order_fact(
            models.banded_orders if is_prepartitioned else models.stg_orders,
            products_df,
        )

    def build_monthly_fact() -> DataFrame:
        orders_df = draft.read("fct_orders")
        return marts.mrr_monthly(orders_df, bands=get_partition_count(orders_df))

    def build_waterfall() -> DataFrame:
        monthly_df = draft.read("fct_mrr_monthly")
        return marts.mrr_waterfall(
            repartition_by_client(monthly_df, get_partition_count(monthly_df))
        )

    builders: dict[str, Callable[[], DataFrame]] = {
        "dim_customers": lambda: models.dim_customers,
        "dim_products": lambda: models.dim_products,
        "dim_subscriptions": lambda: models.dim_subscriptions,
        "fct_orders": build_order_fact,
        "fct_mrr_monthly": build_monthly_fact,
        "fct_mrr_waterfall": build_waterfall,
    }
    reset_table(draft, mart, builders[mart](), recluster=not is_prepartitioned)
    draft.progress.get(OUTDATED_MARTS_KEY, {}).pop(mart, None)
    draft.progress.setdefault(BUILT_MARTS_KEY, {})[mart] = [
        draft.version(mart),
        models.source,
    ]
    if mart == "dim_subscriptions":
        draft.progress.update(as_of=str(models.as_of), grace_days=models.grace_days)
    if mart == "fct_mrr_monthly" and MRR_TOTALS_TABLE in draft:
        store_totals(draft)


def write_marts(
    draft: Draft, models: Models, only: Collection[str] = MARTS, strict: bool = False
) -> None:
    """Write marts to a draft and quarantine the rejected raw rows.

    Building any revenue mart also rebuilds those already stored, to keep them consistent.
    """
    if set(only) & set(REVENUE_MARTS):
        only = {*only, *(mart for mart in REVENUE_MARTS if mart in draft)}

    def store_facts() -> None:
        for fact in FACT_AMOUNT_COLUMNS:
            if fact in only:
                store_mart(draft, models, fact)

    dimensions = [mart for mart in only if mart not in FACT_AMOUNT_COLUMNS]
    raw_tables = [table for mart, table in RAW_TABLE_BY_MART.items() if mart in only]
    run_concurrently(
        draft.spark,
        [
            store_facts,
            *(partial(store_mart, draft, models, mart) for mart in dimensions),
            *(
                partial(quarantine, draft, table, models.raw(table), strict)
                for table in raw_tables
            ),
        ],
    )


def build(
    warehouse: Warehouse,
    models: Models,
    only: Collection[str] = MARTS,
    strict: bool = False,
) -> Snapshot:
    """Replace the marts atomically. If interrupted, readers still see the previous build.

    With ``strict``, an unparseable value fails the build instead of being quarantined.
    """
    with warehouse.publish() as draft:
        write_marts(draft, models, only, strict)
    return draft


def build_missing_marts(
    warehouse: Warehouse, models: Models, requested_marts: Collection[str] = MARTS
) -> Snapshot:
    """Build the requested marts that are not stored yet."""
    snapshot = warehouse.snapshot()
    return build(
        warehouse, models, [mart for mart in requested_marts if mart not in snapshot]
    )


def read_models_from_marts(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return all ten models, deriving staging from the marts to avoid parsing the extracts."""
    mart_dfs = {mart: snapshot.read(mart) for mart in MARTS}
    as_of = date.fromisoformat(snapshot.progress["as_of"])
    staging_dfs = StoredModels(snapshot, as_of).by_name(*STAGING_MODELS)
    # Deduplicate, because a duplicate product fans out its lines in the order fact table.
    return {
        **staging_dfs,
        "stg_orders": staging_dfs["stg_orders"].distinct(),
        **mart_dfs,
    }


def read_published_models(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return all ten models, defining staging on the raw tables that the marts were built from.

    Staging falls back to the mart if the raw table is missing or the mart has since been refreshed.
    """
    models = read_models_from_marts(snapshot)
    spark = snapshot.spark
    as_of = date.fromisoformat(snapshot.progress["as_of"])
    for mart, table in RAW_TABLE_BY_MART.items():
        built_version, source = snapshot.progress.get(BUILT_MARTS_KEY, {}).get(
            mart, (None, None)
        )
        raw_exists = (
            Folder(spark, source).has(f"{table}.parquet")
            if source
            else table in snapshot
        )
        if raw_exists and built_version == snapshot.version(mart):
            read_raw = partial(read_table, spark, source) if source else snapshot.read
            models |= Models(read_raw, as_of).by_name(table.replace("raw_", "stg_"))
    return models


def register_views(dataframes: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in dataframes.items():
        df.createOrReplaceTempView(name)


def register_release_views(warehouse: Warehouse) -> None:
    """Register the latest release's tables and staging models as temporary views.

    Works in any session and needs only the warehouse folder. The views stay pinned to that release,
    even if newer ones are published, until this is called again.
    """
    snapshot = warehouse.snapshot()
    register_views({table: snapshot.read(table) for table in snapshot.tables()})
    if all(mart in snapshot for mart in MARTS):
        register_views(read_published_models(snapshot))


def measure(models: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``row_count`` of each ``model``, plus ``mrr_total`` for fact tables."""

    def compute_metrics(name: str, df: DataFrame) -> DataFrame:
        amount = (
            money.zero_if_null(F.sum(FACT_AMOUNT_COLUMNS[name]))
            if name in FACT_AMOUNT_COLUMNS
            else lit(None)
        )
        mrr_total = amount.cast(money.MONEY).alias("mrr_total")
        return df.agg(count("*").alias("row_count"), mrr_total)

    return union_with_label(
        {name: compute_metrics(name, df) for name, df in models.items()}, "model"
    )
