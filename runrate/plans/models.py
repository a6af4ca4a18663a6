"""Define the ten models, either derived from the four raw tables or read from built marts."""

from collections.abc import Callable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from runrate.functions.dates import last_closed_month
from runrate.operators import cleaning, lifecycle, marts
from runrate.operators.bands import get_partition_count, repartition_by_month_and_client
from runrate.operators.deliveries import LINEAGE_COLUMNS, last_delivered
from runrate.rules import GRACE_DAYS
from runrate.sources.tables import read_table
from runrate.sources.warehouse import Snapshot

STAGING_MODELS = ("stg_orders", "stg_customers", "stg_products", "stg_subscriptions")

# Maps each mart to its upstream models, in topological order.
MART_PARENTS = {
    "dim_customers": ("stg_customers",),
    "dim_products": ("stg_products",),
    "dim_subscriptions": ("stg_subscriptions",),
    "fct_orders": ("stg_orders", "stg_products"),
    "fct_mrr_monthly": ("fct_orders",),
    "fct_mrr_waterfall": ("fct_mrr_monthly",),
}
MARTS = tuple(MART_PARENTS)

# Maps each fact table to its revenue column. All three sum to the same grand total.
FACT_AMOUNT_COLUMNS = {
    "fct_orders": "mrr_contribution",
    "fct_mrr_monthly": "mrr",
    "fct_mrr_waterfall": "total_mrr",
}


class Models:
    """The models as lazy DataFrames. ``raw`` reads a raw table by name and is called on demand.

    ``as_of`` is the date on which subscriptions are classified. It never comes from the system
    clock, so reruns are deterministic. ``through`` is the last closed month as of that date.
    """

    def __init__(
        self,
        raw: Callable[[str], DataFrame],
        as_of: date,
        grace_days: int = GRACE_DAYS,
        source: str | None = None,
    ):
        self.raw = raw
        self.as_of = as_of
        self.grace_days = grace_days
        self.source = source
        self.through = last_closed_month(as_of)

    @classmethod
    def from_source(
        cls, spark: SparkSession, source: str, as_of: date, grace_days: int = GRACE_DAYS
    ) -> "Models":
        """Create the models from the raw tables in a source folder."""
        return cls(partial(read_table, spark, source), as_of, grace_days, source)

    def by_name(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested models, keyed by name."""
        return {name: getattr(self, name) for name in names}

    @cached_property
    def stg_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("raw_orders"))

    @cached_property
    def banded_orders(self) -> DataFrame:
        """The rows of ``stg_orders``, partitioned to match the order fact's storage layout."""
        raw_orders = self.raw("raw_orders")
        return cleaning.clean_orders(raw_orders, get_partition_count(raw_orders))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw("raw_customers"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("raw_products"))

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return cleaning.clean_subscriptions(self.raw("raw_subscriptions"), self.as_of)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products)

    @cached_property
    def dim_subscriptions(self) -> DataFrame:
        return marts.dim_subscriptions(
            self.stg_subscriptions, self.as_of, self.grace_days
        )

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.dim_products)

    @cached_property
    def fct_mrr_monthly(self) -> DataFrame:
        return marts.mrr_monthly(self.fct_orders)

    @cached_property
    def fct_mrr_waterfall(self) -> DataFrame:
        return marts.mrr_waterfall(self.revenue)

    @cached_property
    def valued_orders(self) -> DataFrame:
        """The order fact without category columns, which avoids the product catalogue join."""
        return marts.with_mrr_contribution(self.stg_orders)

    @cached_property
    def revenue(self) -> DataFrame:
        """Revenue rows for queries that do not need product categories."""
        return marts.bookings(self.valued_orders)

    @cached_property
    def order_rows(self) -> DataFrame:
        """Clean orders without deduplication, which avoids the largest shuffle.

        Suitable for finding who ordered what and when, but not for sums or counts.
        """
        return cleaning.flag_revenue_valid(cleaning.cast_orders(self.raw("raw_orders")))

    @cached_property
    def purchases(self) -> DataFrame:
        """The client, month, category and product of each valid row in ``order_rows``."""
        facts = marts.fct_orders(self.order_rows, self.dim_products)
        return marts.bookings(facts).select(*marts.MONTHLY_GRAIN, "product_id")


class DeliveredModels(Models):
    """Models built on raw tables loaded from overlapping files.

    Staging retains duplicate and null keys so that the data tests can report them. Dimensions keep
    the last delivered row per key, so a duplicate product never fans out order lines in a join.
    """

    @cached_property
    def dim_customers(self) -> DataFrame:
        customers = cleaning.clean_customers(
            self.raw("raw_customers"), keep=LINEAGE_COLUMNS
        )
        return marts.dim_customers(last_delivered(customers, "client_id"))

    @cached_property
    def dim_products(self) -> DataFrame:
        products = cleaning.clean_products(
            self.raw("raw_products"), keep=LINEAGE_COLUMNS
        )
        return marts.dim_products(last_delivered(products, "product_id"))

    @cached_property
    def dim_subscriptions(self) -> DataFrame:
        subscriptions = cleaning.clean_subscriptions(
            self.raw("raw_subscriptions"), self.as_of, LINEAGE_COLUMNS
        )
        latest = last_delivered(subscriptions, "subscription_id")
        return marts.dim_subscriptions(latest, self.as_of, self.grace_days)


class StoredModels(Models):
    """Models read from built marts, which avoids repeating parsing and deduplication."""

    def __init__(self, snapshot: Snapshot, as_of: date, grace_days: int = GRACE_DAYS):
        super().__init__(snapshot.read, as_of, grace_days)
        self._read = snapshot.read

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._read("fct_orders", private=True).select(
            *cleaning.CLEAN_ORDER_COLUMNS
        )

    @cached_property
    def banded_orders(self) -> DataFrame:
        facts = self._read("fct_orders", private=True)
        return repartition_by_month_and_client(
            facts, get_partition_count(facts), "ordercode"
        ).select(*cleaning.CLEAN_ORDER_COLUMNS)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._read("dim_customers").drop("join_month")

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._read("dim_products")

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        subscriptions = self._read("dim_subscriptions")
        return lifecycle.roll_forward(subscriptions, self.as_of).drop("is_churned")

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self._read("fct_orders")

    @cached_property
    def fct_mrr_monthly(self) -> DataFrame:
        return self._read("fct_mrr_monthly")

    @cached_property
    def fct_mrr_waterfall(self) -> DataFrame:
        return self._read("fct_mrr_waterfall")

    @cached_property
    def valued_orders(self) -> DataFrame:
        return self.fct_orders.drop(*marts.FACT_LABELS)

    @cached_property
    def revenue(self) -> DataFrame:
        return self.fct_mrr_monthly

    @cached_property
    def order_rows(self) -> DataFrame:
        return self.stg_orders
