"""Compute the ten KPIs from the stored marts, individually or as a long-format dashboard table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from runrate.functions.money import MONEY
from runrate.operators import kpis
from runrate.operators.bands import get_partition_count, repartition_by_client
from runrate.operators.frames import union_with_label
from runrate.operators.marts import MONTHLY_GRAIN
from runrate.sources.warehouse import Snapshot, Warehouse

KPI_REPORT_TABLE = "kpi_report"

# Maps each KPI to its operator and input marts, in argument order.
KPIS = {
    "total_mrr": (kpis.total_mrr, ["fct_mrr_monthly"]),
    "mrr_growth": (kpis.mrr_growth, ["fct_mrr_monthly"]),
    "new_mrr": (kpis.new_mrr, ["fct_mrr_monthly"]),
    "active_base": (kpis.active_base, ["dim_subscriptions", "fct_orders"]),
    "arpu": (kpis.arpu, ["fct_mrr_monthly"]),
    "churned_subscriptions": (kpis.churned_subscriptions, ["dim_subscriptions"]),
    "customer_churn_rate": (
        kpis.customer_churn_rate,
        ["fct_mrr_monthly", "dim_subscriptions", "fct_orders"],
    ),
    "cross_sell_rate": (kpis.cross_sell_rate, ["fct_mrr_monthly"]),
    "cohort_retention": (kpis.cohort_retention, ["dim_customers", "fct_mrr_monthly"]),
    "customer_ltv": (kpis.customer_ltv, ["fct_mrr_monthly"]),
}


def compute_kpi(snapshot: Snapshot, name: str, **preloaded: DataFrame) -> DataFrame:
    """Compute one KPI in wide format. Marts passed in ``preloaded`` are not read again."""
    operator, inputs = KPIS[name]
    return operator(
        *(
            preloaded[mart] if mart in preloaded else snapshot.read(mart)
            for mart in inputs
        )
    )


def _unpivot_measures(result: DataFrame) -> DataFrame:
    date_columns = [name for name, data_type in result.dtypes if data_type == "date"]
    measures = [
        col(name).cast(MONEY) for name in result.columns if name not in date_columns
    ]
    month = coalesce(*date_columns, lit(None).cast("date")).alias("month_date")
    return result.select(month, *measures).unpivot(
        "month_date", None, "measure", "value"
    )


def publish_kpis(warehouse: Warehouse) -> DataFrame:
    """Overwrite the KPI table with every KPI measure, computed from one snapshot of the marts."""
    with warehouse.publish() as draft:
        stored_mrr = draft.read("fct_mrr_monthly").select(*MONTHLY_GRAIN, "mrr")
        cached_mrr = repartition_by_client(
            stored_mrr, get_partition_count(stored_mrr)
        ).persist()
        try:
            # Six KPIs group by client. Spark skips those shuffles only if the cache is materialized.
            cached_mrr.count()
            results = {
                name: compute_kpi(draft, name, fct_mrr_monthly=cached_mrr)
                for name in KPIS
            }
            measures = {
                name: _unpivot_measures(result) for name, result in results.items()
            }
            draft.replace(KPI_REPORT_TABLE, union_with_label(measures, "kpi"))
        finally:
            cached_mrr.unpersist()
    return draft.read(KPI_REPORT_TABLE)
