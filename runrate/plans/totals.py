"""Pre-aggregate total MRR per month so that dashboards never scan a fact table."""

from pyspark.sql.functions import equal_null

from runrate.functions.dates import is_in_months
from runrate.operators.kpis import total_mrr
from runrate.sources.warehouse import Draft, Months

MRR_TOTALS_TABLE = "mrr_totals"


def store_totals(draft: Draft, changed_months: Months | None = None) -> None:
    """Write each month's total from the monthly fact alongside its previously stored total.

    If ``changed_months`` is given, only those months are recomputed. On the first write, the
    previous total equals the current total.
    """
    totals = total_mrr(draft.read("fct_mrr_monthly", changed_months))
    previous = (
        draft.read(MRR_TOTALS_TABLE).select(totals.columns)
        if MRR_TOTALS_TABLE in draft
        else totals
    )
    if changed_months is not None:
        totals = totals.unionByName(
            previous.filter(~is_in_months("month_date", changed_months))
        )
    previous = previous.toDF("previous_month", "previous_total_mrr")
    joined = totals.join(previous, equal_null("month_date", "previous_month"), "left")
    draft.replace(MRR_TOTALS_TABLE, joined.drop("previous_month"))
