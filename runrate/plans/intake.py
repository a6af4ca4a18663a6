"""Incrementally update the monthly MRR table, handling late-arriving and duplicate order rows."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from runrate.functions.dates import utc_date
from runrate.operators import cleaning, marts
from runrate.operators.bands import get_partition_count
from runrate.operators.frames import null_safe_anti_join
from runrate.plans.cells import restate_cells
from runrate.plans.order_lines import land
from runrate.plans.quarantine import get_quarantine_name
from runrate.sources.scratch import materialize
from runrate.sources.warehouse import Draft, Warehouse

MONTHLY_MRR_TABLE = "mrr_monthly"

# Valid order lines that feed the monthly table, each tagged with the run that first ingested it.
REVENUE_LINES_TABLE = "revenue_lines"

# Row counts and checksums per load date, as recorded by each run.
LEDGER_TABLE = "intake_ledger"


def ingest_order_batch(
    draft: Draft, raw_orders: DataFrame, raw_products: DataFrame, run_id: int
) -> None:
    """Append the new valid lines from a batch of raw orders and update the monthly MRR table.

    A cell's ``last_run`` is the latest run that added a new line to it. The batch's product
    catalogue applies only to the cells that the batch affects; use ``refresh`` to restate history.
    """

    def aggregate_mrr(lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
        facts = marts.fct_orders(
            lines, cleaning.clean_products(raw_products), "first_run"
        )
        return marts.mrr_monthly(
            facts, F.max("first_run").alias("last_run"), bands=num_partitions
        )

    def to_table_rows(lines: DataFrame) -> DataFrame:
        return lines.filter("is_revenue_valid").withColumn("first_run", lit(run_id))

    appended = land(draft, REVENUE_LINES_TABLE, raw_orders, to_table_rows)
    if MONTHLY_MRR_TABLE not in draft:
        revenue_lines = draft.read(REVENUE_LINES_TABLE)
        draft.replace(
            MONTHLY_MRR_TABLE,
            aggregate_mrr(revenue_lines, get_partition_count(revenue_lines)),
            recluster=False,
        )
    elif appended is not None:
        restate_cells(
            draft, MONTHLY_MRR_TABLE, REVENUE_LINES_TABLE, appended, aggregate_mrr
        )


def _build_ledger(raw_orders: DataFrame) -> DataFrame:
    """Return the row count and checksum for each load date. Only ``loaded_at`` is read."""
    checksum = F.sum(xxhash64("loaded_at").cast("decimal(20,0)"))
    return raw_orders.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        count("*").alias("order_rows"), checksum.alias("checksum")
    )


def _filter_by_load_date(
    raw_orders: DataFrame, load_dates: Collection[date]
) -> DataFrame:
    # The plain lower bound is pushed down to the scan, which skips files from earlier dates.
    recent = raw_orders.filter(
        col("loaded_at") >= datetime.combine(min(load_dates), time(), UTC)
    )
    return recent.filter(
        utc_date("loaded_at").cast("string").isin([str(day) for day in load_dates])
    )


def ingest(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    raw_products: DataFrame,
    until: datetime | None = None,
) -> None:
    """Ingest the rows that arrived since the last run and have ``loaded_at`` before ``until``.

    Progress is tracked in a ledger of rows seen per ``loaded_at`` date rather than by a watermark.
    Each run reads the dates with new ledger entries, so backdated or future-dated rows never cause
    data to be skipped. The ledger is published with the tables, so a failed run restarts from the
    same point and a repeated run is a no-op.
    """
    batch = (
        raw_orders.filter(col("loaded_at") < until.astimezone(UTC))
        if until
        else raw_orders
    )
    with warehouse.publish() as draft:
        entries = _build_ledger(batch)
        if LEDGER_TABLE not in draft:
            run_id = 0
            draft.append(LEDGER_TABLE, entries)
        else:
            run_id = draft.progress["intake_run"] + 1
            new_entries = draft.append(
                LEDGER_TABLE,
                null_safe_anti_join(entries, draft.read(LEDGER_TABLE), entries.columns),
            )
            if new_entries is None:
                return
            load_dates = [day for (day,) in new_entries.select("load_date").collect()]
            quarantined = draft.read(get_quarantine_name(REVENUE_LINES_TABLE)).select(
                batch.columns
            )
            batch = materialize(
                _filter_by_load_date(batch, load_dates).exceptAll(quarantined)
            )
        ingest_order_batch(draft, batch, raw_products, run_id)
        draft.progress["intake_run"] = run_id
