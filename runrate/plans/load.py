"""Load unvalidated delivered files into typed raw tables, accounting for every line."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from runrate.operators import deliveries
from runrate.plans.branches import run_concurrently
from runrate.plans.quarantine import get_quarantine_name
from runrate.sources.delimited import read_lines
from runrate.sources.schemas import EXTRACT_SCHEMAS
from runrate.sources.scratch import staged
from runrate.sources.warehouse import Snapshot, Warehouse

LOAD_SUMMARY_TABLE = "load_summary"


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    kinds: Collection[str] = tuple(EXTRACT_SCHEMAS),
) -> Snapshot:
    """Overwrite each extract kind's raw table, the quarantine table and the per-file summary."""
    spark = warehouse.spark
    with (
        staged(spark, deliveries.parse_file_headers(lines)) as headers,
        staged(spark, deliveries.classify_lines(lines, headers)) as classified,
        warehouse.publish() as draft,
    ):
        tables = {
            **{
                f"raw_{kind}": deliveries.loaded_rows(classified, kind)
                for kind in kinds
            },
            get_quarantine_name("extract_lines"): deliveries.rejected_lines(classified),
            LOAD_SUMMARY_TABLE: deliveries.file_summary(classified, headers),
        }
        run_concurrently(
            spark, (partial(draft.replace, name, df) for name, df in tables.items())
        )
    return draft


def load_folder(warehouse: Warehouse, folder: str) -> Snapshot:
    """Read a folder of delivered files and load it with ``load_lines``."""
    return load_lines(warehouse, read_lines(warehouse.spark, folder))
