"""Build the marts from overlapping deliveries, and run quality checks on an existing build."""

from datetime import date

from pyspark.sql import DataFrame

from runrate.plans import quality
from runrate.plans.build import build, read_published_models
from runrate.plans.load import load_lines
from runrate.plans.models import DeliveredModels
from runrate.sources.warehouse import Warehouse


def check_stored_build(warehouse: Warehouse) -> bool:
    """Check the marts and staging views, store the quality report, and return whether all passed.

    Does not rebuild or modify any mart.
    """
    with warehouse.publish() as draft:
        return quality.store_report(
            draft, read_published_models(draft), count_rows=True
        )


def build_from_lines(warehouse: Warehouse, lines: DataFrame, as_of: date) -> bool:
    """Load delivered lines, build the marts and check them. Failed checks do not block the build."""
    build(warehouse, DeliveredModels(load_lines(warehouse, lines).read, as_of))
    return check_stored_build(warehouse)
