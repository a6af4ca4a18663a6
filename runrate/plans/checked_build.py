"""A build in which each model must pass its quality checks before downstream models are built."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row

from runrate.operators.frames import create_dataframe
from runrate.plans import quality
from runrate.plans.branches import run_concurrently
from runrate.plans.build import OUTDATED_MARTS_KEY, RAW_TABLE_BY_MART, store_mart
from runrate.plans.models import MART_PARENTS, STAGING_MODELS, Models
from runrate.plans.quarantine import quarantine
from runrate.sources.warehouse import Draft, Warehouse

BUILD_STATUS_TABLE = "build_statuses"

# Models within a layer are independent. The monthly fact comes after the customer dimension
# because its checks reference that dimension.
_LAYERS = (
    STAGING_MODELS,
    tuple(RAW_TABLE_BY_MART),
    ("fct_mrr_monthly",),
    ("fct_mrr_waterfall",),
)

_STATUS_SCHEMA = "model string, status string, row_count bigint, failed_checks bigint"
_RESULT_SCHEMA = (
    "model string, check_name string, column_name string, failures bigint, passed boolean,"
    " row_count bigint"
)


@dataclass
class _BuildState:
    """Tracks the models built so far, with their statuses and check results."""

    draft: Draft
    models: Models
    built: dict[str, DataFrame] = field(default_factory=dict)
    passed: set[str] = field(default_factory=set)
    statuses: list[tuple] = field(default_factory=list)
    results: list[Row] = field(default_factory=list)

    def build_and_test(self, model: str) -> None:
        if blocking_parents := [
            name for name in MART_PARENTS.get(model, ()) if name not in self.passed
        ]:
            self.statuses.append((model, "skipped", None, None))
            if model in self.draft:
                self.draft.progress.setdefault(OUTDATED_MARTS_KEY, {})[
                    model
                ] = f"{blocking_parents[0]} did not pass"
            return

        self.built[model] = self._build(model)
        # Safe to collect: there is one row per declared check, regardless of the model's size.
        results = quality.evaluate_model(model, self.built, count_rows=True).collect()
        row_count = max(result.row_count or 0 for result in results)
        failed_count = sum(not result.passed for result in results)
        self.results.extend(results)
        self.statuses.append(
            (model, "failed" if failed_count else "passed", row_count, failed_count)
        )
        if not failed_count:
            self.passed.add(model)

    def _build(self, model: str) -> DataFrame:
        if model in STAGING_MODELS:
            return getattr(self.models, model)
        steps = [partial(store_mart, self.draft, self.models, model)]
        if raw_table := RAW_TABLE_BY_MART.get(model):
            steps.append(
                partial(quarantine, self.draft, raw_table, self.models.raw(raw_table))
            )
        run_concurrently(self.draft.spark, steps)
        return self.draft.read(model)


def checked_build(warehouse: Warehouse, models: Models) -> bool:
    """Build and check the models, store the statuses and results, and return whether all passed.

    Marts downstream of a failed model are skipped and keep their previously stored version.
    Unaffected branches run to completion.
    """
    spark = warehouse.spark
    with warehouse.publish() as draft:
        state = _BuildState(draft, models)
        for layer in _LAYERS:
            run_concurrently(
                spark, (partial(state.build_and_test, model) for model in layer)
            )
        draft.replace(
            BUILD_STATUS_TABLE, create_dataframe(spark, state.statuses, _STATUS_SCHEMA)
        )
        report_df = create_dataframe(spark, state.results, _RESULT_SCHEMA).drop(
            "row_count"
        )
        draft.replace(quality.QUALITY_REPORT_TABLE, report_df)
    return len(state.passed) == len(state.statuses)
