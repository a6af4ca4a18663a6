"""Resumable end-to-end pipeline from a folder of extract files to stored, quality-checked marts."""

from datetime import date
from functools import partial

from runrate.plans import quality
from runrate.plans.branches import run_concurrently
from runrate.plans.build import read_published_models, write_marts
from runrate.plans.models import MARTS, Models
from runrate.sources.delimited import fingerprint, read_extract
from runrate.sources.schemas import EXTRACT_SCHEMAS, RAW_TABLES
from runrate.sources.warehouse import Draft, Warehouse


def _load_extracts(draft: Draft, extracts: str) -> None:
    def load_extract(kind: str) -> None:
        raw_df = read_extract(draft.spark, f"{extracts}/{kind}*", kind)
        draft.replace(f"raw_{kind}", raw_df)

    run_concurrently(
        draft.spark, (partial(load_extract, kind) for kind in EXTRACT_SCHEMAS)
    )


def _build(draft: Draft, as_of: date) -> None:
    write_marts(draft, Models(draft.read, as_of))


def _run_quality_checks(draft: Draft) -> None:
    draft.progress["tests_passed"] = quality.store_report(
        draft, read_published_models(draft)
    )


def full_run(warehouse: Warehouse, extracts: str, as_of: date) -> bool:
    """Load, build and test, and return whether all checks passed. Failed checks do not stop the run.

    ``extracts`` contains files or folders whose names start with ``orders``, ``customers``,
    ``products`` and ``subscriptions``. Each stage is published with a checkpoint of its input, so a
    restart skips stages already completed for the same files and date. A stage reruns if another
    job has since modified a table that it read or wrote.
    """
    extracts_fingerprint = fingerprint(warehouse.spark, extracts)
    build_tables = (*RAW_TABLES, *MARTS)
    stages = (
        (
            "load",
            extracts_fingerprint,
            RAW_TABLES,
            partial(_load_extracts, extracts=extracts),
        ),
        ("build", str(as_of), build_tables, partial(_build, as_of=as_of)),
        (
            "test",
            str(as_of),
            (*build_tables, quality.QUALITY_REPORT_TABLE),
            _run_quality_checks,
        ),
    )
    for stage, stage_input, tables, run_stage in stages:
        with warehouse.publish() as draft:
            checkpoints = draft.progress.setdefault("finished_stages", {})
            if checkpoints.get(stage) != [stage_input, draft.version(*tables)]:
                run_stage(draft)
                checkpoints[stage] = [stage_input, draft.version(*tables)]
    return draft.progress["tests_passed"]
