"""Command-line interface: ``python -m runrate <job> ...``.

The exit code is 0 on success, 2 on invalid input and 3 when a data test fails.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from runrate.plans import checked_build, intake, kpi_report, load, quality
from runrate.plans.build import (
    build,
    measure,
    register_release_views,
    read_published_models,
)
from runrate.plans.delivered_build import check_stored_build
from runrate.plans.extract_diff import diff_extracts
from runrate.plans.full_run import full_run
from runrate.plans.models import DeliveredModels, Models
from runrate.plans.quarantine import UnreadableValueError
from runrate.plans.refresh import OutdatedMartsError, refresh
from runrate.queries import catalog
from runrate.rules import GRACE_DAYS
from runrate.session import get_session
from runrate.sources.schemas import SchemaError
from runrate.sources.tables import (
    check_raw_tables,
    read_feeds,
    read_table,
    stream_table,
)
from runrate.sources.warehouse import Warehouse
from runrate.streaming.orders import maintain_marts

# Python itself exits with 1 when a job crashes, which is the only retryable failure.
SUCCESS, INPUT_REFUSED, TESTS_FAILED = 0, 2, 3

_MAX_DISPLAY_ROWS = 200

# A job returns whether its data tests passed, or None if it runs no tests.
Job = Callable[[SparkSession, argparse.Namespace], bool | None]


class UsageError(ValueError):
    """Raised when the options are invalid for the selected job."""


_USER_ERRORS = (
    AnalysisException,
    OutdatedMartsError,
    SchemaError,
    UnreadableValueError,
    UsageError,
)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _save_or_show(df: DataFrame, save_path: str | None) -> None:
    if save_path:
        df.write.parquet(save_path)
    else:
        _show(df)


@contextmanager
def _report_table_changes(spark: SparkSession, output: str) -> Iterator[Warehouse]:
    """Yield the warehouse at ``output``, then print which tables changed during the block."""
    warehouse = Warehouse(spark, output)
    initial_snapshot = warehouse.snapshot()
    yield warehouse
    print(
        "Updated:",
        ", ".join(warehouse.snapshot().changed_since(initial_snapshot)) or "nothing",
    )


def _create_models(warehouse: Warehouse, args: argparse.Namespace) -> Models:
    if args.source is None:
        models_cls = DeliveredModels if args.last_delivered else Models
        return models_cls(warehouse.snapshot().read, args.as_of, args.grace_days)
    if args.last_delivered:
        raise UsageError(
            "--last-delivered applies to what `load` stored, so it takes no --source"
        )
    check_raw_tables(warehouse.spark, args.source)
    return Models.from_source(warehouse.spark, args.source, args.as_of, args.grace_days)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delivered files into raw tables and quarantine malformed lines."""
    _show(
        load.load_folder(Warehouse(spark, args.output), args.files).read(
            load.LOAD_SUMMARY_TABLE
        )
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the six marts without running data tests."""
    warehouse = Warehouse(spark, args.output)
    _show(
        measure(
            read_published_models(
                build(warehouse, _create_models(warehouse, args), strict=args.strict)
            )
        )
    )


def _test(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the data tests on the stored marts and store the report."""
    warehouse = Warehouse(spark, args.output)
    passed = check_stored_build(warehouse)
    _show(warehouse.read(quality.QUALITY_REPORT_TABLE))
    return passed


def _checked_build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build and test each model in order, skipping models downstream of a failure."""
    warehouse = Warehouse(spark, args.output)
    passed = checked_build.checked_build(warehouse, _create_models(warehouse, args))
    _show(warehouse.read(checked_build.BUILD_STATUS_TABLE))
    return passed


def _full_run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load four extract files, then build and test the marts; resumes an interrupted run."""
    warehouse = Warehouse(spark, args.output)
    passed = full_run(warehouse, args.files, args.as_of)
    _show(warehouse.read(quality.QUALITY_REPORT_TABLE))
    return passed


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply change feeds to the stored marts and update their as-of date."""
    feeds = read_feeds(spark, args.feeds) if args.feeds else {}
    with _report_table_changes(spark, args.output) as warehouse:
        refresh(warehouse, **feeds, as_of=args.as_of)


def _diff(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare two full extracts and write the differences as change feeds."""
    for source in (args.earlier, args.source):
        check_raw_tables(spark, source)
    folders = (args.earlier, args.source, args.feeds)
    _save_or_show(
        diff_extracts(spark, *folders, args.changed_at, args.numbered_after), args.save
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new order files from the source and update the stored marts."""
    with _report_table_changes(spark, args.output) as warehouse:
        orders_stream = stream_table(spark, args.source, "raw_orders")
        maintain_marts(orders_stream, warehouse, args.every).awaitTermination()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the monthly MRR table with the order rows loaded since the last run."""
    raw_dfs = [
        read_table(spark, args.source, table)
        for table in ("raw_orders", "raw_products")
    ]
    with _report_table_changes(spark, args.output) as warehouse:
        intake.ingest(warehouse, *raw_dfs, args.until)


def _kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all KPIs for the stored marts to one table, or show a single KPI."""
    if args.only:
        kpi_df = kpi_report.compute_kpi(
            Warehouse(spark, args.output).snapshot(), args.only
        )
        _show(kpi_df.orderBy(kpi_df.columns[0]))
        return
    with _report_table_changes(spark, args.output) as warehouse:
        kpi_report.publish_kpis(warehouse)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the queries shown by `list`."""
    query = catalog()[args.name]
    options = {
        name: value
        for name in ("output", "as_of", "through", "every")
        if (value := getattr(args, name)) is not None
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise UsageError(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    _save_or_show(query(spark, args.source, **options), args.save)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the stored tables and the staging views."""
    register_release_views(Warehouse(spark, args.output))
    _save_or_show(spark.sql(args.statement), args.save)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files written by streaming and incremental runs."""
    with _report_table_changes(
        spark, args.output
    ) as warehouse, warehouse.publish() as draft:
        for table in draft.tables():
            draft.compact(table)


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the latest release no longer references. Nothing is deleted."""
    for folder in Warehouse(spark, args.output).unused_folders():
        print(folder)


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_CLI_OPTIONS = {
    "--source": {"help": "folder that holds each input table as <table>.parquet"},
    "--files": {"help": "folder of semicolon-separated files"},
    "--feeds": {
        "help": "folder that holds any of the three change feeds as <feed>.parquet"
    },
    "--output": {"help": "folder of the stored tables"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "day on which subscriptions are classified",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "a day in the last month to report",
    },
    "--until": {
        "type": _parse_utc_timestamp,
        "help": "take only the rows loaded before this UTC time",
    },
    "--earlier": {
        "help": "source folder of the extracts that the marts reflect so far"
    },
    "--changed-at": {
        "type": _parse_utc_timestamp,
        "help": "UTC time at which --source was extracted",
    },
    "--numbered-after": {
        "type": int,
        "help": "highest change number applied so far, or 0",
    },
    "--last-delivered": {
        "action": "store_true",
        "help": "of repeated keys, keep the last loaded",
    },
    "--grace-days": {
        "type": int,
        "default": GRACE_DAYS,
        "help": "days from expiry to churn",
    },
    "--strict": {"action": "store_true", "help": "fail on an unreadable value"},
    "--only": {"choices": list(kpi_report.KPIS), "help": "the KPI to show"},
    "--every": {
        "help": "keep a stream running and look for new files this often, e.g. '1 minute'"
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
}

# Command name -> (job function, required options, optional options).
_JOBS: dict[str, tuple[Job, str, str]] = {
    "load": (_load, "--files --output", ""),
    "build": (
        _build,
        "--output --as-of",
        "--source --last-delivered --grace-days --strict",
    ),
    "test": (_test, "--output", ""),
    "checked-build": (
        _checked_build,
        "--output --as-of",
        "--source --last-delivered --grace-days",
    ),
    "full-run": (_full_run, "--files --output --as-of", ""),
    "refresh": (_refresh, "--output --as-of", "--feeds"),
    "diff": (
        _diff,
        "--earlier --source --feeds --changed-at --numbered-after",
        "--save",
    ),
    "stream": (_stream, "--source --output", "--every"),
    "ingest": (_ingest, "--source --output", "--until"),
    "kpis": (_kpis, "--output", "--only"),
    "query": (_query, "--source", "--output --as-of --through --every --save"),
    "sql": (_sql, "--output", "--save"),
    "compact": (_compact, "--output", ""),
    "unused": (_list_unused, "--output", ""),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="runrate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name all queries and say what each gives.")
    for name, (job, required, optional) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in required.split():
            subparser.add_argument(option, required=True, **_CLI_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(option, **_CLI_OPTIONS[option])
    subparsers.choices["query"].add_argument(
        "name", choices=list(catalog()), metavar="NAME"
    )
    subparsers.choices["sql"].add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job selected by the arguments and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")
        return SUCCESS
    try:
        passed = args.job(get_session(), args)
    except _USER_ERRORS as error:
        print(f"runrate: {error}", file=sys.stderr)
        return INPUT_REFUSED
    return TESTS_FAILED if passed is False else SUCCESS
