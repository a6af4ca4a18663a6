"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from runrate.queries.sql import statement
from runrate.sources.folder import Folder
from runrate.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(18,6)": pa.decimal128(18, 6),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def order(**values) -> dict:
    """Build a raw order row. The defaults give a monthly recurring revenue of 10.00."""
    row = {
        "client_id": 1,
        "ordercode": "A",
        "orderdate": "2024-01-10",
        "expiredate": "2025-01-10",
        "subscription_id": "100",
        "product_id": 10,
        "quantity": 1,
        "productprice": "120",
        "currency": "EUR",
        "duration_months": "12",
        "flag_recurring": 1,
        "loaded_at": at("2024-01-10"),
        **values,
    }
    price = row["productprice"]
    return {**row, "productprice": None if price is None else Decimal(price)}


def make_customer(client_id: int | None, **values) -> dict:
    """Build a raw customer row."""
    defaults = {"client_country": "PT", "join_date": "2024-01-10", "segment": "Home"}
    return {"client_id": client_id, **defaults, **values}


def product(product_id: int | str, category: str | None = "Names", **values) -> dict:
    """Build a raw product row."""
    defaults = {"product_code": "P", "product_cat_desc": category}
    return {"product_id": str(product_id), **defaults, **values}


def make_subscription(subscription_id: int, **values) -> dict:
    """Build a raw subscription row, with no status set by default."""
    dates = {
        "creation_date": "2024-01-10",
        "start_date": "2024-01-10",
        "expire_date": "2027-01-10",
    }
    return {"subscription_id": subscription_id, **dates, "product_code": "P", **values}


def quote(
    rate_id: int, rate_date: str | None, currency: str | None, rate: str | None
) -> dict:
    """Build an exchange rate row."""
    rate_to_eur = None if rate is None else Decimal(rate)
    return {
        "rate_id": rate_id,
        "rate_date": rate_date,
        "currency": currency,
        "rate_to_eur": rate_to_eur,
    }


def change(change_id: int, op: str, row: Mapping) -> dict:
    """Build a CDC record for any of the change feeds."""
    changed_at = at("2026-07-01") + timedelta(minutes=change_id)
    return {
        "change_id": change_id,
        "update_id": change_id,
        "op": op,
        "changed_at": changed_at,
        **row,
    }


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's declared schema. Missing values are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with an input table's declared schema."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_source_file(
    source_dir: Path | str, table: str, rows: Iterable[Mapping]
) -> Path:
    """Append rows to a source table as a new Parquet file and return its path."""
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, which running streams ignore, so they never read a partial file.
    temp_path = table_dir / f".{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(make_arrow_table(table, rows), temp_path)
    return temp_path.rename(table_dir / temp_path.name.lstrip("."))


def write_source(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        append_source_file(source_dir, table, tables.get(table, ()))
    return str(source_dir)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.from_arrow(
                pq.read_table(f"{source_dir}/{table}.parquet")
            ).create(table)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(source_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB."""
    return run_sql(source_dir, statement(query_name))


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = _as_arrow(result)
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert list(zip(actual_table.column_names, actual_table.schema.types)) == list(
        zip(expected_table.column_names, expected_table.schema.types)
    )
    pairs = zip(collect_sorted_rows(actual_table), collect_sorted_rows(expected_table))
    assert (
        next((pair for pair in pairs if not all(map(_values_match, *pair))), None)
        is None
    )
    assert actual_table.num_rows == expected_table.num_rows


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped(once_published: bool = False) -> Iterator[None]:
    """Inject a failure at the job's first release and assert that the block raises it.

    The failure occurs just before publishing, or just after if `once_published` is true.
    """
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, content: str) -> None:
        if once_published:
            original_create_text(folder, name, content)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Folder, "create_text", failing_create_text)
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
