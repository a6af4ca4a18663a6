"""Small test corpora and assertion helpers. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": ["th", "er", "ing", "and", "ly", "wh", "ou", "st", "ed", "ea"],
    "de": ["sch", "ung", "ein", "ü", "keit", "tz", "ß", "ver", "ö", "pf"],
    "ru": ["ст", "но", "ов", "при", "ый", "ка", "же", "ли", "щ", "ть"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "x",
    "a\x00b",
    "😀 ▁ ﬁ İ 中文，字",
    "  two  words \r\n",
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "id",
        "content",
        "group",
        "start",
        "end",
        "copies",
        "home",
        "term",
        "keys",
        "row",
    ),
    *("place", "size", "count", "leader", "block", "hashes", "spans", "_0", "a.b"),
)


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate synthetic words from a language's syllables, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"edit{mark}x{n}" if n in positions else word for n, word in enumerate(words)
    )


def table(
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **extra_columns,
) -> pa.Table:
    """Build an Arrow table of documents with any extra string columns. IDs default to 0, 1, ..."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **columns,
        }
    )


def documents(spark: SparkSession, *args, **kwargs) -> DataFrame:
    """Build a DataFrame of documents from the same arguments as ``table``."""
    return spark.createDataFrame(table(*args, **kwargs))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, ordered by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with collision-prone names, each holding its own name as its value."""
    return df.withColumns({name: lit(name) for name in (*CONFLICTING_COLUMNS, *names)})


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    """Assert that the default columns added by ``with_conflicting_columns`` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def write_tables(folder: Path, **tables: pa.Table) -> str:
    """Write each table to ``folder`` as Parquet and return the folder's path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def assert_matches_sql(result_df: DataFrame, source: str, sql: str) -> None:
    """Assert that the columns and rows match DuckDB's result for ``sql`` on the source tables."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
            expected.fetchall(), key=str
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
