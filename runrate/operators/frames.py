"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, equal_null, inline, lit
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side records, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    columns = [pa.array(values) for values in zip(*records, strict=True)]
    return spark.createDataFrame(pa.table(columns, names=struct.names), struct)


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters do not re-evaluate them.

    Spark pushes a filter below a projection by inlining the projected expressions, which doubles
    the cost of parsing. It does not do so for generator output, so a single-row generator blocks
    the pushdown. Filters on other columns are still pushed down to the scan.
    """
    return inline(
        array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, with each name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def null_safe_semi_join(
    df: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows that match ``keys`` on ``columns``, using null-safe equality."""
    return _null_safe_join(df, keys, columns, "left_semi")


def null_safe_anti_join(
    df: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows that do not match ``keys`` on ``columns``, using null-safe equality."""
    return _null_safe_join(df, keys, columns, "left_anti")


def _null_safe_join(
    df: DataFrame, keys: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    aliased_keys = keys.select(*(col(name).alias(f"wanted_{name}") for name in columns))
    join_conditions = [equal_null(name, f"wanted_{name}") for name in columns]
    return df.join(aliased_keys, join_conditions, how)
