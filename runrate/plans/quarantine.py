"""Quarantine raw rows rejected during cleaning so that the source owners can fix them."""

from pyspark.sql import DataFrame

from runrate.operators.conversion import rejected_rows
from runrate.sources.warehouse import Draft


class UnreadableValueError(ValueError):
    """Raised in strict mode when a value cannot be converted."""


def get_quarantine_name(table: str) -> str:
    """Return the name of the quarantine table for ``table``."""
    return f"quarantine_{table}"


def quarantine(draft: Draft, table: str, raw: DataFrame, strict: bool = False) -> None:
    """Write a raw table's rejected rows, with their offending columns, to its quarantine table.

    With ``strict``, any rejected row raises ``UnreadableValueError``, which discards the draft.
    """
    draft.replace(get_quarantine_name(table), rejected_rows(raw, table))
    rejected_row = draft.read(get_quarantine_name(table)).first() if strict else None
    if rejected_row:
        column = rejected_row.offending_columns[0]
        raise UnreadableValueError(f"{table}.{column} holds {rejected_row[column]!r}")
