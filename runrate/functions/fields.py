"""Field parsing for semicolon-delimited records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from runrate.rules import NULL_TEXT

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^";]*+)'


def count_quotes(line: Column) -> Column:
    """Count the double quotes in a line."""
    return octet_length(line) - octet_length(replace(line, lit('"')))


def is_well_quoted(record: Column) -> Column:
    """Check whether every quote either encloses a field or is escaped by doubling inside one."""
    return record.rlike(rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z")


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(";")), lit(f"({_FIELD_PATTERN});")
    )
    fast_path = when(~record.contains('"'), split(record, ";"))
    return fast_path.when(is_well_quoted(record), quoted_fields)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Return null if it is empty or equals the null marker."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    is_missing = field.isin("", '""', NULL_TEXT, f'"{NULL_TEXT}"')
    return when(~is_missing, when(field.startswith('"'), unquoted).otherwise(field))
