"""String cleaning for billing system exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    when,
)

from runrate.rules import NULL_TEXT, UNKNOWN

# Any character with the Unicode White_Space property, including tabs and no-break spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def trim(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's built-in ``trim`` only strips spaces."""
    # The lookbehind tries each inner whitespace run only once, keeping matching linear-time.
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def upper(text: Column | str) -> Column:
    """Convert to uppercase using the Unicode root locale, regardless of the executor's locale."""
    unicode_upper = F.upper(collate(text, "UNICODE")).cast("string collate UTF8_BINARY")
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, F.upper(text)).otherwise(unicode_upper)


def strip_trailing_commas(text: Column | str) -> Column:
    """Remove trailing commas left by spreadsheet exports."""
    return regexp_replace(text, r"(?<!,),++\z", "")


def strip_byte_order_mark(text: Column | str) -> Column:
    """Remove the byte order mark (BOM) that some exports add at the start of a file."""
    return regexp_replace(text, "\\A\N{BYTE ORDER MARK}", "")


def is_missing(text: Column | str) -> Column:
    """Check whether a value is null, blank or the string ``NULL``. Never returns null."""
    return isnull(text) | rlike(
        text, lit(rf"\A{WHITESPACE_PATTERN}*+(?:{NULL_TEXT})?{WHITESPACE_PATTERN}*+\z")
    )


def fill_unknown(label: Column) -> Column:
    """Replace a null or empty label with ``UNKNOWN``."""
    return coalesce(nullif(label, lit("")), lit(UNKNOWN))
