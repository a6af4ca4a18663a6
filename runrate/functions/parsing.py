"""Strict parsers for string columns. Each returns null for invalid input.

Spark's casts are lenient: they accept ``2024`` as a date and ``1e3`` as a number, so every parser
also validates the format. Parsing is a large share of most jobs' runtime, so the common format
takes a fast path of a few comparisons, and only padded or malformed values fall back to a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    when,
)

from runrate.functions.money import MONEY
from runrate.functions.text import WHITESPACE_PATTERN

_DURATION_TYPE = "decimal(6,2)"


def _match_or_null(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def _match_trimmed_or_null(text: Column, pattern: str) -> Column:
    value = regexp_extract(
        text, rf"\A{WHITESPACE_PATTERN}*+({pattern}){WHITESPACE_PATTERN}*+\z", 1
    )
    return nullif(value, lit(""))


def _has_digit_at(text: Column, position: int) -> Column:
    return text.substr(position, 1).between("0", "9")


def _parse_digits(text: Column, max_digits: int) -> Column:
    """Parse a digits-only string. The first and last are checked here; the cast checks the rest."""
    passes_precheck = (
        (octet_length(text) <= max_digits)
        & _has_digit_at(text, 1)
        & _has_digit_at(text, -1)
    )
    return when(passes_precheck, text).try_cast("bigint")


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date from year 1 onward, ignoring surrounding whitespace."""
    has_dashes = (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-")
    use_fast_path = (
        (octet_length(text) == 10)
        & has_dashes
        & _has_digit_at(text, 10)
        & (text > "0001")
    )
    trimmed = _match_trimmed_or_null(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(use_fast_path, text).otherwise(trimmed).try_cast("date")


def parse_id(text: Column) -> Column:
    """Parse an id of 1 to 18 digits, ignoring surrounding whitespace."""
    trimmed = _match_trimmed_or_null(text, "[0-9]{1,18}")
    return coalesce(_parse_digits(text, 18), trimmed.cast("bigint"))


def parse_duration(text: Column) -> Column:
    """Parse a duration in months with up to two decimals, ignoring surrounding whitespace."""
    trimmed = _match_trimmed_or_null(text, r"-?[0-9]{1,4}(?:\.[0-9]{1,2})?")
    return coalesce(
        _parse_digits(text, 4).cast(_DURATION_TYPE), trimmed.cast(_DURATION_TYPE)
    )


def parse_product_id(text: Column) -> Column:
    """Parse a product id, rejecting whitespace and leading zeros so distinct strings never collide."""
    return _match_or_null(text, "0|[1-9][0-9]{0,17}").cast("bigint")


def parse_integer(text: Column) -> Column:
    """Parse a signed integer of up to 18 digits."""
    return _match_or_null(text, "-?[0-9]{1,18}").cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse a signed amount that fits ``MONEY`` without rounding."""
    return _match_or_null(text, r"-?[0-9]{1,14}(?:\.[0-9]{1,4})?").cast(MONEY)
