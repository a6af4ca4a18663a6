"""Calendar arithmetic that ignores the day of the month and the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    isnull,
    lit,
    trunc,
    unix_seconds,
    when,
)

_EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, the month key used in every table."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a date's month index, where consecutive months differ by 1."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_number_of(day: date) -> int:
    """Return the ``month_number`` index for a Python date."""
    return day.year * 12 + day.month - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return add_months(lit(_EPOCH), month_index - month_number_of(_EPOCH))


def months_from(earlier: Column | str, later: Column | str) -> Column:
    """Count calendar months between two dates: 31 January to 1 February is one month."""
    return month_number(later) - month_number(earlier)


def is_in_months(date_col: Column | str, months: Collection[date | None]) -> Column:
    """Check whether a date falls in one of ``months``. A None entry matches null dates."""
    matches_month = (
        month_start(date_col)
        .cast("string")
        .isin([str(month) for month in months if month])
    )
    return when(isnull(date_col), None in months).otherwise(matches_month)


def shift_month(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(month_number_of(day) + months, 12)
    return date(year, month + 1, 1)


def last_closed_month(as_of: date) -> date:
    """Return the first day of the last complete month before ``as_of``."""
    return shift_month(as_of, -1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
