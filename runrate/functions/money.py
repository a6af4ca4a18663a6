"""Exact arithmetic on monetary amounts.

Amounts are always decimals. MRR movements compare sums for equality, and with floating point the
summation order alone could misclassify a flat month as an expansion.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

MONEY = "decimal(18,4)"

# Wide enough to hold any sum, count or product of the two without rounding.
WIDE_MONEY = "decimal(38,4)"

# Smallest representable amount; every amount is an integer multiple of it.
_UNIT = Decimal("0.0001")


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)


def to_units(amount: Column) -> Column:
    """Convert an amount to an integer number of ten-thousandths."""
    return (amount * int(1 / _UNIT)).cast("bigint")


def from_units(units: Column) -> Column:
    """Convert ten-thousandths back to an amount; the inverse of ``to_units``."""
    return (units * lit(_UNIT)).cast(MONEY)


def per_month(billed: Column, months: Column) -> Column:
    """Convert an amount billed over ``months`` to a monthly amount, rounding half away from zero.

    Returns null if the result overflows ``MONEY``, regardless of the session's ANSI mode.
    """
    # At this precision the quotient has a scale of 11, enough not to affect the final rounding.
    return (billed.try_cast("decimal(22,4)") / months).try_cast(MONEY)


def ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide and round once, half away from zero. Return null if the denominator is 0.

    Dividing wide decimals rounds to six places first, which can cause double-rounding errors.
    Truncating the quotient one digit past ``places`` avoids this.
    """
    scale = places + 1
    scaled = numerator.cast(WIDE_MONEY) * 10**scale
    truncated = call_function(
        "div", scaled, when(denominator != 0, denominator.cast(WIDE_MONEY))
    )
    return (truncated * lit(Decimal(1).scaleb(-scale))).cast(f"decimal(18,{places})")


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimals, or null if ``whole`` is 0."""
    return ratio(part.cast(WIDE_MONEY) * 100, whole)
