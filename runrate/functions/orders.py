"""Column expressions for classifying order lines and calculating their revenue."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    raise_error,
    when,
)

from runrate.functions import money, text
from runrate.rules import PLACEHOLDER_PRICE


def _is_recurring_sale() -> Column:
    return (col("quantity") > 0) & (col("flag_recurring") == 1)


def is_revenue_line(price_floor: Decimal = PLACEHOLDER_PRICE) -> Column:
    """Match recurring lines with a positive quantity and a price above ``price_floor``.

    Evaluates to false rather than null if any of those columns is null.
    """
    # Unlike a coalesce, a plain conjunction allows predicate pushdown to the Parquet scan.
    all_non_null = (
        isnotnull("productprice") & isnotnull("quantity") & isnotnull("flag_recurring")
    )
    return all_non_null & (col("productprice") > price_floor) & _is_recurring_sale()


def is_refund() -> Column:
    """Match recurring lines with a negative price and a positive quantity and duration."""
    return (col("productprice") < 0) & _is_recurring_sale() & has_term()


def has_term() -> Column:
    """Match lines with a positive duration, which is required to compute a monthly amount."""
    return col("duration_months") > 0


def has_placeholder_price() -> Column:
    """Match lines with the billing system's placeholder price."""
    return col("productprice") == PLACEHOLDER_PRICE


def has_zero_quantity() -> Column:
    """Match lines with a quantity of zero."""
    return col("quantity") == 0


def is_unlinked() -> Column:
    """Match raw rows with a missing ``subscription_id``."""
    return text.is_missing("subscription_id")


def billed() -> Column:
    """Return the amount billed for the line's full term."""
    return col("productprice") * col("quantity")


def monthly_amount() -> Column:
    """Return the line's billed amount per month, or null if it has no term.

    An amount that overflows ``MONEY`` fails the job with an error identifying the line.
    """
    template = "MRR of order %s of client %s is too large: %s x %s"
    error_message = format_string(
        template, "ordercode", "client_id", "quantity", "productprice"
    )
    amount = money.per_month(billed(), col("duration_months"))
    return when(
        has_term() & billed().isNotNull(), coalesce(amount, raise_error(error_message))
    )
