"""Exact decimal arithmetic for prices and amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, try_add, try_multiply

MONEY_TYPE = "decimal(19,4)"
AMOUNT_TYPE = "decimal(38,6)"


def net_unit_price(price: Column, discount: Column) -> Column:
    """Compute `price * (1 - discount)`, rounded once to `MONEY_TYPE`; null on overflow."""
    return _apply_discount(price, discount, places=4).try_cast(MONEY_TYPE)


def line_amount(quantity: Column, price: Column, discount: Column) -> Column:
    """Compute `quantity * price * (1 - discount)`, rounded once to `AMOUNT_TYPE`.

    Returns null on overflow.
    """
    gross = (quantity.cast("smallint") * price).cast("decimal(24,4)")
    return _apply_discount(gross, discount, places=6).try_cast(AMOUNT_TYPE)


def total(column: str) -> Column:
    """Sum `column`, treating nulls as zero and keeping the column name."""
    return expr(f"coalesce(sum(`{column}`), 0) AS `{column}`")


def _apply_discount(amount: Column, discount: Column, places: int) -> Column:
    """Compute `amount * (1 - discount)` exactly and round to `places`, half away from zero.

    Spark reduces a product's scale when its precision would exceed 38 digits, which would cause
    double rounding, so the factor is first cast to a narrower decimal. A factor that overflows that
    cast is split into an integer part, whose product needs no rounding, and a fractional part of
    the same sign.
    """
    factor = 1 - discount
    fractional_part = (factor % 1).cast("decimal(4,4)")
    integer_part = (factor - fractional_part).cast("decimal(16,0)")
    return coalesce(
        F.round(amount * factor.try_cast("decimal(13,4)"), places),
        try_add(
            try_multiply(amount, integer_part),
            F.round(amount * fractional_part, places),
        ),
    )
