"""Strict numeric parsing and exact monetary arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, rint, when

from retailflow.functions.columns import ColumnOrName, column

MONEY = "decimal(20,2)"
# Adding and later retracting amounts leaves rounding error in a double, but not in a decimal.
EXACT_SUM = "decimal(38,12)"
_EXACT_IN_DOUBLE = 1e12

_INTEGER = r"\A-?[0-9]+\z"
_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def as_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign as ``data_type``; null on overflow or any other input."""
    text = column(text)
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def as_number(text: ColumnOrName) -> Column:
    """Parse an integer with an optional fractional part as a double; null for any other input."""
    text = column(text)
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def null_if_out_of_range(value: Column, min_value: int, max_value: int) -> Column:
    """Replace values outside the inclusive range with null."""
    return when(value.between(min_value, max_value), value)


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a double amount to integer cents, rounding half away from zero."""
    amount = column(amount)
    rounded_cents = rint(amount * 100)
    # Nearly all amounts have two decimal places. Only the rest need the slower decimal cast.
    has_two_decimals = (rounded_cents / 100 == amount) & (
        F.abs(amount) < _EXACT_IN_DOUBLE
    )
    return when(has_two_decimals, rounded_cents.cast("bigint")).otherwise(
        (amount.cast(MONEY) * 100).cast("bigint")
    )


def from_cents(cents: ColumnOrName) -> Column:
    return (column(cents).cast("decimal(20,0)") * expr("0.01BD")).cast(MONEY)


def line_cents(
    price: ColumnOrName = "order_price", quantity: ColumnOrName = "sku_num"
) -> Column:
    """Return the unit price in cents times the quantity, or 0 if either is null."""
    return coalesce_zero(to_cents(price) * column(quantity))


def prorate(
    amount: ColumnOrName, weight: ColumnOrName, total_weight: ColumnOrName
) -> Column:
    """Compute ``amount * weight / total_weight`` on integers, rounding half away from zero; null for a zero divisor."""
    amount, weight, total_weight = column(amount), column(weight), column(total_weight)

    def rounded_quotient(data_type: str) -> Column:
        product = amount.cast(data_type) * weight.cast(data_type)
        divisor = total_weight.cast(data_type)
        rounding_offset = when(product < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
        return call_function("div", product * 2 + rounding_offset, divisor * 2)

    fits_bigint = F.abs(amount.cast("double") * weight) + F.abs(total_weight) < 1e18
    return when(
        total_weight != 0,
        when(fits_bigint, rounded_quotient("bigint")).otherwise(
            rounded_quotient("decimal(19,0)")
        ),
    )
