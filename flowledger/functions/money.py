"""Exact decimal arithmetic on monetary amounts.

Amounts are decimal(38,9), already at Spark's maximum precision, so Spark reduces the scale to fit the result
of `a + b` or `a * n`. These functions preserve the scale by casting operands to a lower precision instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

MONEY_TYPE = "decimal(38,9)"
_OPERAND_TYPE = "decimal(37,9)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero() -> Column:
    """Return a zero literal of type `MONEY_TYPE`."""
    return lit(0).cast(MONEY_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, zero())


def add_amounts(left: Column | str, right: Column | str) -> Column:
    """Add two amounts, preserving all nine decimal places."""
    return _to_column(left).cast(_OPERAND_TYPE) + _to_column(right).cast(_OPERAND_TYPE)


def subtract_amounts(left: Column | str, right: Column | str) -> Column:
    """Subtract `right` from `left`, preserving all nine decimal places."""
    return _to_column(left).cast(_OPERAND_TYPE) - _to_column(right).cast(_OPERAND_TYPE)


def multiply_amount(
    amount: Column | str, multiplier: Column, digits: int = 9
) -> Column:
    """Multiply an amount by an integer of at most `digits` digits."""
    return _to_column(amount).cast(f"decimal({37 - digits},9)") * multiplier.cast(
        f"decimal({digits},0)"
    )


def from_cents(cents: Column | str) -> Column:
    """Convert cents to currency units, rounding half away from zero to nine decimal places."""
    return _to_column(cents) / lit(100).cast("decimal(3,0)")


def signed(amount: Column | str, is_positive: Column) -> Column:
    """Return the amount unchanged if `is_positive` is true, or negated if it is false or null."""
    return when(is_positive, _to_column(amount)).otherwise(-_to_column(amount))


def direction(amount: Column | str = "transaction_amount") -> Column:
    """Return IN for non-negative amounts and OUT for negative or null amounts."""
    return when(_to_column(amount) >= 0, "IN").otherwise("OUT")


def total(amount: Column | str = "transaction_amount") -> Column:
    """Sum the amounts, returning zero if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def sum_inflow(amount: Column | str = "transaction_amount") -> Column:
    """Sum the positive amounts as `inflow`."""
    return total(when(_to_column(amount) > 0, _to_column(amount))).alias("inflow")


def sum_outflow(amount: Column | str = "transaction_amount") -> Column:
    """Sum the absolute values of the negative amounts as `outflow`."""
    return total(when(_to_column(amount) < 0, -_to_column(amount))).alias("outflow")
