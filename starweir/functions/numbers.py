"""Exact arithmetic on monetary amounts and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    try_divide,
)

MONEY_TOTAL_TYPE = "decimal(38,4)"


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum as decimal(38,4), which fits trillions of maximum-size amounts without overflow."""
    amount = col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast(MONEY_TOTAL_TYPE))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds. Null maps to `lower_bound`."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def round_to_two_places(value: Column) -> Column:
    """Round half away from zero to decimal(10,2), returning null on overflow."""
    return value.try_cast("decimal(10,2)")


def truncated_mean(total: Column, count: Column) -> Column:
    """Return the mean truncated toward zero, like integer AVG in some SQL databases, or null if `count` is 0."""
    return call_function("div", total, nullif(count, lit(0)))


def exact_percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator for integer inputs, or null if `denominator` is 0.

    The result has 16 decimal places. With a 32-bit `denominator`, the rounding error is too small to move
    a value across a threshold or a rounding boundary.
    """
    return try_divide(
        (numerator.cast("decimal(19,0)") * 100).cast("decimal(22,0)"),
        denominator.cast("decimal(15,0)"),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is 0. Dividing wide decimals would keep only six places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the `ratio` as an unrounded percentage."""
    return ratio(numerator.cast("double") * 100, denominator)
