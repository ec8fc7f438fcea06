"""Numeric expressions that safely handle nulls, zeros and non-finite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    nullifzero,
    sign,
    when,
)

MONEY_TYPE = "decimal(18,2)"
ENERGY = "decimal(18,3)"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``; null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def non_negative(value: Column | str) -> Column:
    """Replace negative values and nulls with 0."""
    return greatest(value, lit(0))


def total(value: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Return the exact sum, treating nulls as 0 and returning 0 for empty input."""
    return coalesce(F.sum(value), lit(0)).cast(data_type)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded to one decimal place, half away from zero; null if ``denominator`` is 0.

    Uses integer division to keep the result exact and avoid double rounding.
    """
    tenths = call_function(
        "div",
        F.abs(numerator) * 2000 + F.abs(denominator),
        nullifzero(F.abs(denominator) * 2),
    )
    return (
        (sign(numerator) * sign(denominator)).cast("int") * tenths * expr("0.1")
    ).cast("decimal(28,1)")


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous`` to ``current``, rounded to one decimal place."""
    return rounded_percent(current - previous, previous)
