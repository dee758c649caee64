"""Arithmetic that behaves the same with and without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in decimal notation, with an optional sign and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide floating-point values, returning NaN for 0/0 and a signed infinity for any other division by zero."""
    return F.when(divisor == 0, dividend * math.inf).otherwise(dividend / divisor)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Stays exact beyond a double's 53-bit precision."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return floor_div(value + (divisor - 1), divisor)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or return null if invalid. A plain cast would also accept 'NaN' and '1d'."""
    return F.when(text.rlike(rf"^ *{DECIMAL_PATTERN} *\z"), text.try_cast("double"))
