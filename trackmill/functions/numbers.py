"""Exact integer arithmetic with no floating-point conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the floor of `dividend / divisor`. The divisor must be positive."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def round_div(dividend: Column, divisor: int) -> Column:
    """Round `dividend / divisor` to the nearest integer, with ties away from zero. The divisor must be positive."""
    rounding_offset = when(dividend < 0, -(divisor // 2)).otherwise(divisor // 2)
    return call_function("div", dividend + rounding_offset, lit(divisor))
