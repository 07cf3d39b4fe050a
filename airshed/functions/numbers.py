"""Numeric parsing, NaN and infinity handling, and threshold checks for measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, sinh, when

from airshed.functions.text import PADDING
from airshed.schema import PM25_LIMIT

_DECIMAL_PATTERN = (
    rf"\A[{PADDING}]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[{PADDING}]*+\z"
)

# Compare means at this precision so that floating-point summation order cannot break ties.
_COMPARISON_DECIMALS = 6

_MAX_SINH_INPUT = 700.0


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if it is invalid.

    The format is validated first because a plain cast also accepts ``NaN``, ``1d`` and
    hexadecimal, and incurs the cost of an exception for every malformed value.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def clamped_sinh(value: Column) -> Column:
    """Invert ``asinh``, clamping the input to prevent overflow."""
    return sinh(greatest(least(value, lit(_MAX_SINH_INPUT)), lit(-_MAX_SINH_INPUT)))


def exceedance_flag(pm25: Column, limit: float = PM25_LIMIT) -> Column:
    """Return 1 if ``pm25`` is strictly above the limit, otherwise 0 (including for null)."""
    return when(pm25 > limit, 1).otherwise(0)


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point noise before ranking or comparing against a threshold."""
    return F.round(value, _COMPARISON_DECIMALS)
