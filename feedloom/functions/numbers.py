"""Helpers for parsing numeric strings and handling non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal string with optional sign, fraction, exponent and surrounding whitespace.
DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Spark sorts NaN above infinity, so a range check suffices."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, which JSON and SQL databases can represent."""
    return F.when(is_finite(number), number)


def read_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null for any other input.

    The regex is needed because a plain cast also accepts ``NaN``, ``1d`` and hexadecimal floats.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 when the denominator is 0."""
    return F.when(denominator == 0, 0.0).otherwise(numerator / denominator)


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down, toward negative infinity, to a multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))
