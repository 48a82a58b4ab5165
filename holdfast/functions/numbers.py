"""Strict number parsing, safe division, binning and formatting.

These functions never raise on invalid input, regardless of ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_string,
    greatest,
    least,
    lit,
    nullifzero,
    try_divide,
    when,
)

# A plain cast would also accept 'NaN', 'Infinity', '1d', hex floats and leading or trailing tabs.
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Return false for +/-infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse a string as a 32-bit integer, returning null if it is invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double (sign, decimal point and exponent optional); null if invalid."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to one decimal place.

    Returns null if ``total`` is zero. Integer division prevents exact halves from rounding down.
    """
    tenths = call_function("div", count * 2000 + total, nullifzero(total * 2))
    return tenths / 10


def format_decimal(value: Column, scale: int, prefix: str = "") -> Column:
    """Format a value with exactly ``scale`` decimals, rounded half up; null if not finite."""
    text = concat(lit(prefix), format_string(f"%.{scale}f", F.round(value, scale)))
    return when(is_finite(value), text)


def bin_range(value: Column) -> tuple[Column, Column]:
    """Return min and max aggregates for a histogram range, each padded by 0.5 if they are equal."""
    low, high = F.min(value), F.max(value)
    margin = when(low == high, 0.5).otherwise(0.0)
    return low - margin, high + margin


def bin_index(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the zero-based equal-width bin index, clamping out-of-range values to the end bins."""
    position = try_divide((value - low) * n_bins, high - low)
    return least(greatest(position, lit(0)), lit(n_bins - 1)).cast("int")
