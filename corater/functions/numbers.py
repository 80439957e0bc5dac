"""Finiteness checks and rounding helpers that keep rankings deterministic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of at least this magnitude have no fractional part, so they need no rounding.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places in double arithmetic, with ties toward positive infinity."""
    scale = 10.0**decimals
    return _round_to_integer(value * scale) / scale


def rounded_ratio(
    numerator: Column,
    divisor: Column,
    decimals: int,
    exact: tuple[Column, Column] | None = None,
) -> Column:
    """Return ``numerator / divisor`` rounded half up, or null if the integer divisor is zero.

    Doubles cannot distinguish a tie from a near tie, so those cases are resolved in decimal
    arithmetic. Pass both operands as decimals in ``exact`` if the doubles may have lost precision.
    """
    scale = 10**decimals
    scaled = F.try_divide(numerator, divisor) * scale
    exact_numerator, exact_divisor = exact or (
        numerator.try_cast("decimal(29,4)"),
        divisor.try_cast("decimal(24,0)"),
    )
    floored = F.floor(scaled)
    rounds_up = (
        exact_numerator * (2 * scale)
        >= (2 * floored + 1).cast("decimal(12,0)") * exact_divisor
    )
    is_near_tie = (F.abs(scaled) < 1e11) & (F.abs(scaled - F.rint(scaled)) > 0.4999)
    exact_rounded = F.when(is_near_tie, floored + rounds_up.cast("int"))
    return F.coalesce(exact_rounded, _round_to_integer(scaled)) / scale


def ceil_as_double(value: Column) -> Column:
    """Return the ceiling as a double, including for values outside the 64-bit integer range."""
    return F.when(F.abs(value) < _DOUBLE_INTEGER_THRESHOLD, F.ceil(value)).otherwise(
        value
    )


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to the closed interval [``lower``, ``upper``]."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def power_of_two_floor(count: Column) -> Column:
    """Return the largest power of two not exceeding ``count``, or 0 for a null or zero count."""
    power = F.pow(F.lit(2.0), F.length(F.bin(count)) - 1).cast("bigint")
    return F.when(count > 0, power).otherwise(F.lit(0))


def unit_hash(*values: Column) -> Column:
    """Hash the values to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5
    ) / _DOUBLE_INTEGER_THRESHOLD


def _round_to_integer(value: Column) -> Column:
    return F.when(
        F.abs(value) < _DOUBLE_INTEGER_THRESHOLD, F.floor(value + 0.5)
    ).otherwise(value)
