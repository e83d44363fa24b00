"""Deterministic rounding, percentages and sums that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes below which a double and a decimal, respectively, retain six decimal places.
_DOUBLE_LIMIT = 1e9
_DECIMAL_LIMIT = 1e21


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for infinity or NaN, and null for null."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column) -> Column:
    """Round to two decimals in double arithmetic: 0.125 becomes 0.12 and 1.015 becomes 1.01.

    Spark's `round` and `bround` use the decimal representation and return 1.02 for the latter.
    """
    return F.rint(value * 100) / 100


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total` to two decimals, or null if `total` is zero."""
    return round_half_even(F.try_divide(part, total) * 100)


def to_fixed_point(value: Column) -> Column:
    """Convert to a fixed-point integer (scaled by 1e6) for exact sums, or null on overflow."""
    magnitude = F.abs(value)
    scaled_long = F.rint(value * 1e6).cast("bigint")
    scaled_decimal = value.cast("decimal(28,6)") * 1_000_000
    return F.when(magnitude < _DOUBLE_LIMIT, scaled_long.cast("decimal(28,0)")).when(
        magnitude < _DECIMAL_LIMIT, scaled_decimal.cast("decimal(28,0)")
    )


def overflow_or_zero(value: Column) -> Column:
    """Return the value if it is infinite or too large for `to_fixed_point`, otherwise zero."""
    return F.when(F.abs(value) >= _DECIMAL_LIMIT, value).otherwise(0.0)


def combine_fixed_point_sums(fixed_point_sum: Column, overflow_sum: Column) -> Column:
    """Combine the sums of `to_fixed_point` and `overflow_or_zero` into a total, as a double."""
    in_range_sum = (fixed_point_sum * F.expr("0.000001BD")).cast("double")
    return F.coalesce(in_range_sum, F.lit(0.0)) + overflow_sum


def sorted_median(values: Column | str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
