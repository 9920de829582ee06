"""Numeric column expressions that safely handle null, zero and non-finite input."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Compare distances and scores at this precision so floating-point error never breaks a tie.
COMPARE_DECIMALS = 9


def zero_if_missing(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)


def share(part: Column, whole: Column) -> Column:
    """Return ``part / whole``, or 0 if the ratio is undefined."""
    return zero_if_missing(F.try_divide(part, whole))


def safe_divide(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` if ``whole`` is positive, otherwise null."""
    return F.when(whole > 0, part / whole)


def round_rate(rate: Column, places: int = 2) -> Column:
    """Scale, round half to even and scale back, so 0.575 gives 0.57 and 0.545 gives 0.55."""
    return F.rint(rate * 10**places) / 10**places


def sum_or_zero(value: Column | str) -> Column:
    """Sum the group's values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def stable_sum(value: Column, over: WindowSpec | None = None) -> Column:
    """Sum doubles over a group or window deterministically, regardless of row order.

    Terms that cancel give exactly 0, leaving no rounding error for a later division to amplify.
    """
    decimal_sum = F.sum(value.cast("decimal(38, 18)"))
    total = (decimal_sum if over is None else decimal_sum.over(over)).cast("double")
    return F.when(F.abs(total) >= 10.0**-COMPARE_DECIMALS, total).otherwise(0.0)


def count_distinct_bitmask(value: Column, bound: int) -> Column:
    """Count the group's distinct values, for integers in a small range ``[0, bound)``.

    A few 64-bit masks give the exact count without the extra shuffle of ``count_distinct``.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), value % 64)
    masks = (
        F.when(value.between(low, low + 63), bit).otherwise(0)
        for low in range(0, bound, 64)
    )
    return sum(F.bit_count(F.bit_or(mask)) for mask in masks).cast("bigint")
