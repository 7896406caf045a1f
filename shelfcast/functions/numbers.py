"""Numeric expressions for quantities, where both NaN and null represent missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9
# Maximum integer bit width supported by ``exact_mul_divmod``.
EXACT_BITS = 92


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def non_negative(value: Column | str) -> Column:
    """Replace negative and missing values with 0."""
    return F.greatest(nan_to_null(value), F.lit(0.0))


def to_whole_units(value: Column | str) -> Column:
    """Truncate to a non-negative integer order quantity, e.g. 2.9 becomes 2."""
    return F.floor(non_negative(value))


def snap_to_zero(value: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0 to remove floating-point error."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def to_exact_decimal(value: Column) -> Column:
    """Convert an integer-valued double of up to ``EXACT_BITS`` bits to decimal. A plain cast keeps only 17 digits."""
    base = 1 << EXACT_BITS // 2
    high = F.floor(value / base)
    low = (value % base).cast("bigint")
    return (high.cast("decimal(14,0)") * base + low).cast("decimal(28,0)")


def exact_mul_divmod(
    amount: Column, multiplier: Column, divisor: Column
) -> tuple[Column, Column]:
    """Return the quotient and remainder of ``amount * multiplier / divisor``.

    ``amount`` is a bigint and the other operands are integer-valued decimals. The product may
    exceed Spark's 38-digit decimal precision, so this uses two-step long division.
    """
    base = F.lit(10**9)
    high = F.call_function("div", amount, base) * multiplier
    low = high % divisor * base + amount % base * multiplier
    quotient = F.call_function("div", high, divisor) * base + F.call_function(
        "div", low, divisor
    )
    return quotient, low % divisor


def total(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return null_to_zero(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Aggregate: return the sum rounded to two decimal places."""
    return F.round(total(value), 2)


def sample_stddev(value: Column | str) -> Column:
    """Aggregate: return the sample standard deviation; null for one value, exactly 0 if all are equal."""
    all_equal = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(all_equal, 0.0).otherwise(F.stddev_samp(value))
