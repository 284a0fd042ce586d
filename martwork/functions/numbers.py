"""Exact arithmetic for monetary amounts, means and percentages.

Floating-point sums depend on Spark's aggregation order, and doubles can round incorrectly on
ties. Amounts are therefore summed as integer cents, and rounded ratios of integers are computed
with decimal division.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)

from martwork.functions import ColumnOrName, as_column

_INTEGER_DECIMAL_TYPE = "decimal(19,0)"
_MEASUREMENT_DECIMAL_TYPE = "decimal(38,6)"


def cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to integer cents."""
    return rint(as_column(amount) * 100).cast("bigint")


def cents_to_dollars(amount_in_cents: ColumnOrName) -> Column:
    """Convert integer cents to dollars, as the nearest double."""
    return as_column(amount_in_cents) / 100


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to the nearest cent to remove floating-point error."""
    return cents_to_dollars(cents(amount))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate whole-cent amounts into an exact sum, or null if there are no values."""
    return cents_to_dollars(F.sum(cents(amount)))


def add_known(left: Column, right: Column) -> Column:
    """Add two partial sums, ignoring nulls like ``sum``. Returns null if both are null."""
    return coalesce(left + right, left, right)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. ``/`` casts to double and can lose precision."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int = 2,
    *,
    half_even: bool = False
) -> Column:
    """Return the exactly rounded ratio of two integers, or null if the denominator is 0.

    Rounds to ``scale`` decimal places using HALF_UP, or HALF_EVEN if ``half_even`` is set.
    """
    return _rounded_decimal(numerator, denominator, scale, half_even).cast("double")


def rounded_percent(
    part: ColumnOrName, total: ColumnOrName, *, half_even: bool = False
) -> Column:
    """Return ``100 * part / total`` for integers, rounded exactly to two decimal places."""
    return (_rounded_decimal(part, total, 4, half_even) * 100).cast("double")


def rounded_density(count: ColumnOrName, size: ColumnOrName) -> Column:
    """Return the count per unit of ``size``, rounded to two decimal places using HALF_EVEN.

    Doubles cannot represent sizes such as 1.6 exactly, so decimal division is used where possible.
    """
    count, size = as_column(count), as_column(size)
    decimal_size = size.try_cast(_MEASUREMENT_DECIMAL_TYPE)
    exact_density = bround(
        try_divide(count.cast(_INTEGER_DECIMAL_TYPE), decimal_size), 2
    ).cast("double")
    return when(decimal_size == size, exact_density).otherwise(
        bround(try_divide(count, size), 2)
    )


def floor_of_mean(total: Column, count: Column) -> Column:
    """Return the floor of the exact mean ``total / count``, or null if the mean is undefined.

    An integer exceeds the mean if and only if it exceeds this value.
    """
    divisor = when(count > 0, count)
    return integer_divide(total - pmod(total, divisor), divisor)


def compare_to_mean(
    value: ColumnOrName, total: ColumnOrName, count: ColumnOrName
) -> Column:
    """Return 1, 0 or -1 if an integer is above, equal to or below the exact mean ``total / count``.

    Returns null if the value is null or the mean is undefined.
    """
    value = as_column(value)
    total = as_column(total)
    count = as_column(count)
    mean_floor = floor_of_mean(total, count)
    equals_mean = (value == mean_floor) & (mean_floor * count == total)
    return (
        when(value > mean_floor, 1).when(equals_mean, 0).when(value <= mean_floor, -1)
    )


def mean_exceeds(
    total: Column, count: Column, other_total: Column, other_count: Column
) -> Column:
    """Check whether ``total / count > other_total / other_count`` using exact arithmetic."""
    return (
        total.cast(_INTEGER_DECIMAL_TYPE) * other_count
        > other_total.cast(_INTEGER_DECIMAL_TYPE) * count
    )


def sign_label(
    value: ColumnOrName, *, positive: str, negative: str, zero: str
) -> Column:
    """Map the sign of a number to a label, preserving nulls."""
    value = as_column(value)
    return when(value > 0, positive).when(value < 0, negative).when(value == 0, zero)


def bucketize(
    value: ColumnOrName, thresholds: Mapping[str, float], below: str
) -> Column:
    """Return the label of the highest threshold met, or ``below`` if none is. Preserves nulls."""
    value = as_column(value)
    label = when(value.isNull(), None)
    for name in sorted(thresholds, key=thresholds.__getitem__, reverse=True):
        label = label.when(value >= thresholds[name], name)
    return label.otherwise(below)


def _rounded_decimal(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int, half_even: bool
) -> Column:
    quotient = try_divide(
        as_column(numerator).cast(_INTEGER_DECIMAL_TYPE),
        as_column(denominator).cast(_INTEGER_DECIMAL_TYPE),
    )
    return bround(quotient, scale) if half_even else F.round(quotient, scale)
