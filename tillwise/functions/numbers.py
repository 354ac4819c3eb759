"""Column expressions for exact, overflow-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def rounded_ratio(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `amount / count` as a double, rounded half away from zero to 2 decimal places.

    `amount` must have at most 2 decimal places and `count` must be an integer; a count of 0 gives
    null. Rounding a floating-point quotient would turn 11.7 / 20 into 0.58, so this uses integer
    arithmetic in units of 0.005. Only amounts that overflow fall back to the much slower decimal
    division.
    """
    amount = as_column(amount)
    count = F.nullifzero(as_column(count))
    half_hundredths = integer_divide(
        F.try_multiply(amount, F.lit(200)).try_cast("bigint"), count
    )
    hundredths = half_hundredths - integer_divide(half_hundredths, F.lit(2))
    return F.coalesce(hundredths / 100.0, F.round(amount / count, 2).cast("double"))


def to_hundredths(value: ColumnOrName) -> Column:
    """Scale a value with at most 2 decimal places by 100, returning an integer-valued double.

    Sum the results before passing them to `rounded_mean`. These sums are exact up to 2^53, cannot
    overflow and are much cheaper than sums of high-precision decimals.
    """
    return F.rint(as_column(value).cast("double") * 100)


def rounded_mean(sum_hundredths: Column, count: Column) -> Column:
    """Return the mean of `count` values from their `to_hundredths` sum, rounded as in `rounded_ratio`."""
    exact_mean = rounded_ratio(sum_hundredths.try_cast("bigint"), count * 100)
    return F.coalesce(exact_mean, F.round(F.try_divide(sum_hundredths, count * 100), 2))


def regression_slope(value: Column, index: ColumnOrName) -> Column:
    """Build an aggregate for the least-squares slope of n values whose `index` runs from 1 to n.

    The result is null for a single value. Integer and fractional parts are summed separately so
    that, unlike in `regr_slope`, one huge mistyped value does not cause precision loss in the rest.
    """
    count = F.count(value).cast("double")
    fraction = value % 1

    def compute_comoment(component: Column) -> Column:
        return F.sum(component * as_column(index)) - F.sum(component) * (count + 1) / 2

    sum_squared_deviations = count * (count * count - 1) / 12
    return F.try_divide(
        compute_comoment(value - fraction) + compute_comoment(fraction),
        sum_squared_deviations,
    )


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
