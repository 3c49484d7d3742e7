"""Sums, ratios and rounding based on the decimal string representation of doubles.

Results are returned as doubles to avoid decimal overflow. They are accurate to 15 significant
digits, which do not depend on row order or partitioning.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    count,
    format_string,
    lit,
    rint,
    try_divide,
    when,
)

from intake_analytics.functions.columns import ColumnOrName, as_column

_DECIMAL = "decimal(32,16)"
# Below this magnitude, a double has enough precision for six decimal places.
_FAST_PATH_LIMIT = 1e9


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so one comparison rules out all three.
    return when(F.abs(value) < math.inf, value)


def apply_as_decimal(func: Callable[..., Column], *values: ColumnOrName) -> Column:
    """Add, subtract or scale values using decimal arithmetic and return a double.

    Values that overflow the decimal type have no fractional digits to lose and fall back to double.
    """
    decimal_result, double_result = (
        func(*(as_column(value).try_cast(data_type) for value in values))
        for data_type in (_DECIMAL, "double")
    )
    return coalesce(decimal_result.cast("double"), double_result)


def split_for_exact_sum(value: ColumnOrName) -> tuple[Column, Column, Column]:
    """Split a finite value into an integer part, millionths and a residual to sum separately.

    The first two are integer-valued and sum several times faster than decimals. The residual holds
    anything beyond their precision or range, and is null for nearly all values.
    """
    value = as_column(value).cast("double")
    fast_path_value = when(F.abs(value) >= _FAST_PATH_LIMIT, 0.0).otherwise(value)
    int_part = rint(fast_path_value)
    rounded = rint(fast_path_value * 1e6) / 1e6
    rounding_error = (value.cast(_DECIMAL) - rounded.cast(_DECIMAL)).cast("double")
    residual = when(
        rounded != value, when(rounded == 0, value).otherwise(rounding_error)
    )
    return int_part, rint((fast_path_value - int_part) * 1e6), residual


def combine_partial_sums(
    int_sum: Column, millionths_sum: Column, residual_sum: Column
) -> Column:
    """Combine the sums of the ``split_for_exact_sum`` components into a total."""
    subtotal = (int_sum * 1e6 + millionths_sum) / 1e6
    total = when(
        subtotal != 0, residual_sum.try_cast(_DECIMAL) + subtotal.try_cast(_DECIMAL)
    )
    return coalesce(total.cast("double"), subtotal + coalesce(residual_sum, lit(0.0)))


def exact_sum(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the decimal sum of finite values in a group or window; null only if there are none."""
    sums = map(F.sum, split_for_exact_sum(value))
    return combine_partial_sums(
        *(agg if window is None else agg.over(window) for agg in sums)
    )


def exact_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide to 15 significant digits to preserve rounding ties; null on division by zero."""
    return format_string("%.15g", try_divide(numerator, denominator)).try_cast("double")


def exact_mean(value: ColumnOrName) -> Column:
    """Return the decimal mean of finite values, ignoring nulls."""
    return exact_ratio(exact_sum(value), count(value))


def round_half_away(value: ColumnOrName, places: int = 1) -> Column:
    """Round a double's decimal representation, with ties rounded away from zero."""
    return F.round(value, places)


def round_half_even(value: ColumnOrName, places: int = 1) -> Column:
    """Round a double with ties rounded to even, matching NumPy."""
    scale = 10.0**places
    return rint(as_column(value) * scale) / scale


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is zero."""
    return try_divide(as_column(part) * 100.0, whole)


def rounded_percent(
    part: ColumnOrName, whole: ColumnOrName, *, half_even: bool = False
) -> Column:
    """Return a percentage rounded exactly to 0.1; ties go away from zero unless ``half_even``."""
    round_func = bround if half_even else F.round
    return rint(round_func(exact_ratio(part, whole), 3) * 1000) / 10


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)
