"""Arithmetic expressions that safely handle null, NaN and infinite values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    floor,
    greatest,
    isnan,
    least,
    lit,
    signum,
    struct,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def named_struct(**fields: Column | float) -> Column:
    """Build a struct from columns and literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def finite_sum(value: Column | str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(finite_or_null(value)))


def finite_array(col_names: Iterable[str]) -> Column:
    """Combine columns into an array of doubles, replacing null and non-finite values with 0."""
    return array(
        *[coalesce_zero(finite_or_null(col(name).cast("double"))) for name in col_names]
    )


def total(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, values)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that no column is null, using a predicate that can be pushed down to the Parquet scan."""
    return all_of(col(name).isNotNull() for name in col_names)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null and NaN map to null rather than to a bound."""
    value = as_column(value)
    is_valid = value.isNotNull() & ~isnan(value)
    return when(is_valid, least(greatest(value, lit(low)), lit(high)))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers without an intermediate cast to double."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Return the floor of ``dividend / divisor`` as a double. ``0 / 0`` is 0 and ``x / 0`` is signed infinity."""
    quotient = dividend / divisor
    return (
        when((divisor == 0) & (dividend == 0), 0.0)
        .when(divisor == 0, signum(dividend) * math.inf)
        # Larger doubles are already integral and may overflow the bigint that floor returns.
        .when(F.abs(quotient) < 2.0**53, floor(quotient).cast("double"))
        .otherwise(quotient)
    )
