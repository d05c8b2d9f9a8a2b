"""Validation helpers and statistics for doubles that may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    isnan,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

# A population standard deviation below this is treated as floating-point noise.
STDDEV_TOLERANCE = 1e-9


def is_finite(*values: Column) -> Column:
    """Check whether all values are non-null and finite. Never returns null."""
    all_finite = lit(True)
    for value in values:
        all_finite &= value.isNotNull() & (value > -math.inf) & (value < math.inf)
    return all_finite


def is_missing(value: Column) -> Column:
    """Check whether the value is null or NaN. Never returns null."""
    return value.isNull() | isnan(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def normalise_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0 so that equal numbers produce equal keys."""
    return value + 0.0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to `[low, high]`. Null maps to `low` and NaN maps to `high`."""
    return least(greatest(value, lit(low)), lit(high))


def has_variance(value: Column) -> Column:
    """Aggregate: check whether the values vary by more than floating-point noise."""
    return stddev_pop(value) >= STDDEV_TOLERANCE


def pearson(a: Column, b: Column) -> Column:
    """Aggregate: compute Pearson correlation over non-null pairs; null if either is constant."""
    a, b = when(b.isNotNull(), a), when(a.isNotNull(), b)
    correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return when(has_variance(a) & has_variance(b), clamp(correlation, -1.0, 1.0))
