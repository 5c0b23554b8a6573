"""Aggregate expressions with fixed-size buffers, which allow map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    covar_pop,
    lit,
    min_by,
    percentile_approx,
    split,
    stddev_pop,
    try_divide,
    when,
)


def percent_where(condition: Column) -> Column:
    """Return the percentage (0 to 100) of rows where ``condition`` is true, ignoring rows where it is null."""
    return try_divide(count_if(condition) * 100.0, count(condition))


def first_non_null(value: Column, order_by: Column) -> Column:
    """Return the first non-null value when sorted by ``order_by``."""
    return min_by(value, when(value.isNotNull(), order_by))


def has_variation(col: Column) -> Column:
    """Check whether the group has at least two distinct values.

    Testing the standard deviation against zero would be unreliable because of floating-point error.
    """
    return F.min(col) < F.max(col)


def safe_corr(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over rows without nulls.

    Returns null if either column is constant, where ``corr`` would raise.
    """
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variation(x) & has_variation(y), coefficient)


def approx_quantiles(
    col: Column, probabilities: Sequence[float], accuracy: int
) -> Column:
    """Compute ``percentile_approx`` for hundreds of probabilities, passed as one literal to avoid a JVM call each."""
    probability_array = split(lit(",".join(map(str, probabilities))), ",").cast(
        "array<double>"
    )
    return percentile_approx(col, probability_array, accuracy)
