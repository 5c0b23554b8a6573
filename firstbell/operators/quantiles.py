"""Exact quantiles for groups of any size, in bounded memory and without shuffling the rows.

Spark's exact ``percentile`` collects every distinct value of a group in one task, so it is only applied directly
to groups known to be small. For larger groups, a quantile sketch first finds a narrow bracket (a lower and upper
bound) guaranteed to contain the quantile. Clipping to that bracket preserves the ranks inside it and collapses all
other values onto the two bounds, so ``percentile`` returns the same result with a small aggregation buffer. Each
sketch pass narrows the bracket by a factor of 100: a group of 10^7 rows needs one pass, and 10^11 rows need three.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    first,
    floor,
    get,
    greatest,
    lit,
    percentile,
    raise_error,
    struct,
    when,
)

from firstbell.functions.aggregates import approx_quantiles
from firstbell.functions.numbers import clip
from firstbell.operators.joins import join_group_stats, materialize
from firstbell.operators.rows import coalesce_for_sketches, has_more_rows_than

MAX_VALUES_IN_MEMORY = 250_000

_GRID_STEPS = 500
_GRID_FRACTIONS = [step / _GRID_STEPS for step in range(_GRID_STEPS + 1)]
# The sketch's rank error is at most a quarter of a grid step; brackets allow a margin of one full step.
_SKETCH_ACCURACY = 4 * _GRID_STEPS
# A new bracket spans at most four steps, plus the sketch's error at either end.
_NARROWING_FACTOR = _GRID_STEPS // 5


class Quantile(NamedTuple):
    """The interpolated value at 0-based position ``fraction * (n - 1)`` among a column's n sorted non-null values."""

    column: str
    fraction: float

    def position(self) -> Column:
        """Return an aggregate for the quantile's position among the group's sorted values."""
        return self.fraction * (count(self.column) - 1)


def median_of(column: str) -> Quantile:
    return Quantile(column, 0.5)


def is_large(df: DataFrame, max_values: int = MAX_VALUES_IN_MEMORY) -> bool:
    """Return whether a group in ``df`` could be too large to collect in one task."""
    return has_more_rows_than(df, max_values)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column | Quantile],
    max_values: int = MAX_VALUES_IN_MEMORY,
    *,
    large: bool | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates, which may include exact quantiles of double columns.

    No task holds more than about ``max_values`` values per group and quantile. ``df`` must not contain NaN. It is
    scanned more than once, so checkpoint it first if it is expensive to compute. To skip one scan, pass ``large``:
    the result of :func:`is_large` for ``df``, or for any table that contains all of its values.
    """
    quantiles = {
        name: aggregate
        for name, aggregate in aggregates.items()
        if isinstance(aggregate, Quantile)
    }
    if quantiles and (is_large(df, max_values) if large is None else large):
        df = _with_brackets(df, keys, quantiles, max_values)
        quantile_exprs = {
            name: _exact_quantile_in_bracket(quantile, *_bracket_bounds(name))
            for name, quantile in quantiles.items()
        }
    else:
        quantile_exprs = {
            name: percentile(*quantile) for name, quantile in quantiles.items()
        }
    return df.groupBy(*keys).agg(
        *(
            aggregate.alias(name)
            for name, aggregate in {**aggregates, **quantile_exprs}.items()
        )
    )


def _bracket_bounds(name: str) -> tuple[Column, Column]:
    return col("_brackets")[name]["low"], col("_brackets")[name]["high"]


def _exact_quantile_in_bracket(quantile: Quantile, low: Column, high: Column) -> Column:
    """Return an aggregate for the exact quantile, which raises an error if the quantile is outside the bracket."""
    value = col(quantile.column)
    position = quantile.position()
    is_out_of_bounds = (count_if(value < low) > floor(position)) | (
        count_if(value <= high) <= ceil(position)
    )
    error = raise_error(
        f"the sketch of {quantile.column} missed its {quantile.fraction} quantile"
    )
    exact_quantile = percentile(clip(value, low, high), quantile.fraction)
    return when(exact_quantile.isNotNull() & is_out_of_bounds, error).otherwise(
        exact_quantile
    )


def _with_brackets(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    max_values: int,
) -> DataFrame:
    """Add each group's bracket for every quantile, narrowed until it holds at most about ``max_values`` values.

    The first sketch pass also computes the group sizes, which determine how many more passes are needed.
    """
    unbounded_bracket = struct(
        lit(float("-inf")).alias("low"), lit(float("inf")).alias("high")
    )
    narrowed_brackets = struct(
        *(
            _narrow_bracket(quantile, *_bracket_bounds(name)).alias(name)
            for name, quantile in quantiles.items()
        )
    )

    def run_sketch_pass(bracketed_df: DataFrame) -> DataFrame:
        grouped = coalesce_for_sketches(bracketed_df).groupBy(*keys)
        return materialize(
            grouped.agg(narrowed_brackets.alias("_brackets"), count("*").alias("_size"))
        )

    brackets_df = run_sketch_pass(
        df.withColumn(
            "_brackets", struct(*(unbounded_bracket.alias(name) for name in quantiles))
        )
    )
    remaining_values = (
        brackets_df.agg(F.max("_size")).first()[0] or 0
    ) / _NARROWING_FACTOR
    while remaining_values > max_values:
        brackets_df = run_sketch_pass(join_group_stats(df, brackets_df, keys))
        remaining_values /= _NARROWING_FACTOR
    return join_group_stats(df, brackets_df.drop("_size"), keys)


def _narrow_bracket(quantile: Quantile, low: Column, high: Column) -> Column:
    """Return an aggregate for a narrower bracket that contains the two values the quantile is interpolated between."""
    value = col(quantile.column)
    value_in_bracket = when((value > low) & (value < high), value)
    grid = approx_quantiles(value_in_bracket, _GRID_FRACTIONS, _SKETCH_ACCURACY)

    position = quantile.position() - count_if(value <= low)
    steps_per_value = _GRID_STEPS / greatest(count(value_in_bracket), lit(1))
    low_step = clip(floor((position - 1) * steps_per_value) - 1, -1, _GRID_STEPS).cast(
        "int"
    )
    high_step = clip(
        ceil((position + 2) * steps_per_value) + 1, 0, _GRID_STEPS + 1
    ).cast("int")
    return struct(
        coalesce(get(grid, low_step), first(low)).alias("low"),
        coalesce(get(grid, high_step), first(high)).alias("high"),
    )
