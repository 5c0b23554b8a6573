"""Numeric parsing and null-safe arithmetic."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    isnan,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

_UNSIGNED = r"\d+(?:\.\d+)?"
_SIGNED = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"(?:[eE][+-]?\d++)?"


def strip_commas(text: Column) -> Column:
    """Remove digit group separators, in either Indian (12,34,567) or Western style."""
    return replace(text, lit(","))


def _extract_numeric_text(text: Column) -> Column:
    """Return the string if it is entirely numeric, else null. A plain cast would also accept 'nan', 'inf' and '5d'."""
    return when(text.rlike(rf"^\s*+{_SIGNED}{_EXPONENT}\s*+\z"), text)


def decimal_number(text: Column) -> Column:
    """Parse the entire string as a double, allowing a sign, an exponent and surrounding whitespace."""
    return _extract_numeric_text(text).try_cast("double")


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse the entire string as an integer, accepting '2021.0'. Returns null for fractional values or on overflow."""
    number = _extract_numeric_text(text).try_cast("decimal(38,18)")
    return when(number % 1 == 0, number).try_cast(data_type)


def percent_number(text: Column) -> Column:
    """Parse a signed percentage such as '+1,044.20 %'."""
    cleaned = regexp_replace(text, r"(?U)[,%\s]+", "")
    return when(cleaned.rlike(rf"^{_SIGNED}\z"), cleaned).try_cast("double")


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(strip_commas(text), lit(pattern), 0)


def first_number(text: Column) -> Column:
    """Extract the first unsigned number from free text, e.g. 1250.5 from 'Rs. 1,250.50'."""
    return get(_matches(text, _UNSIGNED), 0).try_cast("double")


def last_number(text: Column) -> Column:
    """The last unsigned number in free text: 'Rs.95 to Rs.100' gives 100."""
    return try_element_at(_matches(text, _UNSIGNED), lit(-1)).try_cast("double")


def first_integer(text: Column) -> Column:
    """Extract the first sequence of digits from free text. Returns null if it overflows a bigint."""
    return get(_matches(text, r"\d+"), 0).try_cast("bigint")


def first_digit_run(text: Column) -> Column:
    """Parse the first sequence of digits or dots as a number.

    Exported models were trained on issue sizes parsed this way, so the dot in an abbreviation is included:
    'Rs.500' returns 0.5 and 'Rs. 750' returns null. Use :func:`first_number` to get the actual amount.
    """
    return decimal_number(get(_matches(text, r"[\d.]+"), 0))


def nan_to_null(col: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return when(~isnan(col), col)


def is_not_null_or_nan(col: Column) -> Column:
    """Check that a value is neither null nor NaN. The null check can be pushed down to a Parquet scan."""
    return col.isNotNull() & ~isnan(col)


def finite_or_null(col: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col) <= sys.float_info.max, col)


def clip(
    col: Column,
    low: Column | float = float("-inf"),
    high: Column | float = float("inf"),
) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(col < low, low).when(col > high, high).otherwise(col)


def bucketize(
    col: Column, boundaries: Sequence[float], *, cut_goes_below: bool
) -> Column:
    """Return the 1-based bucket index of a value for ascending ``boundaries``, using only comparisons."""
    bucket = when(col.isNull(), None)
    for bucket_index, boundary in enumerate(boundaries, start=1):
        bucket = bucket.when(
            col <= boundary if cut_goes_below else col < boundary, bucket_index
        )
    return bucket.otherwise(len(boundaries) + 1)
