"""Partitioning and partition pruning helpers, so that each batch reads only the partitions it affects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, month, pmod, when, year

IDS_PER_RANGE = 1 << 24
NUM_SYMBOL_BUCKETS = 32


def get_month_partition(date_col: Column | str) -> Column:
    """Return the month as a yyyyMM integer, e.g. 202402."""
    return 100 * year(date_col) + month(date_col)


def get_half_year_partition(date_col: Column | str) -> Column:
    """Return the half-year's first month as yyyyMM, for tables with one row per offering rather than per price."""
    return 100 * year(date_col) + when(month(date_col) < 7, 1).otherwise(7)


def get_range_partition(id_col: str) -> Column:
    """Return the range partition of a sequential ID. IDs within a batch are close together."""
    return floor(col(id_col) / IDS_PER_RANGE)


def get_symbol_bucket(symbol_col: str) -> Column:
    return pmod(F.hash(symbol_col), lit(NUM_SYMBOL_BUCKETS))


def build_partition_filter(df: DataFrame, partition_col: str) -> Column:
    """Build a literal IN predicate from the distinct non-null values of an integer partition column in ``df``."""
    values = (
        df.select(partition_col)
        .dropna()
        .distinct()
        .toArrow()[partition_col]
        .to_pylist()
    )
    return (
        expr(f"{partition_col} IN ({', '.join(map(str, values))})")
        if values
        else lit(False)
    )
