"""Generic DataFrame helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

MAX_SKETCH_TASKS = 10_000


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Catalyst inlines a regular column's expression into every filter on it, but does not inline generators.
    """
    return df.withColumn(name, explode(array(expr)))


def has_more_rows_than(df: DataFrame, threshold: int) -> bool:
    """Return whether the row count exceeds ``threshold``, scanning only as many partitions as needed."""
    return bool(df.select().offset(threshold).take(1))


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the number of sketch-building tasks without a shuffle. Inputs with fewer partitions are unchanged.

    Each task emits one sketch per group, and a single task then merges all the sketches for a group.
    """
    return df.coalesce(MAX_SKETCH_TASKS)
