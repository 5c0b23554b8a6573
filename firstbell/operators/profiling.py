"""Data-quality profiles of the offerings table and of the price history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    year,
)

from firstbell.functions.numbers import (
    first_digit_run,
    first_number,
    is_not_null_or_nan,
)
from firstbell.functions.text import registrar_name
from firstbell.operators.rows import coalesce_for_sketches, nans_to_nulls

# 2^14 HyperLogLog registers give a standard error of 0.8% using 8 KB per group.
DISTINCT_SKETCH_BITS = 14


def compute_completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with the count of values that are neither null nor NaN."""

    def build_count_struct(name: str) -> Column:
        return struct(lit(name).alias("column_name"), count(name).alias("filled_count"))

    counts_df = nans_to_nulls(df).agg(
        array(*map(build_count_struct, columns)).alias("columns"),
        count("*").alias("row_count"),
    )
    return counts_df.select(inline("columns"), "row_count")


def count_registrar_spellings(offerings: DataFrame) -> DataFrame:
    """Return each raw registrar spelling with its normalized name and offering count."""
    by_spelling = offerings.filter(col("registrar").isNotNull()).groupBy("registrar")
    return by_spelling.agg(
        registrar_name(col("registrar")).alias("registrar_name"),
        count("*").alias("offering_count"),
    )


def compare_parsed_issue_sizes(offerings: DataFrame) -> DataFrame:
    """Return the issue size as parsed for the models, alongside the first complete number in the raw text."""
    issue_size_text = col("issue_size")
    return offerings.select(
        "issue_seq",
        first_digit_run(issue_size_text).alias("issue_size_number"),
        first_number(issue_size_text).alias("first_number"),
    )


def compute_price_coverage(prices: DataFrame) -> DataFrame:
    """Count records, populated closes and approximate distinct symbols per year and series, shuffling only sketches."""
    # The HLL sketch ignores empty strings, so hash the symbols first.
    symbol_hash = when(col("symbol").isNotNull(), xxhash64("symbol"))
    return (
        coalesce_for_sketches(
            prices.filter(col("trade_date").isNotNull() & col("series").isNotNull())
        )
        .groupBy(year("trade_date").alias("trade_year"), "series")
        .agg(
            count("*").alias("record_count"),
            count_if(is_not_null_or_nan(col("close_price"))).alias("filled_count"),
            hll_sketch_estimate(
                hll_sketch_agg(symbol_hash, DISTINCT_SKETCH_BITS)
            ).alias("symbol_estimate"),
        )
    )
