"""Subsets of the offerings table used for analysis, training and enrichment.

* *equity*: shares, as opposed to debt and trust units.
* *listed*: equity with a first-day gain; the input to the analysis.
* *labelled*: any security type with a first-day gain; the input to the models.
* *pending*: any security type with a listing date and issue price but no first-day gain yet.

Each subset has a predicate and a filter function that returns its rows with NaN replaced by null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from firstbell.functions.market import EQUITY_TYPES
from firstbell.functions.numbers import is_not_null_or_nan
from firstbell.operators.rows import nans_to_nulls


def is_equity() -> Column:
    return col("security_type").isin(*EQUITY_TYPES)


def is_labelled() -> Column:
    return is_not_null_or_nan(col("day_gain"))


def is_listed() -> Column:
    return is_equity() & is_labelled()


def is_pending() -> Column:
    return (
        col("listing_date").isNotNull()
        & is_not_null_or_nan(col("issue_price"))
        & ~is_labelled()
    )


def filter_equity(offerings: DataFrame) -> DataFrame:
    return nans_to_nulls(offerings.filter(is_equity()))


def filter_labelled(offerings: DataFrame) -> DataFrame:
    return nans_to_nulls(offerings.filter(is_labelled()))


def filter_listed(offerings: DataFrame) -> DataFrame:
    return nans_to_nulls(offerings.filter(is_listed()))


def pending(offerings: DataFrame) -> DataFrame:
    return nans_to_nulls(offerings.filter(is_pending()))


def filter_known_year(offerings: DataFrame) -> DataFrame:
    """Return offerings with a non-null ``ipo_year``; yearly tables exclude the rest."""
    return offerings.filter(col("ipo_year").isNotNull())


def count_populations(offerings: DataFrame) -> DataFrame:
    """Count rows and distinct symbols for the full table and each population, in a single scan."""
    predicates = {
        "all": lit(True),
        "equity": is_equity(),
        "listed": is_listed(),
        "labelled": is_labelled(),
        "pending": is_pending(),
    }
    symbol_counts_df = offerings.groupBy("symbol").agg(
        *(count_if(predicate).alias(name) for name, predicate in predicates.items())
    )

    def build_counts_struct(name: str) -> Column:
        return struct(
            lit(name).alias("population"),
            coalesce(F.sum(name), lit(0)).alias("row_count"),
            count_if((col(name) > 0) & col("symbol").isNotNull()).alias("symbol_count"),
        )

    return symbol_counts_df.agg(
        array(*map(build_counts_struct, predicates)).alias("sizes")
    ).select(inline("sizes"))
