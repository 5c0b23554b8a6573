"""Expanding and rolling means of first-day gains in listing order. All functions expect listed offerings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from firstbell.operators.ordering import with_rolling_mean, with_running_totals

LISTING_ORDER = ("listing_date", "issue_seq")


def _select_dated_listings(listed_df: DataFrame) -> DataFrame:
    return listed_df.filter(col("listing_date").isNotNull()).select(
        "issue_seq", "listing_date", "day_gain"
    )


def compute_expanding_mean(listed_df: DataFrame) -> DataFrame:
    """Compute each listing's chronological row number and the mean gain of all listings up to and including it."""
    sum_exprs = {"row_no": lit(1), "gain_sum": col("day_gain")}
    running_totals = with_running_totals(
        _select_dated_listings(listed_df), LISTING_ORDER, sum_exprs
    )
    mean = (col("gain_sum") / col("row_no")).alias("expanding_mean")
    return running_totals.select(
        "issue_seq", "row_no", "listing_date", "day_gain", mean
    )


def compute_rolling_mean(
    listed_df: DataFrame, window_size: int = 20, min_rows: int = 5
) -> DataFrame:
    """Compute the rolling mean gain over the last ``window_size`` listings, requiring at least ``min_rows``."""
    return with_rolling_mean(
        _select_dated_listings(listed_df),
        LISTING_ORDER,
        "day_gain",
        name="rolling_mean",
        size=window_size,
        min_rows=min_rows,
    )
