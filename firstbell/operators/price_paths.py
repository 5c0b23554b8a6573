"""Price performance of new listings by trading day, indexed to each listing's first close."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    get,
    log1p,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from firstbell.functions.market import MAIN_SERIES, SME_SERIES, listing_board
from firstbell.functions.numbers import finite_or_null
from firstbell.operators.joins import (
    join_group_stats,
    lookup_join,
    maybe_among,
    materialize,
)
from firstbell.operators.ordering import with_running_totals
from firstbell.operators.price_windows import WINDOW_DAYS, with_first_day_record
from firstbell.scratch import checkpoint

_SECURITY_KEY = ("symbol", "series")
_PATH_POINT_KEY = ("board", "day_no")

# Approximate relative width of a log-scale bin (the ``band`` column). Affects performance only, never results.
_BIN_WIDTH = 0.02


def compute_price_paths_by_board(
    equity: DataFrame, prices: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the offering count and indexed price statistics (day 1 close = 100) per board and 1-based trading day.

    Each offering uses the series selected for its listing window. Only days with a finite, positive close count, and
    the latest such close is used. Offerings with the same symbol and listing date share one path, weighted by their
    count, so a frequent issuer's price history is not duplicated for each offering.
    """
    matched_df = with_first_day_record(equity, prices, window_days).filter(
        col("series").isNotNull()
    )
    by_listing = matched_df.groupBy(
        *_SECURITY_KEY,
        "listing_date",
        listing_board(col("security_type")).alias("board")
    )
    listings_df = checkpoint(by_listing.agg(F.count("*").alias("weight")))

    closes_since_listing = F.filter(
        "history", lambda day: day["trade_date"] >= col("listing_date")
    )["close_price"]
    paths_df = lookup_join(
        listings_df,
        _collect_price_histories(listings_df, prices),
        _SECURITY_KEY,
        "inner",
    ).withColumn("closes", closes_since_listing)
    daily_df = paths_df.select(
        "board", "weight", get("closes", 0).alias("first"), posexplode("closes")
    )
    indexed_df = daily_df.select(
        "board",
        (col("pos") + 1).alias("day_no"),
        (100 * col("col") / col("first")).alias("value"),
        "weight",
        when(col("col") > col("first"), col("weight")).otherwise(0).alias("better"),
    )
    return _compute_weighted_stats(indexed_df)


def _collect_price_histories(listings_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Collect each security's closes in date order, deduplicated to the latest valid close per day."""
    valid_df = prices.filter(
        col("series").isin(MAIN_SERIES, SME_SERIES)
        & (finite_or_null(col("close_price")) > 0)
    )
    by_day = maybe_among(valid_df, listings_df, _SECURITY_KEY).groupBy(
        *_SECURITY_KEY, "trade_date"
    )
    closes_df = by_day.agg(max_by("close_price", "price_seq").alias("close_price"))
    history = sort_array(collect_list(struct("trade_date", "close_price")))
    return closes_df.groupBy(*_SECURITY_KEY).agg(history.alias("history"))


def _compute_weighted_stats(indexed_df: DataFrame) -> DataFrame:
    """Compute weighted statistics, including the exact median, per board and trading day.

    The median is where the cumulative weight of the sorted values passes half of the total. Per-bin totals identify
    the bins where that happens, so only the values in those bins are shuffled and sorted.
    """
    weight = col("weight")
    count = col("offering_count")
    binned_df = checkpoint(indexed_df).withColumn(
        "band", floor(log1p("value") / _BIN_WIDTH)
    )
    totals_df = materialize(_aggregate_point_totals(binned_df))
    median_bins_df = join_group_stats(binned_df, totals_df, _PATH_POINT_KEY).filter(
        col("band").between(col("low_band"), col("high_band"))
    )
    value_weights_df = checkpoint(
        median_bins_df.groupBy(*_PATH_POINT_KEY, "value").agg(
            F.sum(weight).alias("weight")
        )
    )
    ranked_df = join_group_stats(
        with_running_totals(
            value_weights_df, ["value"], {"reached": weight}, _PATH_POINT_KEY
        ),
        totals_df,
        _PATH_POINT_KEY,
    )

    low, high = _median_rank_aggregates("value", col("weight_below") + col("reached"))
    stats_df = ranked_df.groupBy(
        *_PATH_POINT_KEY, count, "mean_value", "better_pct"
    ).agg(((low + high) / 2).alias("median_value"))
    return stats_df.select(
        *_PATH_POINT_KEY, count, "mean_value", "median_value", "better_pct"
    )


def _aggregate_point_totals(binned_df: DataFrame) -> DataFrame:
    """Compute each path point's non-median statistics, the bins of its two middle values and the weight below them."""
    weight = col("weight")
    count = col("offering_count")
    cumulative_weight = col("reached")
    sums = (F.sum(name).alias(name) for name in ("weight", "better"))
    bin_totals_df = binned_df.groupBy(*_PATH_POINT_KEY, "band").agg(
        *sums, F.sum(col("value") * weight).alias("value_sum")
    )
    # Window partitions stay small: the number of bins per point is bounded regardless of the offering count.
    point_window = Window.partitionBy(*_PATH_POINT_KEY)
    window_cols = {
        "offering_count": F.sum(weight).over(point_window),
        "reached": F.sum(weight).over(point_window.orderBy("band")),
    }
    low, high = _median_rank_aggregates("band", cumulative_weight)
    return (
        bin_totals_df.withColumns(window_cols)
        .groupBy(*_PATH_POINT_KEY, count)
        .agg(
            (F.sum("value_sum") / count).alias("mean_value"),
            (100 * F.sum("better") / count).alias("better_pct"),
            low.alias("low_band"),
            high.alias("high_band"),
            F.sum(when(cumulative_weight < count / 2, weight).otherwise(0)).alias(
                "weight_below"
            ),
        )
    )


def _median_rank_aggregates(name: str, reached: Column) -> tuple[Column, Column]:
    """Return aggregates for the smallest value of ``name`` whose cumulative weight ``reached`` covers each middle rank."""
    count = col("offering_count")
    return tuple(
        F.min(when(reached >= rank, col(name))) for rank in (count / 2, (count + 1) / 2)
    )
