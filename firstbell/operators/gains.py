"""Aggregate first-day gains of listed offerings, overall and by year, type, board, price, month and registrar.

Unless noted otherwise, functions take the output of :func:`firstbell.operators.populations.filter_listed`.
Results are not rounded. To avoid repeated work when building several tables from the same input, callers can pass
``large``, as in :func:`~.quantiles.aggregate_with_quantiles`, and ``periods``, the precomputed result of
:func:`summarize_by_period`.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    element_at,
    lit,
    make_date,
    monthname,
    stddev_samp,
    substring,
    when,
)

from firstbell.functions.aggregates import percent_where
from firstbell.functions.market import listing_board
from firstbell.functions.numbers import bucketize
from firstbell.functions.text import registrar_name
from firstbell.operators.joins import join_group_stats
from firstbell.operators.ordering import get_top_n
from firstbell.operators.populations import filter_known_year
from firstbell.operators.quantiles import Quantile, median_of, aggregate_with_quantiles

PRICE_BUCKET_EDGES = (50, 100, 200, 500, 1000, 2500)
SHORT_NAME_LENGTH = 20
ALL_YEARS = "all"


def build_gain_aggregates(*names: str) -> dict[str, Column | Quantile]:
    """Build the named ``day_gain`` aggregates (default: all six) for :func:`~.quantiles.aggregate_with_quantiles`."""
    gain = col("day_gain")
    aggregates = {
        "listed_count": F.count(gain),
        "mean_gain": avg(gain),
        "median_gain": median_of("day_gain"),
        "hit_rate": percent_where(gain > 0),
        "best_gain": F.max(gain),
        "worst_gain": F.min(gain),
    }
    return {name: aggregates[name] for name in names or aggregates}


def yearly_summary(
    listed: DataFrame, *metrics: str, periods: DataFrame | None = None
) -> DataFrame:
    """Compute the given metrics per year; by default count, mean, median, hit rate, and best and worst gain."""
    if periods is None:
        return aggregate_with_quantiles(
            filter_known_year(listed), ["ipo_year"], build_gain_aggregates(*metrics)
        )
    yearly_df = periods.filter(col("period") != ALL_YEARS)
    return yearly_df.select(
        col("period").cast("int").alias("ipo_year"), *build_gain_aggregates(*metrics)
    )


def summarize_overall(
    listed: DataFrame, *, periods: DataFrame | None = None
) -> DataFrame:
    """Summarize all listings in a single row. A gain of exactly zero is neither positive nor negative."""
    gain = col("day_gain")
    aggregates = {
        **build_gain_aggregates("listed_count", "mean_gain", "median_gain"),
        "positive_pct": percent_where(gain > 0),
        "negative_pct": percent_where(gain < 0),
        "max_gain": F.max(gain),
        "min_gain": F.min(gain),
    }
    if periods is None:
        return aggregate_with_quantiles(listed, [], aggregates)
    renames = {
        "hit_rate": "positive_pct",
        "best_gain": "max_gain",
        "worst_gain": "min_gain",
    }
    return (
        periods.filter(col("period") == ALL_YEARS)
        .withColumnsRenamed(renames)
        .select(*aggregates)
    )


def summarize_by_period(listed: DataFrame, *, large: bool | None = None) -> DataFrame:
    """Compute the standard metrics and loss percentage per ``period``: a year as a string, or 'all' for the total."""
    aggregates = {
        **build_gain_aggregates("listed_count", "mean_gain", "median_gain", "hit_rate"),
        "negative_pct": percent_where(col("day_gain") < 0),
        **build_gain_aggregates("best_gain", "worst_gain"),
    }
    dated_df = filter_known_year(listed).withColumn(
        "period", col("ipo_year").cast("string")
    )
    yearly_df = aggregate_with_quantiles(dated_df, ["period"], aggregates, large=large)
    return yearly_df.unionByName(
        aggregate_with_quantiles(listed, [], aggregates, large=large).withColumn(
            "period", lit(ALL_YEARS)
        )
    )


def volume_by_year(equity: DataFrame) -> DataFrame:
    """Count the equity offerings per year, with or without returns."""
    return (
        filter_known_year(equity)
        .groupBy("ipo_year")
        .agg(F.count("*").alias("offering_count"))
    )


def summarize_by_security_type(listed: DataFrame) -> DataFrame:
    """Compute the listing count and mean gain per security type."""
    return aggregate_with_quantiles(
        listed, ["security_type"], build_gain_aggregates("listed_count", "mean_gain")
    )


def _with_board(listed: DataFrame) -> DataFrame:
    return listed.withColumn("board", listing_board(col("security_type")))


def summarize_by_board(listed: DataFrame, *, large: bool | None = None) -> DataFrame:
    """Summarize gains per listing board (mainboard or SME)."""
    aggregates = build_gain_aggregates(
        "listed_count", "mean_gain", "median_gain", "hit_rate"
    )
    return aggregate_with_quantiles(
        _with_board(listed), ["board"], aggregates, large=large
    )


def compute_tail_risk_by_board(listed: DataFrame) -> DataFrame:
    """Compute the standard deviation, tail percentiles, mean loss and extremes of each board's gains."""
    gain = col("day_gain")
    aggregates = {
        **build_gain_aggregates("listed_count"),
        "stddev_gain": stddev_samp(gain),
        **{
            f"p{percentile:02d}": Quantile("day_gain", percentile / 100)
            for percentile in (1, 5, 95, 99)
        },
        "mean_loss": avg(when(gain < 0, gain)),
        **build_gain_aggregates("worst_gain", "best_gain"),
    }
    return aggregate_with_quantiles(_with_board(listed), ["board"], aggregates)


def summarize_by_price_bucket(
    listed: DataFrame,
    edges: Sequence[float] = PRICE_BUCKET_EDGES,
    *,
    large: bool | None = None,
) -> DataFrame:
    """Summarize gains per issue price bucket. Buckets include their upper edge; non-positive prices are excluded."""
    labels = [f"₹{low}-{high}" for low, high in pairwise((0, *edges))] + [
        f"₹{edges[-1]}+"
    ]
    price = col("issue_price")
    bucketed_df = listed.filter(price > 0).withColumn(
        "bucket_no", bucketize(price, edges, cut_goes_below=True)
    )
    aggregates = build_gain_aggregates("listed_count", "mean_gain", "median_gain")
    label = element_at(lit(labels), col("bucket_no")).alias("bucket_label")
    return aggregate_with_quantiles(
        bucketed_df, ["bucket_no"], aggregates, large=large
    ).select("bucket_no", label, *aggregates)


def summarize_by_month(listed: DataFrame, *, large: bool | None = None) -> DataFrame:
    """Compute the listing count and median gain per opening month. Months with no listings are filled with zeros."""
    dated_df = listed.filter(col("start_date").isNotNull()).withColumn(
        "ipo_month", F.month("start_date")
    )
    stats_df = aggregate_with_quantiles(
        dated_df,
        ["ipo_month"],
        build_gain_aggregates("listed_count", "median_gain"),
        large=large,
    )
    month = col("id").cast("int")
    months_df = listed.sparkSession.range(1, 13, numPartitions=1).select(
        month.alias("ipo_month"),
        monthname(make_date(lit(2000), month, lit(1))).alias("month_name"),
    )
    return months_df.join(stats_df, "ipo_month", "left").fillna(0)


def summarize_top_registrars(
    listed: DataFrame, count: int = 8, *, large: bool | None = None
) -> DataFrame:
    """Summarize gains for the registrars with the most listings. Ranking first avoids computing the other medians."""
    gains_df = listed.filter(col("registrar").isNotNull()).select(
        registrar_name(col("registrar")).alias("registrar_name"), "day_gain"
    )
    top_df = get_top_n(
        gains_df.groupBy("registrar_name").count(),
        [-col("count"), "registrar_name"],
        count,
    )
    aggregates = build_gain_aggregates(
        "listed_count", "mean_gain", "median_gain", "hit_rate"
    )
    stats_df = aggregate_with_quantiles(
        join_group_stats(gains_df, top_df, ["registrar_name"]),
        ["registrar_name", "place"],
        aggregates,
        large=large,
    )
    short_name = substring("registrar_name", 1, SHORT_NAME_LENGTH).alias("short_name")
    return stats_df.select("registrar_name", "place", short_name, *aggregates)


def get_top_and_bottom_listings(listed: DataFrame, count: int = 20) -> DataFrame:
    """Return the top and bottom ``count`` listings by gain. Ties go to the earlier offering."""
    gains_df = listed.select(
        "issue_seq", "symbol", "company_name", "ipo_year", "day_gain"
    )
    top_df = get_top_n(gains_df, [-col("day_gain"), "issue_seq"], count).select(
        lit("top").alias("side"), "*"
    )
    bottom_df = get_top_n(gains_df, ["day_gain", "issue_seq"], count).select(
        lit("bottom").alias("side"), "*"
    )
    return top_df.unionByName(bottom_df)
