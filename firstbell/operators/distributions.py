"""Distribution of first-day gains: histograms, box plots and outliers. Functions take the listed offerings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from firstbell.functions.numbers import bucketize, clip
from firstbell.operators.joins import join_group_stats
from firstbell.operators.populations import filter_known_year
from firstbell.operators.quantiles import Quantile, median_of, aggregate_with_quantiles
from firstbell.operators.rows import coalesce_for_sketches

CLIPPED_RANGE = (-100.0, 300.0)
ZOOMED_RANGE = (-50.0, 150.0)
BOX_RANGE = (-100.0, 200.0)

# The outlier fences are this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

QUARTILES = {"q1": 0.25, "median_gain": 0.5, "q3": 0.75}


def compute_histogram(gains: DataFrame, bins: int) -> DataFrame:
    """Count ``day_gain`` values in equal-width bins between their minimum and maximum, including empty bins.

    Values are compared with the same edges that are returned, so floating-point error cannot put one in an
    adjacent bin. The last bin includes its upper edge. The result is empty if there are no values.
    """
    spark = gains.sparkSession
    schema = "bin_no int, bin_low double, bin_high double"
    low, high = gains.agg(F.min("day_gain"), F.max("day_gain")).first()
    if low is None:
        return spark.createDataFrame([], f"{schema}, gain_count bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + i * ((high - low) / bins) for i in range(bins)] + [high]

    bin_no = col("id").cast("int")
    edge_array = lit(edges)
    bins_df = spark.range(1, bins + 1, numPartitions=1).select(
        bin_no.alias("bin_no"),
        edge_array[bin_no - 1].alias("bin_low"),
        edge_array[bin_no].alias("bin_high"),
    )
    gain_bin = bucketize(col("day_gain"), edges[1:-1], cut_goes_below=False)
    counts_df = gains.groupBy(gain_bin.alias("bin_no")).agg(
        count("*").alias("gain_count")
    )
    return bins_df.join(counts_df, "bin_no", "left").fillna({"gain_count": 0})


def compute_clipped_histogram(
    listed: DataFrame,
    bins: int = 60,
    limits: tuple[float, float] = CLIPPED_RANGE,
    *,
    large: bool | None = None,
) -> DataFrame:
    """Compute the histogram and median of all gains after clipping them to ``limits``."""
    clipped_df = listed.select(clip(col("day_gain"), *limits).alias("day_gain"))
    median_df = aggregate_with_quantiles(
        clipped_df, [], {"median_gain": median_of("day_gain")}, large=large
    )
    return join_group_stats(compute_histogram(clipped_df, bins), median_df, [])


def compute_zoomed_histogram(
    listed: DataFrame, bins: int = 40, limits: tuple[float, float] = ZOOMED_RANGE
) -> DataFrame:
    """Compute the histogram of only the gains within ``limits``."""
    return compute_histogram(listed.filter(col("day_gain").between(*limits)), bins)


def _filter_box_plot_range(listed: DataFrame, limits: tuple[float, float]) -> DataFrame:
    return filter_known_year(listed).filter(col("day_gain").between(*limits))


def compute_box_plot_quartiles(
    listed: DataFrame,
    limits: tuple[float, float] = BOX_RANGE,
    *,
    large: bool | None = None,
) -> DataFrame:
    """Compute yearly quartiles of the gains within ``limits``, reusable as ``quartiles`` for box plots and outliers."""
    aggregates = {
        name: Quantile("day_gain", fraction) for name, fraction in QUARTILES.items()
    }
    return aggregate_with_quantiles(
        _filter_box_plot_range(listed, limits), ["ipo_year"], aggregates, large=large
    )


def _with_box_plot_stats(
    listed: DataFrame, limits: tuple[float, float], quartiles: DataFrame | None
) -> DataFrame:
    """Return the gains within ``limits`` with their year's quartiles and ``side``, which is null for non-outliers."""
    if quartiles is None:
        quartiles = compute_box_plot_quartiles(listed, limits)
    gain = col("day_gain")
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    side = when(gain < col("q1") - fence_offset, "low").when(
        gain > col("q3") + fence_offset, "high"
    )
    return join_group_stats(
        _filter_box_plot_range(listed, limits), quartiles, ["ipo_year"]
    ).withColumn("side", side)


def compute_box_plots_by_year(
    listed: DataFrame,
    limits: tuple[float, float] = BOX_RANGE,
    *,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Compute box plot statistics per year. Whiskers end at the most extreme non-outlier, but never inside the box."""
    inlier = when(col("side").isNull(), col("day_gain"))
    stats_df = (
        _with_box_plot_stats(listed, limits, quartiles)
        .groupBy("ipo_year", *QUARTILES)
        .agg(
            count("*").alias("gain_count"),
            least(F.min(inlier), "q1").alias("whisker_low"),
            greatest(F.max(inlier), "q3").alias("whisker_high"),
            count("side").alias("outlier_count"),
        )
    )
    return stats_df.select(
        "ipo_year",
        "gain_count",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "outlier_count",
    )


def find_outliers_by_year(
    listed: DataFrame,
    limits: tuple[float, float] = BOX_RANGE,
    *,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Return the offerings whose gain is outside the IQR fences for their year."""
    outliers_df = _with_box_plot_stats(listed, limits, quartiles).filter(
        col("side").isNotNull()
    )
    return outliers_df.select("issue_seq", "ipo_year", "symbol", "day_gain", "side")


def estimate_quartiles_by_year(listed: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Approximate each year's quartiles in a single scan, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx("day_gain", list(QUARTILES.values()), accuracy)
    quartiles = (estimates[index].alias(name) for index, name in enumerate(QUARTILES))
    return (
        coalesce_for_sketches(filter_known_year(listed))
        .groupBy("ipo_year")
        .agg(count("*").alias("listed_count"), *quartiles)
    )
