"""Relationships between demand, price, and first-day and first-week gains. All functions take the listed offerings."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, inline, lit, struct

from firstbell.functions.aggregates import safe_corr, percent_where
from firstbell.functions.numbers import clip
from firstbell.operators.gains import build_gain_aggregates
from firstbell.operators.ordering import with_row_number
from firstbell.operators.populations import filter_known_year
from firstbell.operators.quantiles import median_of, aggregate_with_quantiles

METRICS = (
    "issue_price",
    "qib_subscription",
    "nii_subscription",
    "rii_subscription",
    "total_subscription",
    "day_gain",
    "week_gain",
)

# Chart axis limits, which keep a few outliers from dominating the scale.
TOTAL_SUBSCRIPTION_CAP = 200.0
CLASS_SUBSCRIPTION_CAP = 100.0
DEMAND_GAIN_RANGE = (-100.0, 300.0)
DAY_WEEK_RANGE = (-100.0, 200.0)


def _filter_subscribed(listed: DataFrame) -> DataFrame:
    return listed.filter(col("total_subscription") > 0)


def _filter_known_week_gain(listed: DataFrame) -> DataFrame:
    return listed.filter(col("week_gain").isNotNull())


def compute_correlations(
    listed: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the Pearson correlation of each pair of metrics in a single scan, dropping rows that lack any metric."""

    def build_correlation_struct(first_metric: str, second_metric: str) -> Column:
        return struct(
            lit(second_metric).alias("metric_a"),
            lit(first_metric).alias("metric_b"),
            count("*").alias("row_count"),
            safe_corr(col(second_metric), col(first_metric)).alias("correlation"),
        )

    correlations = array(
        *(build_correlation_struct(*pair) for pair in combinations(metrics, 2))
    )
    return (
        listed.dropna(subset=list(metrics))
        .agg(correlations.alias("entries"))
        .select(inline("entries"))
    )


def summarize_subscription_by_year(
    listed: DataFrame, *, large: bool | None = None
) -> DataFrame:
    """Compute the median subscription per year and investor class. The cap applies to the median, not to its inputs."""
    medians = {
        f"{prefix}_median": median_of(f"{prefix}_subscription")
        for prefix in ("qib", "nii", "rii")
    }
    yearly_df = aggregate_with_quantiles(
        filter_known_year(_filter_subscribed(listed)),
        ["ipo_year"],
        medians,
        large=large,
    )
    return yearly_df.withColumns(
        {name: clip(col(name), high=CLASS_SUBSCRIPTION_CAP) for name in medians}
    )


def summarize_gain_by_demand(listed: DataFrame, groups: int = 10) -> DataFrame:
    """Summarize gains in equal-sized groups ordered by total subscription, breaking ties by ``issue_seq``.

    A few outliers can pull a correlation towards zero, but cannot hide a trend across these groups.
    """
    subscribed_df = _filter_subscribed(listed).select(
        "issue_seq", "total_subscription", "day_gain"
    )
    demand_group = expr(
        f"int((row_no - 1) * {groups} div {max(subscribed_df.count(), 1)}) + 1"
    )
    ranked_df = with_row_number(
        subscribed_df, ["total_subscription", "issue_seq"]
    ).withColumn("demand_group", demand_group)
    aggregates = {
        "least_subscription": F.min("total_subscription"),
        "most_subscription": F.max("total_subscription"),
        **build_gain_aggregates("listed_count", "mean_gain", "median_gain", "hit_rate"),
    }
    return aggregate_with_quantiles(ranked_df, ["demand_group"], aggregates)


def get_subscription_scatter_points(listed: DataFrame) -> DataFrame:
    """Return scatter points for two panels, total and retail subscription against first-day gain, in a single scan."""

    def build_point_struct(panel: str, column: str, cap: float) -> Column:
        return struct(
            lit(panel).alias("panel"), clip(col(column), high=cap).alias("subscription")
        )

    panels = array(
        build_point_struct("total", "total_subscription", TOTAL_SUBSCRIPTION_CAP),
        build_point_struct("retail", "rii_subscription", CLASS_SUBSCRIPTION_CAP),
    )
    points_df = (
        _filter_subscribed(listed)
        .select("*", inline(panels))
        .filter(col("subscription") > 0)
    )
    clipped_gain = clip(col("day_gain"), *DEMAND_GAIN_RANGE).alias("clipped_gain")
    return points_df.select(
        "panel", "issue_seq", "ipo_year", "subscription", clipped_gain
    )


def get_day_week_scatter_points(listed: DataFrame) -> DataFrame:
    """Return scatter points for first-day against first-week gain."""
    clipped_gains = (
        clip(col(name), *DAY_WEEK_RANGE).alias(f"clipped_{name}")
        for name in ("day_gain", "week_gain")
    )
    return _filter_known_week_gain(listed).select("issue_seq", *clipped_gains)


def compare_week_and_day_gains(listed: DataFrame) -> DataFrame:
    """Compare the gain from holding for the first week with the gain from selling on listing day, per year."""
    day_gain = col("day_gain")
    week_gain = col("week_gain")
    return (
        filter_known_year(_filter_known_week_gain(listed))
        .groupBy("ipo_year")
        .agg(
            count("*").alias("pair_count"),
            avg(day_gain).alias("mean_day_gain"),
            avg(week_gain).alias("mean_week_gain"),
            percent_where(week_gain > day_gain).alias("week_better_pct"),
            safe_corr(day_gain, week_gain).alias("correlation"),
        )
    )
