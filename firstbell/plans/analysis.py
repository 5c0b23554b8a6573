"""Jobs that analyse first-day gains. Each returns the data for one chart; :func:`analysis_report` writes the report.

The report uses ``known`` to pass precomputed results, shared by several charts, to a job's operator.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firstbell.concurrency import run_concurrently
from firstbell.operators import (
    distributions,
    gains,
    headline,
    populations,
    price_paths,
    relationships,
    trends,
)
from firstbell.operators.joins import materialize
from firstbell.operators.price_windows import WINDOW_DAYS
from firstbell.operators.quantiles import is_large
from firstbell.scratch import scratch_folder
from firstbell.sources.output import JobOutput
from firstbell.sources.tables import read_table


def _read_equity_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    return populations.filter_equity(read_table(spark, data_dir, "offerings"))


def _read_listed_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    return populations.filter_listed(read_table(spark, data_dir, "offerings"))


def yearly_summary(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Summarize listings by year: count, hit rate, and mean, median, best and worst gain."""
    return gains.yearly_summary(_read_listed_offerings(spark, data_dir), **known)


def gain_by_year(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Compute the mean and median first-day gain per year."""
    return gains.yearly_summary(
        _read_listed_offerings(spark, data_dir),
        "listed_count",
        "mean_gain",
        "median_gain",
        **known
    )


def hit_rate_by_year(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Compute the percentage of listings per year that closed their first day above the issue price."""
    return gains.yearly_summary(
        _read_listed_offerings(spark, data_dir), "listed_count", "hit_rate", **known
    )


def gain_overview(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Summarize the first-day gains of all listings in a single row."""
    return gains.summarize_overall(_read_listed_offerings(spark, data_dir), **known)


def gain_by_period(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Summarize first-day gains per year and overall, including the percentage of losses."""
    return gains.summarize_by_period(_read_listed_offerings(spark, data_dir), **known)


def volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equity offerings per year, whether listed or not."""
    return gains.volume_by_year(_read_equity_offerings(spark, data_dir))


def gain_histogram_clipped(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Compute a 60-bin histogram of first-day gains, clipped to between -100 and 300 percent."""
    return distributions.compute_clipped_histogram(
        _read_listed_offerings(spark, data_dir), **known
    )


def gain_histogram_zoomed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of the first-day gains between -50 and 150 percent."""
    return distributions.compute_zoomed_histogram(
        _read_listed_offerings(spark, data_dir)
    )


def gain_box_by_year(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Compute yearly box plot statistics for the first-day gains between -100 and 200 percent."""
    return distributions.compute_box_plots_by_year(
        _read_listed_offerings(spark, data_dir), **known
    )


def gain_outliers_by_year(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Return the offerings that fall outside the whiskers of their year's box plot."""
    return distributions.find_outliers_by_year(
        _read_listed_offerings(spark, data_dir), **known
    )


def approx_gain_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of first-day gain per year in a single scan."""
    return distributions.estimate_quartiles_by_year(
        _read_listed_offerings(spark, data_dir)
    )


def security_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count and average first-day gain per security type."""
    return gains.summarize_by_security_type(_read_listed_offerings(spark, data_dir))


def board_comparison(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Compare the gains and hit rates of mainboard and SME listings."""
    return gains.summarize_by_board(_read_listed_offerings(spark, data_dir), **known)


def board_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispersion and downside risk of gains per board."""
    return gains.compute_tail_risk_by_board(_read_listed_offerings(spark, data_dir))


def subscription_by_year(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Compute the median subscription multiple per year and investor class."""
    return relationships.summarize_subscription_by_year(
        _read_listed_offerings(spark, data_dir), **known
    )


def gain_by_demand_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gains by decile of total subscription."""
    return relationships.summarize_gain_by_demand(
        _read_listed_offerings(spark, data_dir)
    )


def price_bucket_stats(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Summarize first-day gains across seven issue price buckets."""
    return gains.summarize_by_price_bucket(
        _read_listed_offerings(spark, data_dir), **known
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 21 pairwise correlations among issue price, four subscription metrics and two gain metrics."""
    return relationships.compute_correlations(_read_listed_offerings(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Compute the listing count and median gain by the calendar month in which offerings opened."""
    return gains.summarize_by_month(_read_listed_offerings(spark, data_dir), **known)


def subscription_gain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of total and retail subscription against first-day gain."""
    return relationships.get_subscription_scatter_points(
        _read_listed_offerings(spark, data_dir)
    )


def day_week_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of first-day gain against first-week gain."""
    return relationships.get_day_week_scatter_points(
        _read_listed_offerings(spark, data_dir)
    )


def hold_week_or_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gains from selling on listing day and selling a week later, by year."""
    return relationships.compare_week_and_day_gains(
        _read_listed_offerings(spark, data_dir)
    )


def expanding_mean_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expanding mean of first-day gain in listing order."""
    return trends.compute_expanding_mean(_read_listed_offerings(spark, data_dir))


def rolling_mean_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean of first-day gain over the last 20 listings, as a measure of market sentiment."""
    return trends.compute_rolling_mean(_read_listed_offerings(spark, data_dir))


def post_listing_price_path(
    spark: SparkSession, data_dir: str, *, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each board's price path by trading day, to show whether prices stabilize on the first day."""
    return price_paths.compute_price_paths_by_board(
        _read_equity_offerings(spark, data_dir),
        read_table(spark, data_dir, "prices"),
        window_days,
    )


def best_and_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings with the highest and lowest first-day gain."""
    return headline.get_best_and_worst_listings(_read_listed_offerings(spark, data_dir))


def top_bottom_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 and bottom 20 listings by first-day gain."""
    return gains.get_top_and_bottom_listings(_read_listed_offerings(spark, data_dir))


def top_registrars(spark: SparkSession, data_dir: str, **known) -> DataFrame:
    """Summarize gains for the eight registrars with the most listings."""
    return gains.summarize_top_registrars(
        _read_listed_offerings(spark, data_dir), **known
    )


# Maps each chart job to the shared results it reuses. gain_by_period is written separately.
_CHART_DEPENDENCIES = {
    yearly_summary: ["periods"],
    gain_overview: ["periods"],
    expanding_mean_gain: [],
    rolling_mean_gain: [],
    metric_correlations: [],
    top_registrars: ["large"],
    gain_box_by_year: ["quartiles"],
    gain_outliers_by_year: ["quartiles"],
    gain_histogram_clipped: ["large"],
    gain_histogram_zoomed: [],
    volume_by_year: [],
    gain_by_year: ["periods"],
    hit_rate_by_year: ["periods"],
    subscription_gain_points: [],
    day_week_points: [],
    top_bottom_gains: [],
    security_type_stats: [],
    subscription_by_year: ["large"],
    price_bucket_stats: ["large"],
    monthly_seasonality: ["large"],
    board_comparison: ["large"],
}

_CHART_COLUMNS = (
    "issue_seq",
    "symbol",
    "company_name",
    "security_type",
    "ipo_year",
    "start_date",
    "listing_date",
    "registrar",
    *relationships.METRICS,
)


def _compute_shared_results(spark: SparkSession, data_dir: str) -> dict:
    """Compute the results shared by charts. Both tables have one row per year, so periods are coalesced to one file."""
    listed_df = _read_listed_offerings(spark, data_dir)
    large = is_large(listed_df)
    periods, quartiles = run_concurrently(
        spark,
        [
            lambda: materialize(gain_by_period(spark, data_dir, large=large)),
            lambda: materialize(
                distributions.compute_box_plot_quartiles(listed_df, large=large)
            ),
        ],
    )
    return {"large": large, "periods": periods.coalesce(1), "quartiles": quartiles}


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the chart tables under ``charts`` and the summary as JSON, and return the summary metrics.

    The offerings are read once into a column-pruned snapshot that all charts share, so the charts stay consistent
    even if the table is updated concurrently. The snapshot's size check, per-period metrics and quartiles are each
    computed once and reused by the charts that need them.
    """
    output = JobOutput(spark, output_dir)

    def write_table(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(output.chart_folder(name).path)

    def write_chart(
        chart_job: Callable[..., DataFrame], source_dir: str, shared_results: dict
    ) -> None:
        write_table(
            chart_job.__name__,
            chart_job(
                spark,
                source_dir,
                **{
                    name: shared_results[name]
                    for name in _CHART_DEPENDENCIES[chart_job]
                }
            ),
        )

    with scratch_folder(spark) as snapshot:
        _read_equity_offerings(spark, data_dir).select(*_CHART_COLUMNS).write.parquet(
            (snapshot / "offerings.parquet").path
        )
        shared_results = _compute_shared_results(spark, snapshot.path)
        summary_df, *_ = run_concurrently(
            spark,
            [
                lambda: materialize(
                    headline.compute_headline_metrics(
                        _read_equity_offerings(spark, snapshot.path),
                        large=shared_results["large"],
                    )
                ),
                lambda: write_table(gain_by_period.__name__, shared_results["periods"]),
                *(
                    partial(write_chart, chart_job, snapshot.path, shared_results)
                    for chart_job in _CHART_DEPENDENCIES
                ),
            ],
        )
    output.report_figures("summary", headline.format_summary_report(summary_df.first()))
    return summary_df
