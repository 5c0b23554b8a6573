"""Compute the headline metrics of the analysis and format them for the summary report."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, struct, when

from firstbell.functions.market import MAINBOARD, SME_BOARD, listing_board
from firstbell.operators.gains import build_gain_aggregates
from firstbell.operators.quantiles import aggregate_with_quantiles


def _top_listing_aggregates(prefix: str, sort_key: Column) -> dict[str, Column]:
    """Build aggregates for the company, year and gain at the lowest ``sort_key``. Ties go to the earlier offering."""
    ordering = when(sort_key.isNotNull(), struct(sort_key, "issue_seq"))
    listing = min_by(struct("company_name", "ipo_year", "day_gain"), ordering)
    return {
        f"{prefix}_company": listing["company_name"],
        f"{prefix}_year": listing["ipo_year"],
        f"{prefix}_gain": listing["day_gain"],
    }


def _best_and_worst_aggregates() -> dict[str, Column]:
    return {
        **_top_listing_aggregates("best", -col("day_gain")),
        **_top_listing_aggregates("worst", col("day_gain")),
    }


def get_best_and_worst_listings(listed: DataFrame) -> DataFrame:
    """Return one row with the listings that have the highest and lowest first-day gain, using a single scan."""
    return aggregate_with_quantiles(listed, [], _best_and_worst_aggregates())


def compute_headline_metrics(
    equity: DataFrame, *, large: bool | None = None
) -> DataFrame:
    """Summarize the equity offerings in a single row. Gain metrics cover only the offerings that have listed."""
    gain = col("day_gain")
    mainboard_gain, sme_gain = (
        when(listing_board(col("security_type")) == board, gain)
        for board in (MAINBOARD, SME_BOARD)
    )
    aggregates = {
        "equity_count": count("*"),
        **build_gain_aggregates("listed_count"),
        "first_year": F.min("ipo_year"),
        "last_year": F.max("ipo_year"),
        **build_gain_aggregates("mean_gain", "median_gain", "hit_rate"),
        **_best_and_worst_aggregates(),
        "mainboard_count": count(mainboard_gain),
        "sme_count": count(sme_gain),
        "mainboard_mean_gain": avg(mainboard_gain),
        "sme_mean_gain": avg(sme_gain),
    }
    return aggregate_with_quantiles(equity, [], aggregates, large=large)


def _format_percent(value: float | None, number_format: str = ".2f") -> str | None:
    return None if value is None else f"{value:{number_format}}%"


def _format_listing(metrics: Row, prefix: str) -> str | None:
    company, year, gain = (
        metrics[f"{prefix}_{suffix}"] for suffix in ("company", "year", "gain")
    )
    if gain is None:
        return None
    return f"{company or 'unnamed'} ({year or 'year unknown'}) → {_format_percent(gain, '+.1f')}"


def format_summary_report(metrics: Row) -> dict[str, object]:
    """Format the row from :func:`compute_headline_metrics` for display. The keys are the report's published format."""
    return {
        "Total IPOs (Equity/SME)": metrics.equity_count,
        "IPOs with Listing Data": metrics.listed_count,
        "Years Covered": (
            None
            if metrics.first_year is None
            else f"{metrics.first_year} - {metrics.last_year}"
        ),
        "Overall Mean Listing Day Gain": _format_percent(metrics.mean_gain),
        "Overall Median Listing Day Gain": _format_percent(metrics.median_gain),
        "Hit Rate (% positive listing)": _format_percent(metrics.hit_rate, ".1f"),
        "Best IPO": _format_listing(metrics, "best"),
        "Worst IPO": _format_listing(metrics, "worst"),
        "Mainboard IPOs": metrics.mainboard_count,
        "SME IPOs": metrics.sme_count,
        "Mainboard Avg Gain": _format_percent(metrics.mainboard_mean_gain),
        "SME Avg Gain": _format_percent(metrics.sme_mean_gain),
    }
