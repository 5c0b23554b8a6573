"""Jobs that enrich pending offerings with first-day and first-week returns.

``window_days`` is the number of calendar days after the listing date to include in the price window.
"""

from pyspark.sql import DataFrame, SparkSession

from firstbell.operators import populations, price_windows, returns
from firstbell.operators.price_windows import WINDOW_DAYS
from firstbell.plans import steps
from firstbell.schemas import RETURN_COLUMNS
from firstbell.sources.output import JobOutput
from firstbell.sources.tables import read_table, get_or_create_offerings_table


def _pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return populations.pending(read_table(spark, data_dir, "offerings"))


def pending_price_requests(
    spark: SparkSession, data_dir: str, *, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Build a price request (symbol, series and date range) for each offering that has no first-day gain yet."""
    return price_windows.build_price_requests(_pending(spark, data_dir), window_days)


def listing_window_prices(
    spark: SparkSession, data_dir: str, *, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each pending offering's prices for its listing day and, by default, the following 15 days."""
    return price_windows.get_window_prices(
        _pending(spark, data_dir), read_table(spark, data_dir, "prices"), window_days
    )


def listing_returns(
    spark: SparkSession, data_dir: str, *, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute returns for pending offerings from the price history, including the source series and dates."""
    return returns.listing_returns(
        _pending(spark, data_dir), read_table(spark, data_dir, "prices"), window_days
    )


def enrichment_coverage(
    spark: SparkSession, data_dir: str, *, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count offerings per year by enrichment outcome: finished, fillable, or the reason they cannot be filled."""
    offerings = read_table(spark, data_dir, "offerings")
    return returns.compute_return_coverage(
        offerings, read_table(spark, data_dir, "prices"), window_days
    )


def audit_stored_returns(
    spark: SparkSession, data_dir: str, *, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Check whether each labelled offering's stored first-day close still matches the price history."""
    labelled_df = populations.filter_labelled(read_table(spark, data_dir, "offerings"))
    return returns.audit_stored_closes(
        labelled_df, read_table(spark, data_dir, "prices"), window_days
    )


def enrich_listing_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Merge returns from the price history into the offerings table. Only changed rows are written."""
    output = JobOutput(spark, output_dir)
    table = get_or_create_offerings_table(output, data_dir)
    steps.backfill_returns_from_history(
        output, table, read_table(spark, data_dir, "prices"), window_days
    )
    return table.read().select(
        "issue_seq", "symbol", "listing_date", "issue_price", *RETURN_COLUMNS
    )
