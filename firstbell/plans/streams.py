"""Streaming jobs that process all available data in an input table and return the result.

When rerun with the same ``output_dir``, a job resumes from its checkpoint. If the table is a directory, the job also
picks up files added since the last run. Any other change to the table, or a change to a setting, causes the table to
be reprocessed from the start.
"""

from pyspark.sql import DataFrame, SparkSession

from firstbell.ml.onnx_scoring import load_latest_model
from firstbell.operators.price_windows import WINDOW_DAYS
from firstbell.operators.responses import MAX_ATTEMPTS
from firstbell.operators.staging import FIRST_YEAR
from firstbell.schemas import RETURN_COLUMNS
from firstbell.sources.output import JobOutput
from firstbell.sources.tables import read_table, get_or_create_offerings_table
from firstbell.streaming.aggregates import BidBook, PayloadHealth, YearlySummary
from firstbell.streaming.closes import LatestCloses, ListingReturns
from firstbell.streaming.inbox import run_incremental
from firstbell.streaming.responses import IssueDetailJoiner, ResumableEnrichment
from firstbell.streaming.scoring import OfferingScorer


def stream_payload_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count responses and retries per day, kind and status as they arrive."""
    output = JobOutput(spark, output_dir)
    return run_incremental(PayloadHealth(output), data_dir, "payloads", output)


def stream_resolve_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Incrementally join each recent issue to the best detail response received so far."""
    output = JobOutput(spark, output_dir)
    return run_incremental(
        IssueDetailJoiner(output, first_year, max_attempts),
        data_dir,
        "payloads",
        output,
    )


def stream_bid_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update demand per symbol and investor class as bids arrive."""
    output = JobOutput(spark, output_dir)
    return run_incremental(BidBook(output), data_dir, "bids_raw", output)


def stream_price_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest closing price per symbol, series and day. Rows missing any of these keys are quarantined."""
    output = JobOutput(spark, output_dir)
    return run_incremental(LatestCloses(output), data_dir, "prices", output)


def stream_listing_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Update the returns of pending offerings as daily closing prices arrive, possibly out of order."""
    output = JobOutput(spark, output_dir)
    job = ListingReturns(output, read_table(spark, data_dir, "offerings"), window_days)
    return run_incremental(job, data_dir, "prices", output)


def enrich_resumable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge returns into the stored offerings for each micro-batch of price responses. Resumes after any interruption."""
    output = JobOutput(spark, output_dir)
    job = ResumableEnrichment(output, get_or_create_offerings_table(output, data_dir))
    enriched = run_incremental(job, data_dir, "payloads", output)
    return enriched.select("issue_seq", "symbol", *RETURN_COLUMNS)


def stream_yearly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each year's count, mean gain, hit rate and min/max as offerings arrive."""
    output = JobOutput(spark, output_dir)
    return run_incremental(YearlySummary(output), data_dir, "offerings", output)


def stream_score_offerings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the latest exported model's prediction for each incoming offering that has not listed yet."""
    output = JobOutput(spark, output_dir)
    job = OfferingScorer(
        output, load_latest_model(read_table(spark, data_dir, "model_files"))
    )
    return run_incremental(job, data_dir, "offerings", output)
