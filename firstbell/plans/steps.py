"""Staging, upsert and backfill steps shared by several jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from firstbell.concurrency import run_concurrently
from firstbell.operators import merging, populations, responses, returns, staging
from firstbell.operators.responses import KIND_PRICES
from firstbell.scratch import checkpoint
from firstbell.sources.output import JobOutput
from firstbell.sources.stored_table import StoredTable


def stage_issues(
    output: JobOutput,
    payloads: DataFrame,
    validated: DataFrame,
    matched_issues: DataFrame,
) -> DataFrame:
    """Write ``issues_raw``, quarantine failed responses and report issues without details."""
    staged, *_ = run_concurrently(
        output.spark,
        [
            lambda: output.stage(
                "issues_raw", staging.build_staged_issues(matched_issues, validated)
            ),
            lambda: output.quarantine("responses").replace(
                responses.filter_failed(validated)
            ),
            lambda: output.report(
                "unresolved_issues",
                staging.get_unresolved_issues(matched_issues, payloads),
            ),
        ],
    )
    return staged


def stage_bids(
    output: JobOutput, validated: DataFrame, matched_issues: DataFrame
) -> DataFrame:
    """Write ``bids_raw``."""
    return output.stage(
        "bids_raw",
        staging.assign_bid_sequence(
            staging.build_staged_bids(matched_issues, validated)
        ),
    )


def upsert_batch(
    output: JobOutput, offerings: StoredTable, batch: DataFrame
) -> DataFrame:
    """Upsert merged rows into the offerings table and return the changes. Rows without a match key are quarantined."""
    batch = checkpoint(batch)
    changes = checkpoint(merging.compute_upsert_changes(offerings.read(), batch))
    run_concurrently(
        output.spark,
        [
            lambda: offerings.upsert(changes.drop("action")),
            lambda: output.quarantine("offerings").replace(
                merging.get_rows_missing_match_key(batch)
            ),
        ],
    )
    return changes


def backfill_returns_from_history(
    output: JobOutput, offerings: StoredTable, prices: DataFrame, window_days: int
) -> None:
    """Backfill returns for currently pending offerings from the price history."""
    # Checkpoint because the lookup reads these rows four times, and each table read would reapply its change sets.
    pending = checkpoint(populations.pending(offerings.read()))
    _upsert_returns(
        output,
        offerings,
        returns.lookup_returns_in_history(pending, prices, window_days),
    )


def backfill_returns_from_responses(
    output: JobOutput, offerings: StoredTable, validated: DataFrame
) -> None:
    """Backfill returns for currently pending offerings from the accepted price responses."""
    closes = returns.with_response_closes(
        responses.filter_accepted(validated, KIND_PRICES)
    )
    _upsert_returns(
        output,
        offerings,
        returns.lookup_returns_in_responses(
            populations.pending(offerings.read()), closes
        ),
    )


def _upsert_returns(
    output: JobOutput, offerings: StoredTable, lookup_results: DataFrame
) -> None:
    changed = offerings.upsert(returns.get_return_updates(lookup_results))
    counts = changed.agg(
        count("*").alias("changed_rows"), count("day_gain").alias("filled_day_gains")
    )
    output.report_figures("enrichment", counts.first().asDict())
