"""Jobs that parse raw exchange feed responses into rows.

``first_year`` is the earliest opening year to ingest, and ``max_attempts`` is the highest attempt number considered
for issue list and detail requests. Price requests have a single attempt.
"""

from pyspark.sql import DataFrame, SparkSession

from firstbell.operators import feed, responses, staging
from firstbell.operators.responses import (
    KIND_DETAIL,
    KIND_ISSUE_LIST,
    MAX_ATTEMPTS,
    KIND_PRICES,
)
from firstbell.operators.staging import FIRST_YEAR
from firstbell.plans import steps
from firstbell.scratch import checkpoint
from firstbell.sources.output import JobOutput
from firstbell.sources.tables import read_table


def _read_validated_responses(
    spark: SparkSession, data_dir: str, kind: str, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    return responses.validate_responses_by_kind(
        read_table(spark, data_dir, "payloads"), [kind], max_attempts=max_attempts
    )


def _validate_lists_and_details(
    payloads: DataFrame, max_attempts: int, *with_bodies: str
) -> DataFrame:
    """Validate issue list and detail responses. Checkpointed because validation is expensive and several steps reuse it."""
    return checkpoint(
        responses.validate_responses_by_kind(
            payloads, [KIND_ISSUE_LIST, KIND_DETAIL], with_bodies, max_attempts
        )
    )


def _build_matched_issues(
    payloads: DataFrame, first_year: int, max_attempts: int
) -> DataFrame:
    return staging.match_issues_to_details(
        _validate_lists_and_details(payloads, max_attempts, KIND_ISSUE_LIST), first_year
    )


def validate_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Assign each response a status, flag the accepted response for each request, and quarantine failures."""
    classified = checkpoint(
        responses.classify_responses(read_table(spark, data_dir, "payloads"))
    )
    JobOutput(spark, output_dir).quarantine("responses").replace(
        responses.filter_failed(classified)
    )
    flagged = responses.with_accepted_flag(classified, max_attempts)
    return flagged.select(
        "payload_id", "request_id", "kind", "attempt", "status", "accepted"
    )


def master_issue_list(
    spark: SparkSession, data_dir: str, *, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """List every issue on the accepted pages of the issue list, as raw text."""
    return feed.extract_issue_list(
        _read_validated_responses(spark, data_dir, KIND_ISSUE_LIST, max_attempts)
    )


def recent_issues(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Assign sequence numbers to issues that opened in or after ``first_year`` (default 2016), oldest first."""
    issues = staging.get_recent_issues(
        _read_validated_responses(spark, data_dir, KIND_ISSUE_LIST, max_attempts),
        first_year,
    )
    return issues.select(
        "issue_seq",
        "payload_id",
        "list_pos",
        "symbol",
        "company_name",
        "security_type",
        "opened_on",
    )


def resolve_issue_details(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return the detail response matched to each issue, and whether it came from the fallback series."""
    matched_issues = _build_matched_issues(
        read_table(spark, data_dir, "payloads"), first_year, max_attempts
    )
    return staging.filter_resolved_issues(matched_issues).select(
        "issue_seq", "symbol", "series", "detail_payload_id", "used_fallback"
    )


def unresolved_issues(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """List the issues that have no usable detail response, so that they can be fetched again."""
    payloads = read_table(spark, data_dir, "payloads")
    return staging.get_unresolved_issues(
        _build_matched_issues(payloads, first_year, max_attempts), payloads
    )


def issue_info_entries(
    spark: SparkSession, data_dir: str, *, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Extract every title/value pair from the detail responses, including unrecognised titles."""
    return feed.extract_info_entries(
        _read_validated_responses(spark, data_dir, KIND_DETAIL, max_attempts)
    )


def issue_info_fields(
    spark: SparkSession, data_dir: str, *, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Pivot each detail response's known titles into 14 columns."""
    return feed.extract_info_fields(
        _read_validated_responses(spark, data_dir, KIND_DETAIL, max_attempts)
    )


def price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed daily closing prices from the price responses."""
    return feed.price_records(_read_validated_responses(spark, data_dir, KIND_PRICES))


def ingest_issue_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Write the staged issues to ``issues_raw``, quarantine failed responses and report issues without details."""
    payloads = read_table(spark, data_dir, "payloads")
    validated = _validate_lists_and_details(payloads, max_attempts)
    return steps.stage_issues(
        JobOutput(spark, output_dir),
        payloads,
        validated,
        staging.match_issues_to_details(validated, first_year),
    )


def ingest_bid_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Extract demand per issue and investor category from the detail responses and write it to ``bids_raw``."""
    validated = _validate_lists_and_details(
        read_table(spark, data_dir, "payloads"), max_attempts
    )
    bids = steps.stage_bids(
        JobOutput(spark, output_dir),
        validated,
        staging.match_issues_to_details(validated, first_year),
    )
    return bids.select("issue_seq", "bid_pos", "symbol", "company_name", *feed.BID_KEYS)
