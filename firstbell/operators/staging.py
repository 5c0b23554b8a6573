"""Build the issue and bid staging tables from the issue list and its detail responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, inline, when, year

from firstbell.functions.dates import FULL_MONTH, SHORT_MONTH, parse_date
from firstbell.functions.market import MAIN_SERIES, SME_SERIES, preferred_series
from firstbell.operators import feed
from firstbell.operators.joins import lookup_join
from firstbell.operators.ordering import with_row_number
from firstbell.operators.responses import KIND_DETAIL, filter_accepted
from firstbell.operators.rows import with_column_evaluated_once
from firstbell.operators.series import get_first_response_per_series
from firstbell.schemas import BIDS_RAW_SCHEMA, ISSUES_RAW_SCHEMA

FIRST_YEAR = 2016


def filter_opened_since(
    issue_list: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Parse ``start_date`` (e.g. 5-Mar-2021) into ``opened_on`` and keep issues opened in or after ``first_year``."""
    parsed_df = with_column_evaluated_once(
        issue_list,
        "opened_on",
        parse_date(col("start_date"), (SHORT_MONTH, FULL_MONTH)),
    )
    return parsed_df.filter(year("opened_on") >= first_year)


def get_recent_issues(
    validated_df: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return the issue list entries since ``first_year``, with ``issue_seq`` assigned in opening date order."""
    issues = filter_opened_since(feed.extract_issue_list(validated_df), first_year)
    return with_row_number(issues, ["opened_on", "payload_id", "list_pos"], "issue_seq")


def with_selected_detail(issues: DataFrame, details: DataFrame) -> DataFrame:
    """Add ``series``, ``detail_payload_id`` and ``used_fallback``, all null for issues without a detail response.

    ``details`` must be accepted responses. The fallback series is used only if the preferred one has no response.
    """
    joined_df = lookup_join(
        issues, get_first_response_per_series(details, ["symbol"]), ["symbol"]
    )
    preferred = preferred_series(col("security_type"))
    selected_detail = when(
        preferred == SME_SERIES, coalesce(SME_SERIES, MAIN_SERIES)
    ).otherwise(coalesce(MAIN_SERIES, SME_SERIES))
    return joined_df.select(
        *issues.columns,
        selected_detail["series"].alias("series"),
        selected_detail["payload_id"].alias("detail_payload_id"),
        (selected_detail["series"] != preferred).alias("used_fallback"),
    )


def match_issues_to_details(
    validated_df: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return every recent issue with its selected detail response, if any."""
    return with_selected_detail(
        get_recent_issues(validated_df, first_year),
        filter_accepted(validated_df, KIND_DETAIL),
    )


def filter_resolved_issues(issue_matches: DataFrame) -> DataFrame:
    """Keep the issues that were matched to a detail response."""
    return issue_matches.filter(col("detail_payload_id").isNotNull())


def get_unresolved_issues(issue_matches: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the issues without an accepted detail response, with the number of raw responses received for each."""
    detail_payloads = payloads.filter(
        (col("kind") == KIND_DETAIL) & col("series").isin(MAIN_SERIES, SME_SERIES)
    )
    response_counts = detail_payloads.groupBy("symbol").agg(
        count_distinct("payload_id").alias("responses_seen")
    )
    unresolved_df = issue_matches.filter(col("detail_payload_id").isNull()).select(
        "issue_seq", "symbol", "company_name"
    )
    return lookup_join(unresolved_df, response_counts, ["symbol"]).fillna(
        {"responses_seen": 0}
    )


def build_staged_issues(issue_matches: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Build one row of raw text per resolved issue from its issue list fields and its response's info fields."""
    info_fields = feed.extract_info_fields(validated_df).withColumnRenamed(
        "payload_id", "detail_payload_id"
    )
    return lookup_join(
        filter_resolved_issues(issue_matches), info_fields, ["detail_payload_id"]
    ).select(*ISSUES_RAW_SCHEMA.names)


def build_staged_bids(issue_matches: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Build one row of raw text per resolved issue and investor label. Bids are exploded after the shuffle."""
    bid_lists = feed.extract_bid_lists(validated_df).withColumnRenamed(
        "payload_id", "detail_payload_id"
    )
    bids = lookup_join(
        filter_resolved_issues(issue_matches), bid_lists, ["detail_payload_id"]
    ).select("*", inline("bids"))
    return bids.select("issue_seq", "bid_pos", "symbol", "company_name", *feed.BID_KEYS)


def assign_bid_sequence(bids: DataFrame) -> DataFrame:
    """Assign ``bid_seq`` in ``issue_seq``, ``bid_pos`` order and return the ``bids_raw`` columns plus both sort keys."""
    return with_row_number(bids, ["issue_seq", "bid_pos"], "bid_seq").select(
        *BIDS_RAW_SCHEMA.names, "issue_seq", "bid_pos"
    )
