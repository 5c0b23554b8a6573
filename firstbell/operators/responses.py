"""Validation and deduplication of raw responses from the exchange feed.

A request may be retried or succeed twice, and any response may be redelivered. The *accepted* response for a
request is its earliest attempt that is valid JSON and within the attempt limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit, when

from firstbell.functions.json_text import is_one_value
from firstbell.operators.joins import join_group_stats
from firstbell.operators.ordering import get_first_n_per_key
from firstbell.operators.rows import with_column_evaluated_once

KIND_ISSUE_LIST = "master"
KIND_DETAIL = "detail"
KIND_PRICES = "prices"

STATUS_OK = "ok"

MAX_ATTEMPTS = 3
MAX_PRICE_ATTEMPTS = 1

ATTEMPT_ORDER = ("attempt", "payload_id")


def with_status(payloads: DataFrame) -> DataFrame:
    """Add ``status``: 'empty', 'markup' for an error page, 'malformed' for invalid JSON, or 'ok'."""
    body = col("body")
    trimmed_body = expr(r"trim(LEADING ' \t\r\n' FROM body)")
    status = (
        when(body.isNull() | (trimmed_body == ""), "empty")
        .when(trimmed_body.startswith("<"), "markup")
        .when(~is_one_value(body), "malformed")
        .otherwise(STATUS_OK)
    )
    return with_column_evaluated_once(payloads, "status", status)


def _is_eligible(max_attempts: int) -> Column:
    attempt_limit = when(col("kind") == KIND_PRICES, MAX_PRICE_ATTEMPTS).otherwise(
        max_attempts
    )
    return (col("attempt") <= attempt_limit) & (col("status") == STATUS_OK)


def classify_responses(payloads: DataFrame) -> DataFrame:
    """Add ``status`` and deduplicate the responses. Only failed responses keep their body."""
    return (
        with_status(payloads)
        .withColumn("body", when(col("status") != STATUS_OK, col("body")))
        .distinct()
    )


def with_accepted_flag(
    classified_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Add the ``accepted`` flag to the output of :func:`classify_responses`."""
    accepted_df = get_first_n_per_key(
        classified_df.filter(_is_eligible(max_attempts)), ["request_id"], ATTEMPT_ORDER
    )
    flags_df = accepted_df.select("payload_id", lit(True).alias("accepted"))
    return classified_df.join(flags_df, "payload_id", "left").fillna(
        {"accepted": False}
    )


def validate_responses(
    payloads: DataFrame, with_bodies: Sequence[str], max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the deduplicated accepted and failed responses, in a single pass over the bodies.

    ``status`` distinguishes the two. Only the kinds in ``with_bodies`` keep their body, to avoid shuffling the rest.
    """
    is_failed = col("status") != STATUS_OK
    candidates_df = with_status(payloads).filter(is_failed | _is_eligible(max_attempts))
    pruned_df = candidates_df.withColumn(
        "body", when(col("kind").isin(*with_bodies), col("body"))
    )
    return get_first_n_per_key(
        pruned_df, ["request_id", when(is_failed, col("payload_id"))], ATTEMPT_ORDER
    )


def validate_responses_by_kind(
    payloads: DataFrame,
    kinds: Sequence[str],
    with_bodies: Sequence[str] = (),
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Run :func:`validate_responses` for the given kinds, without parsing the bodies of unrelated requests.

    A request may have responses of several kinds, all of which are considered when selecting its accepted response.
    """
    is_selected_kind = col("kind").isin(*kinds)
    requests_df = payloads.groupBy("request_id").agg(
        (bool_or(is_selected_kind) & bool_or(~is_selected_kind)).alias("is_mixed")
    )
    other_kinds_df = join_group_stats(
        payloads.filter(~is_selected_kind),
        requests_df.filter("is_mixed").select("request_id"),
        ["request_id"],
    )
    return validate_responses(
        payloads.filter(is_selected_kind).unionByName(other_kinds_df),
        with_bodies or kinds,
        max_attempts,
    ).filter(is_selected_kind)


def is_accepted(kind: str) -> Column:
    """Return a predicate for accepted responses of the given kind in the output of :func:`validate_responses`."""
    return (col("status") == STATUS_OK) & (col("kind") == kind)


def filter_accepted(validated_df: DataFrame, kind: str) -> DataFrame:
    """Return the accepted responses of the given kind."""
    return validated_df.filter(is_accepted(kind))


def filter_failed(validated_df: DataFrame) -> DataFrame:
    """Return the responses whose status is not 'ok'."""
    return validated_df.filter(col("status") != STATUS_OK)
