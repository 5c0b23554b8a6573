"""Compute first-day and first-week returns for pending offerings from price history or price responses.

The day close comes from the first record in the price window. The week close comes from the fifth record, or the
last if there are fewer. Records with a null close are not skipped, so the corresponding return stays null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from firstbell.functions.market import (
    MAIN_SERIES,
    SME_SERIES,
    listing_gain_pct,
    preferred_series,
)
from firstbell.functions.numbers import is_not_null_or_nan
from firstbell.operators import populations
from firstbell.operators.feed import with_parsed_prices
from firstbell.operators.joins import lookup_join
from firstbell.operators.price_windows import (
    WEEK_RECORDS,
    WINDOW_DAYS,
    filter_to_selected_series,
    with_first_day_record,
    with_first_records,
    with_window_aggregates,
)
from firstbell.operators.rows import with_column_evaluated_once
from firstbell.operators.series import get_first_response_per_series
from firstbell.schemas import RETURN_COLUMNS

# Closing prices are quoted to two decimal places.
CLOSE_TOLERANCE = 0.005

LISTING_RETURN_COLUMNS = (
    "issue_seq",
    "series",
    "record_count",
    "day_date",
    "week_date",
    *RETURN_COLUMNS,
)


def _day_and_week_values(records: Column, field: str) -> tuple[Column, Column]:
    """Return ``field`` from the first-day and first-week records. ``records`` must be sorted by date."""
    values = F.slice(records[field], 1, WEEK_RECORDS)
    return get(values, 0), try_element_at(values, lit(-1))


def _build_return_columns(day_close: Column, week_close: Column) -> dict[str, Column]:
    price = col("issue_price")
    values = (
        day_close,
        week_close,
        listing_gain_pct(day_close, price),
        listing_gain_pct(week_close, price),
    )
    return dict(zip(RETURN_COLUMNS, values, strict=True))


def _returns_struct(day_close: Column, week_close: Column) -> Column:
    return struct(
        *(
            value.alias(name)
            for name, value in _build_return_columns(day_close, week_close).items()
        )
    ).alias("found")


def with_listing_returns(aggregated_df: DataFrame) -> DataFrame:
    """Add the return columns and their source series and dates to offerings that have price window aggregates."""
    selected_records = col("chosen")
    first_record = get("records", 0)
    day_date, week_date = _day_and_week_values(selected_records, "trade_date")
    columns = {
        "series": first_record["series"],
        "record_count": when(
            first_record["is_fallback"], col("fallback_count")
        ).otherwise(col("wanted_count")),
        "day_date": day_date,
        "week_date": week_date,
        **_build_return_columns(*_day_and_week_values(selected_records, "close_price")),
    }
    return (
        aggregated_df.withColumn("chosen", filter_to_selected_series(col("records")))
        .withColumns(columns)
        .drop("chosen")
    )


def listing_returns(
    pending_df: DataFrame, prices: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute listing returns, with one row per pending offering that has prices in its window."""
    return with_listing_returns(
        with_window_aggregates(pending_df, prices, window_days)
    ).select(*LISTING_RETURN_COLUMNS)


def with_day_gain(
    offerings: DataFrame, prices: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Add only ``day_gain`` to offerings without that column. This needs one record per window instead of five."""
    day_gain = listing_gain_pct(col("close_price"), col("issue_price")).alias(
        "day_gain"
    )
    return with_first_day_record(offerings, prices, window_days).select(
        *offerings.columns, day_gain
    )


def lookup_returns_in_history(
    pending_df: DataFrame, prices: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Add ``found``, a struct of the four return columns computed from the price history."""
    records_df = with_first_records(pending_df, prices, window_days).withColumn(
        "records", filter_to_selected_series(col("records"))
    )
    return records_df.select(
        *pending_df.columns,
        _returns_struct(*_day_and_week_values(col("records"), "close_price"))
    )


def with_response_closes(responses: DataFrame) -> DataFrame:
    """Add ``closes``, the day and week close of each accepted price response, or null if it has no dated records."""
    dated_records = F.filter("records", lambda record: record["trade_date"].isNotNull())
    sortable_records = transform(
        dated_records,
        lambda record: struct(record["trade_date"], record.alias("record")),
    )
    sorted_records_df = with_parsed_prices(responses).withColumn(
        "records", sort_array(sortable_records)["record"]
    )
    day_close, week_close = _day_and_week_values(col("records"), "close_price")
    closes = when(
        array_size("records") > 0,
        struct(day_close.alias("day"), week_close.alias("week")),
    )
    return with_column_evaluated_once(sorted_records_df, "closes", closes).drop(
        "records"
    )


def lookup_returns_in_responses(
    pending_df: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add ``found`` from the first response that has non-null ``closes`` and starts on the listing date."""
    join_keys = ("symbol", "listing_date")
    valid_df = responses.filter(col("closes").isNotNull()).withColumnRenamed(
        "from_date", "listing_date"
    )
    first_responses = get_first_response_per_series(valid_df, join_keys, "closes")
    prefers_sme = preferred_series(col("security_type")) == SME_SERIES
    closes = coalesce(when(prefers_sme, col(SME_SERIES)), MAIN_SERIES)["closes"]
    return lookup_join(pending_df, first_responses, join_keys).select(
        *pending_df.columns, _returns_struct(closes["day"], closes["week"])
    )


def _filled(name: str) -> Column:
    return coalesce(col("found")[name], name)


def fill_returns(lookup_results: DataFrame) -> DataFrame:
    """Merge the ``found`` struct into the return columns. Nulls never overwrite existing values."""
    return lookup_results.withColumns(
        {name: _filled(name) for name in RETURN_COLUMNS}
    ).drop("found")


def get_return_updates(lookup_results: DataFrame) -> DataFrame:
    """Apply :func:`fill_returns` and return only the offerings that change."""
    updated_returns = struct(*(_filled(name).alias(name) for name in RETURN_COLUMNS))
    return fill_returns(
        lookup_results.filter(updated_returns != struct(*RETURN_COLUMNS))
    )


def compute_return_coverage(
    offerings: DataFrame, prices: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count offerings per year by whether the first-day return is present, fillable or unavailable, and why."""
    precheck_outcome = (
        when(populations.is_labelled(), "finished")
        .when(col("listing_date").isNull(), "no_listing_date")
        .when(
            ~is_not_null_or_nan(col("issue_price")) | (col("issue_price") == 0),
            "no_issue_price",
        )
    )
    lookup_outcome = (
        when(col("trade_date").isNull(), "no_history")
        .when(col("close_price").isNull(), "no_close")
        .otherwise("fillable")
    )
    first_day_df = with_first_day_record(
        offerings.filter(precheck_outcome.isNull()), prices, window_days
    )
    outcomes = offerings.filter(precheck_outcome.isNotNull()).select(
        "ipo_year", precheck_outcome.alias("outcome")
    )
    outcomes = outcomes.unionByName(
        first_day_df.select("ipo_year", lookup_outcome.alias("outcome"))
    )
    return outcomes.groupBy("ipo_year", "outcome").agg(
        count("*").alias("offering_count")
    )


def audit_stored_closes(
    labelled_df: DataFrame, prices: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Reconcile each labelled offering's stored first-day close with the price history.

    Enrichment never reprocesses labelled rows, so it misses later restatements, such as after a stock split.
    ``status`` is 'confirmed', 'restated', or the reason the two values cannot be compared.
    """
    stored_close = col("day_close")
    history_close = col("close_price")
    status = (
        when(col("listing_date").isNull(), "no_listing_date")
        .when(col("trade_date").isNull(), "no_history")
        .when(history_close.isNull(), "no_close")
        .when(stored_close.isNull(), "no_stored_close")
        .when(F.abs(history_close - stored_close) > CLOSE_TOLERANCE, "restated")
        .otherwise("confirmed")
    )
    return with_first_day_record(labelled_df, prices, window_days).select(
        "issue_seq",
        "symbol",
        "day_close",
        "day_gain",
        history_close.alias("history_close"),
        listing_gain_pct(history_close, col("issue_price")).alias("history_gain"),
        status.alias("status"),
    )
