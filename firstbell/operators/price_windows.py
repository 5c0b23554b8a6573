"""Range join between offerings and the prices from their first days of trading.

A *window* is identified by a symbol, a listing date and a preferred series. The join is designed to avoid skew on
heavily traded symbols:

* Only dates from the first window to the last are read, and a Bloom filter drops the symbols and months that no
  window needs during the scan.
* Dates are grouped into buckets a few windows long, which turns the range join into an equi-join on symbol and
  bucket. Each window is shuffled as one row and compared only with the days in one bucket.
* Each day's prices are reduced to the first few before the shuffle. However often a symbol is polled, a window
  joins to at most five prices per day and series.
* Windows are deduplicated, so offerings that share a window add no work.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    flatten,
    get,
    lit,
    month,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unix_date,
    when,
    year,
)

from firstbell.functions.market import MAIN_SERIES, SME_SERIES, preferred_series
from firstbell.functions.numbers import nan_to_null
from firstbell.operators.joins import lookup_join, maybe_among
from firstbell.operators.ordering import get_first_n_per_key
from firstbell.scratch import checkpoint

# A window runs from the listing date to this many calendar days later, both inclusive.
WINDOW_DAYS = 15
# Number of price records that make up the first week of a window.
WEEK_RECORDS = 5

WINDOW_KEY = ("symbol", "listing_date", "wanted_series")

_TRADING_DAY_KEY = ("symbol", "series", "trade_date")
_RECORD_ORDER = ("is_fallback", "trade_date", "price_seq")

# Bucket length in windows. Longer buckets replicate fewer days to the previous bucket but need more comparisons.
_WINDOWS_PER_DATE_BUCKET = 8
# Identifies a date bucket by its start date.
_DATE_BUCKET_COLUMN = "first_trade_date"
_BUCKETED_WINDOW_KEY = (*WINDOW_KEY, _DATE_BUCKET_COLUMN)


def with_wanted_series(offerings: DataFrame) -> DataFrame:
    """Add ``wanted_series``, the preferred series that completes each offering's window key."""
    return offerings.withColumn("wanted_series", preferred_series(col("security_type")))


def build_price_requests(
    pending: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Build the price request that covers each pending offering's window."""
    series = preferred_series(col("security_type")).alias("series")
    date_cols = col("listing_date").alias("from_date"), date_add(
        "listing_date", window_days
    ).alias("to_date")
    return pending.select("issue_seq", "symbol", series, *date_cols)


def _get_distinct_windows(offerings: DataFrame) -> DataFrame:
    return offerings.select(*WINDOW_KEY).distinct()


def _explode_candidate_series(windows_df: DataFrame) -> DataFrame:
    """Explode each window into one row per candidate series: the preferred series and the main series as a fallback."""
    return windows_df.withColumn(
        "series", explode(array_distinct(array("wanted_series", lit(MAIN_SERIES))))
    )


def _join_daily_rows(
    windows_df: DataFrame, daily_df: DataFrame, window_days: int
) -> DataFrame:
    """Join distinct windows to the reduced daily rows in their date range, for the preferred and main series.

    A window is assigned to the date bucket in which it starts. A day is assigned to its own bucket, and also to the
    previous one if windows starting there can include it. All matches for a window are therefore in one partition, so
    grouping by ``_BUCKETED_WINDOW_KEY`` needs no shuffle. Both sides grow with the input, so neither is broadcast.
    """
    bucket_days = _WINDOWS_PER_DATE_BUCKET * (window_days + 1)
    trade_date = col("trade_date")
    listing_date = col("listing_date")

    def get_bucket_start(date: Column) -> Column:
        return date_sub(date, pmod(unix_date(date), lit(bucket_days)))

    candidate_buckets = array_distinct(
        array(
            get_bucket_start(trade_date),
            get_bucket_start(date_sub(trade_date, window_days)),
        )
    )
    bucketed_df = windows_df.withColumn(
        _DATE_BUCKET_COLUMN, get_bucket_start(listing_date)
    ).hint("merge")
    joined_df = bucketed_df.join(
        daily_df.withColumn(_DATE_BUCKET_COLUMN, explode(candidate_buckets)),
        ["symbol", _DATE_BUCKET_COLUMN],
    )
    is_candidate_series = col("series").isin(col("wanted_series"), MAIN_SERIES)
    return joined_df.filter(
        is_candidate_series
        & trade_date.between(listing_date, date_add(listing_date, window_days))
    )


def _join_all_closes(
    windows_df: DataFrame, closes: DataFrame, window_days: int
) -> DataFrame:
    """Join windows to all closes in their date range. Either side may have many duplicates, so the join key includes the date.

    Spark's size estimate ignores the rows added by ``explode``. Without the merge hint, it treats the exploded side
    as no larger than the windows and collects it on the driver for a broadcast join.
    """
    offsets_df = windows_df.withColumn(
        "offset", explode(sequence(lit(0), lit(window_days)))
    )
    window_dates_df = offsets_df.withColumn(
        "trade_date", date_add("listing_date", "offset")
    )
    return window_dates_df.hint("merge").join(closes, list(_TRADING_DAY_KEY))


def _join_window_results(
    offerings: DataFrame, window_results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-window results to offerings. Neither side is broadcast: both are far larger in memory than on disk."""
    return lookup_join(
        offerings,
        window_results_df.drop(_DATE_BUCKET_COLUMN).hint("merge"),
        WINDOW_KEY,
        how,
    )


def _filter_relevant_closes(
    offerings: DataFrame, prices: DataFrame, window_days: int
) -> DataFrame:
    """Prefilter prices to the closes that may fall in an offering's window, replacing NaN with null.

    A typical run has few pending offerings and a long price history. The date bounds are literals so that predicate
    pushdown can skip whole files, and very few of the scanned rows are shuffled.
    """
    if window_days < 0:
        raise ValueError("a price window cannot end before the listing date")
    window_start = col("listing_date")
    window_end = date_add("listing_date", window_days)
    min_day, max_day = offerings.agg(
        unix_date(F.min(window_start)), unix_date(F.max(window_end))
    ).first()
    in_date_range = col("trade_date").between(
        *(date_from_unix_date(lit(day)) for day in (min_day, max_day))
    )
    closes = prices.filter(
        col("series").isin(MAIN_SERIES, SME_SERIES) & in_date_range
    ).select(
        *_TRADING_DAY_KEY,
        "price_seq",
        nan_to_null(col("close_price")).alias("close_price")
    )

    def to_month_index(date: Column) -> Column:
        return 12 * year(date) + month(date)

    required_keys_df = _explode_candidate_series(offerings).withColumn(
        "month",
        explode(sequence(to_month_index(window_start), to_month_index(window_end))),
    )
    keyed_closes_df = closes.withColumn("month", to_month_index(col("trade_date")))
    return maybe_among(
        keyed_closes_df, required_keys_df, ["symbol", "series", "month"]
    ).drop("month")


def _get_candidate_records(
    offerings: DataFrame, daily_df: DataFrame, window_days: int
) -> DataFrame:
    joined_df = _join_daily_rows(
        _get_distinct_windows(offerings), daily_df, window_days
    )
    return joined_df.withColumn("is_fallback", col("series") != col("wanted_series"))


def _get_first_n_closes(
    offerings: DataFrame, prices: DataFrame, count: int, window_days: int
) -> DataFrame:
    """Return the first ``count`` closes of each window, ordering the preferred series before the fallback."""
    daily_df = get_first_n_per_key(
        _filter_relevant_closes(offerings, prices, window_days),
        _TRADING_DAY_KEY,
        ["price_seq"],
        count,
    )
    return get_first_n_per_key(
        _get_candidate_records(offerings, daily_df, window_days),
        _BUCKETED_WINDOW_KEY,
        _RECORD_ORDER,
        count,
    )


def _record_struct(price_seq: Column, close_price: Column) -> Column:
    sort_fields = col("is_fallback"), col("trade_date"), price_seq.alias("price_seq")
    return struct(*sort_fields, "series", close_price.alias("close_price"))


def _first_week_records(records: Column) -> Column:
    return F.slice(sort_array(records), 1, WEEK_RECORDS)


def with_first_day_record(
    offerings: DataFrame, prices: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Add the ``series``, ``trade_date`` and ``close_price`` of each offering's first record; null if it has none."""
    keyed_df = with_wanted_series(offerings)
    first_closes_df = _get_first_n_closes(keyed_df, prices, 1, window_days)
    return _join_window_results(
        keyed_df,
        first_closes_df.select(*WINDOW_KEY, "series", "trade_date", "close_price"),
    )


def with_first_records(
    offerings: DataFrame, prices: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Add ``records``: the window's first five price records, preferred series first, or null if it has none."""
    keyed_df = with_wanted_series(offerings)
    records = sort_array(
        collect_list(_record_struct(col("price_seq"), col("close_price")))
    ).alias("records")
    first_closes_df = _get_first_n_closes(keyed_df, prices, WEEK_RECORDS, window_days)
    return _join_window_results(
        keyed_df, first_closes_df.groupBy(*_BUCKETED_WINDOW_KEY).agg(records)
    )


def _aggregate_daily_closes(closes: DataFrame) -> DataFrame:
    """Compute each trading day's ``count`` of closes and its first five (``firsts``) in a single pass.

    Days are pre-aggregated within each input partition, so no list holds more than one partition's rows of a hot key.
    """
    by_day_and_partition = closes.withColumn("share", spark_partition_id()).groupBy(
        *_TRADING_DAY_KEY, "share"
    )
    first_closes = _first_week_records(collect_list(struct("price_seq", "close_price")))
    by_day = by_day_and_partition.agg(
        F.count("*").alias("count"), first_closes.alias("firsts")
    ).groupBy(*_TRADING_DAY_KEY)
    return by_day.agg(
        F.sum("count").alias("count"),
        _first_week_records(flatten(collect_list("firsts"))).alias("firsts"),
    )


def with_window_aggregates(
    offerings: DataFrame, prices: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return offerings that have prices, with their first ``records`` and the preferred and fallback price counts."""
    keyed_df = with_wanted_series(offerings)
    daily_df = _get_candidate_records(
        keyed_df,
        _aggregate_daily_closes(_filter_relevant_closes(keyed_df, prices, window_days)),
        window_days,
    )
    records = transform(
        "firsts", lambda close: _record_struct(close["price_seq"], close["close_price"])
    )
    fallback_count = when(col("is_fallback"), col("count")).otherwise(0)
    aggregates_df = daily_df.groupBy(*_BUCKETED_WINDOW_KEY).agg(
        _first_week_records(flatten(collect_list(records))).alias("records"),
        F.sum(col("count") - fallback_count).alias("wanted_count"),
        F.sum(fallback_count).alias("fallback_count"),
    )
    return _join_window_results(keyed_df, aggregates_df, "inner")


def merge_first_records(left: Column, right: Column) -> Column:
    """Merge two ``records`` arrays and keep the first five in sort order. Either input may be null."""
    return _first_week_records(flatten(array_compact(array(left, right))))


def filter_to_selected_series(records: Column) -> Column:
    """Keep the records of the preferred series, or those of the fallback series if the preferred one has none."""
    return F.filter(
        records, lambda record: record["series"] == get(records, 0)["series"]
    )


def get_window_prices(
    pending: DataFrame, prices: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return one row per pending offering and price in its window, using a single series per offering.

    All prices are needed here, so they cannot be reduced before the join. The series is selected first, from distinct
    trading days, so the final join compares only the rows it returns.
    """
    keyed_df = with_wanted_series(pending).select("issue_seq", *WINDOW_KEY)
    closes = checkpoint(_filter_relevant_closes(keyed_df, prices, window_days))
    sme_days_df = (
        closes.filter(col("series") == SME_SERIES).select(*_TRADING_DAY_KEY).distinct()
    )
    sme_windows_df = _join_daily_rows(
        _get_distinct_windows(keyed_df), sme_days_df, window_days
    ).select(*_BUCKETED_WINDOW_KEY, "series")
    selected_series_df = _join_window_results(
        keyed_df, sme_windows_df.distinct()
    ).fillna({"series": MAIN_SERIES})
    joined_df = _join_all_closes(selected_series_df, closes, window_days)
    return joined_df.select(
        "issue_seq", "price_seq", "series", "trade_date", "close_price"
    )
