"""Input table schemas and column groups shared by several jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LIST_COLUMNS = (
    "symbol",
    "company_name",
    "security_type",
    "start_date",
    "end_date",
    "price_range",
    "issue_price",
    "listing_date",
)
DETAIL_COLUMNS = (
    "issue_period",
    "issue_type",
    "detail_price_range",
    "discount",
    "face_value",
    "lot_size",
    "listing_at",
    "issue_size",
    "fresh_issue_size",
    "ofs_issue_size",
    "total_issue_size",
    "categories",
    "upi_sub_categories",
    "registrar",
)
DATE_COLUMNS = ("start_date", "end_date", "listing_date")
BID_METRIC_COLUMNS = ("shares_offered", "shares_bid", "subscription")
DEMAND_COLUMNS = (
    "qib_subscription",
    "nii_subscription",
    "rii_subscription",
    "employee_subscription",
    "total_subscription",
    "qib_shares_offered",
    "nii_shares_offered",
    "rii_shares_offered",
    "total_shares_offered",
    "qib_shares_bid",
    "nii_shares_bid",
    "rii_shares_bid",
    "total_shares_bid",
)
RETURN_COLUMNS = ("day_close", "week_close", "day_gain", "week_gain")


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


PAYLOADS_SCHEMA = StructType(
    _make_fields(LongType(), "payload_id", "request_id")
    + _make_fields(StringType(), "kind", "symbol", "series")
    + _make_fields(DateType(), "from_date")
    + _make_fields(IntegerType(), "attempt")
    + _make_fields(TimestampNTZType(), "fetched_at")
    + _make_fields(StringType(), "body")
)
ISSUES_RAW_SCHEMA = StructType(
    _make_fields(LongType(), "issue_seq")
    + _make_fields(StringType(), *LIST_COLUMNS, *DETAIL_COLUMNS)
)
BIDS_RAW_SCHEMA = StructType(
    _make_fields(LongType(), "bid_seq")
    + _make_fields(
        StringType(), "symbol", "company_name", "category", *BID_METRIC_COLUMNS
    )
)
OFFERINGS_SCHEMA = StructType(
    _make_fields(LongType(), "issue_seq")
    + _make_fields(StringType(), "symbol", "company_name", "security_type")
    + _make_fields(IntegerType(), "ipo_year")
    + _make_fields(DateType(), *DATE_COLUMNS)
    + _make_fields(DoubleType(), "issue_price", "band_low", "band_high", "face_value")
    + _make_fields(LongType(), "lot_size")
    + _make_fields(
        StringType(),
        "issue_size",
        "issue_type",
        "listing_at",
        "categories",
        "registrar",
    )
    + _make_fields(DoubleType(), *DEMAND_COLUMNS, *RETURN_COLUMNS)
)
PRICES_SCHEMA = StructType(
    _make_fields(LongType(), "price_seq")
    + _make_fields(StringType(), "symbol", "series")
    + _make_fields(DateType(), "trade_date")
    + _make_fields(DoubleType(), "close_price")
    + _make_fields(TimestampNTZType(), "loaded_at")
)
HTML_PAGES_SCHEMA = StructType(
    _make_fields(LongType(), "page_id")
    + _make_fields(IntegerType(), "page_year")
    + _make_fields(StringType(), "html")
)
OFFERING_FILES_SCHEMA = StructType(
    _make_fields(LongType(), "file_id")
    + _make_fields(StringType(), "file_name", "csv_text")
)
SCORE_LOG_SCHEMA = StructType(
    _make_fields(LongType(), "score_id")
    + _make_fields(StringType(), "model_name", "symbol")
    + _make_fields(TimestampNTZType(), "scored_at")
    + _make_fields(DoubleType(), "p_gain", "actual_gain")
)
MODEL_FILES_SCHEMA = StructType(
    _make_fields(LongType(), "model_id")
    + _make_fields(StringType(), "file_name")
    + _make_fields(BinaryType(), "model_bytes")
)

INPUT_SCHEMAS = {
    "payloads": PAYLOADS_SCHEMA,
    "issues_raw": ISSUES_RAW_SCHEMA,
    "bids_raw": BIDS_RAW_SCHEMA,
    "offerings": OFFERINGS_SCHEMA,
    "prices": PRICES_SCHEMA,
    "html_pages": HTML_PAGES_SCHEMA,
    "offering_files": OFFERING_FILES_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "model_files": MODEL_FILES_SCHEMA,
}

# Offering columns that are known before listing.
MERGED_COLUMNS = tuple(
    name
    for name in OFFERINGS_SCHEMA.names
    if name not in ("issue_seq", *RETURN_COLUMNS)
)

# Composite key of a stored offering. issue_seq restarts in every batch, so it is not unique
# in a table built from several batches.
OFFERING_KEY = ("issue_seq", "symbol", "start_date")
