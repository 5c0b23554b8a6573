"""Extract the issue list, issue details, bids and daily closing prices from accepted responses.

Each extractor takes the output of :func:`firstbell.operators.responses.validate_responses` and filters it to the
response kind it needs. Extraction never shuffles, and text is passed through exactly as it appears in the feed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    create_map,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from firstbell.functions.dates import ISO, SHORT_MONTH, parse_date_strict
from firstbell.functions.json_text import (
    has_value_at,
    preserve_number_literals,
    extract_objects,
    parse_document,
)
from firstbell.functions.numbers import decimal_number
from firstbell.functions.text import strip
from firstbell.operators.responses import (
    KIND_DETAIL,
    KIND_ISSUE_LIST,
    KIND_PRICES,
    filter_accepted,
    is_accepted,
)
from firstbell.operators.rows import with_column_evaluated_once

# The feed's JSON keys for each column. Where there are several, the first non-null value is used.
LIST_KEYS = {
    "symbol": ("symbol",),
    "company_name": ("companyName", "company", "symbol"),
    "security_type": ("securityType",),
    "start_date": ("ipoStartDate",),
    "end_date": ("ipoEndDate",),
    "price_range": ("priceRange",),
    "issue_price": ("issuePrice",),
    "listing_date": ("listingDate",),
}
BID_KEYS = {
    "category": "category",
    "shares_offered": "noOfSharesOffered",
    "shares_bid": "noOfsharesBid",
    "subscription": "noOfTime",
}
TRADE_DATE_KEY = "CH_TIMESTAMP"
CLOSE_KEY = "CH_CLOSING_PRICE"

# The entry titles in a detail response that map to each column.
DETAIL_TITLES = {
    "issue_period": ("Issue Period",),
    "issue_type": ("Issue Type",),
    "detail_price_range": ("Price Range",),
    "discount": ("Discount",),
    "face_value": ("Face Value",),
    "lot_size": ("Lot Size",),
    "listing_at": ("Listing At",),
    "issue_size": ("Issue Size", "Issue Size (in Crores)"),
    "fresh_issue_size": ("Fresh Issue Size", "Fresh Issue Size (in Crores)"),
    "ofs_issue_size": ("OFS Issue Size", "OFS Issue Size (in Crores)"),
    "total_issue_size": ("Total Issue Size", "Total Issue Size (in Crores)"),
    "categories": ("Categories applicable",),
    "upi_sub_categories": ("Sub-Categories applicable for UPI",),
    "registrar": ("Name of the Registrar",),
}

# Identifies the header rows that the feed repeats among its bid rows.
BID_HEADER_LABEL = "Category"


def _with_parsed_body(responses: DataFrame, kind: str) -> DataFrame:
    """Parse the bodies of accepted responses of the given kind; all other rows get an empty document."""
    body = col("body") if kind == KIND_PRICES else preserve_number_literals(col("body"))
    return with_column_evaluated_once(
        responses, "document", parse_document(when(is_accepted(kind), body))
    )


def _to_indexed_structs(
    objects: Column,
    index_name: str,
    extract_fields: Callable[[Column], Mapping[str, Column]],
) -> Column:
    """Convert the non-null objects of an array to structs of their original index and the extracted fields."""

    def to_struct(item: Column, index: Column) -> Column:
        fields = (value.alias(name) for name, value in extract_fields(item).items())
        return when(item.isNotNull(), struct(index.alias(index_name), *fields))

    return array_compact(transform(objects, to_struct))


def with_parsed_issues(responses: DataFrame) -> DataFrame:
    """Add ``issues``, the entries of an issue list page; null for any other response."""

    def extract_fields(item: Column) -> dict[str, Column]:
        return {
            name: coalesce(*(item[key] for key in json_keys))
            for name, json_keys in LIST_KEYS.items()
        }

    keys = list(
        dict.fromkeys(key for json_keys in LIST_KEYS.values() for key in json_keys)
    )
    issues = _to_indexed_structs(
        extract_objects(col("document"), "$", keys), "list_pos", extract_fields
    )
    return with_column_evaluated_once(
        _with_parsed_body(responses, KIND_ISSUE_LIST), "issues", issues
    ).drop("document")


def extract_issue_list(validated_df: DataFrame) -> DataFrame:
    """Return one row per issue on each issue list page, keyed by ``payload_id`` and ``list_pos``."""
    return with_parsed_issues(filter_accepted(validated_df, KIND_ISSUE_LIST)).select(
        "payload_id", inline("issues")
    )


def _parse_detail_responses(validated_df: DataFrame) -> DataFrame:
    return _with_parsed_body(filter_accepted(validated_df, KIND_DETAIL), KIND_DETAIL)


def _info_list() -> Column:
    """Extract the title/value pairs, which are either a bare array or nested under one of two keys."""
    document = col("document")

    def extract_entries(path: str) -> Column:
        return extract_objects(document, path, ("title", "value"))

    fallback = when(
        ~has_value_at(document, "$.issueInfo.dataList"),
        extract_entries("$.issueInfo.data"),
    )
    return coalesce(
        extract_entries("$.issueInfo"),
        extract_entries("$.issueInfo.dataList"),
        fallback,
    )


def extract_info_entries(validated_df: DataFrame) -> DataFrame:
    """Return one row per title/value pair in each detail response."""
    entries_df = _parse_detail_responses(validated_df).select(
        "*", posexplode(_info_list()).alias("entry_pos", "item")
    )
    return entries_df.filter(col("item").isNotNull()).select(
        "payload_id",
        "entry_pos",
        "symbol",
        "item.title",
        col("item.value").alias("entry_value"),
    )


def extract_info_fields(validated_df: DataFrame) -> DataFrame:
    """Return one row per detail response with a column per known title, using its first entry even if empty."""
    title_to_column = create_map(
        *(
            lit(text)
            for name, titles in DETAIL_TITLES.items()
            for title in titles
            for text in (title, name)
        )
    )
    pairs_df = with_column_evaluated_once(
        _parse_detail_responses(validated_df), "entries", _info_list()
    ).select(
        "payload_id",
        transform(
            "entries.title", lambda title: try_element_at(title_to_column, strip(title))
        ).alias("names"),
        transform(
            "entries.value", lambda value: strip(strip(coalesce(value, lit(""))), '"')
        ).alias("values"),
    )
    fields = (
        get("values", array_position("names", name).cast("int") - 1).alias(name)
        for name in DETAIL_TITLES
    )
    return pairs_df.select("payload_id", *fields)


def extract_bid_lists(validated_df: DataFrame) -> DataFrame:
    """Return one row per detail response with ``bids``, its labelled bid rows, each with its original ``bid_pos``."""
    objects = extract_objects(col("document"), "$.bidDetails", list(BID_KEYS.values()))
    bid_structs = _to_indexed_structs(
        objects,
        "bid_pos",
        lambda item: {name: item[key] for name, key in BID_KEYS.items()},
    )
    bids = F.filter(
        bid_structs, lambda bid: ~bid["category"].isin("", BID_HEADER_LABEL)
    )
    return with_column_evaluated_once(
        _parse_detail_responses(validated_df), "bids", bids
    ).select("payload_id", "bids")


def with_parsed_prices(responses: DataFrame) -> DataFrame:
    """Add ``records``, the parsed trade dates and closing prices of a price response; null for any other response."""

    def extract_fields(item: Column) -> dict[str, Column]:
        return {
            "trade_date": parse_date_strict(item[TRADE_DATE_KEY], (SHORT_MONTH, ISO)),
            "close_price": decimal_number(item[CLOSE_KEY]),
        }

    records = _to_indexed_structs(
        extract_objects(col("document"), "$.data", (TRADE_DATE_KEY, CLOSE_KEY)),
        "record_pos",
        extract_fields,
    )
    return with_column_evaluated_once(
        _with_parsed_body(responses, KIND_PRICES), "records", records
    ).drop("document")


def price_records(validated_df: DataFrame) -> DataFrame:
    """Return one row per record in each price response, including records with no date or closing price."""
    parsed_df = with_parsed_prices(filter_accepted(validated_df, KIND_PRICES))
    return parsed_df.select(
        "payload_id", "symbol", "series", "from_date", inline("records")
    ).select(
        "payload_id",
        "record_pos",
        "symbol",
        "series",
        "from_date",
        "trade_date",
        "close_price",
    )
