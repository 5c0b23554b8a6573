"""Test ingestion of raw responses. All bodies are synthetic, and several are deliberately malformed."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from firstbell.plans import cleaning, ingest, second_source
from tests.support import (
    NO_BREAK_SPACE,
    assert_same_rows,
    report,
    response,
    get_stored_table,
)


def make_issue(
    symbol: str | None, security_type: str | None, start_date: str, **extra_fields
) -> dict:
    return {
        "symbol": symbol,
        "securityType": security_type,
        "ipoStartDate": start_date,
        **extra_fields,
    }


def make_detail_response(
    request_id: int, symbol: str, series: str, body, **columns
) -> dict:
    return response("detail", body, request_id, symbol=symbol, series=series, **columns)


def info(*pairs: tuple) -> list[dict]:
    return [{"title": title, "value": value} for title, value in pairs]


def test_accepts_earliest_valid_attempt_within_limit(spark, tables, out):
    payloads = [
        response("detail", " \n", 1),
        response("detail", "[]", 1, attempt=3),
        response("detail", "{}", 1, attempt=2),
        response("detail", "{}", 1, attempt=2),
        response("master", "\n <html>", 2),
        response("master", "{}", 2, attempt=4),
        response("prices", "{} retry", 3),
        response("prices", "{}", 3, attempt=2),
        response("prices", None, 4),
        response("detail", "{}", 1, attempt=2, payload_id=3),
    ]
    validated_df = ingest.validate_payloads(spark, tables(payloads=payloads), out)

    statuses = ["empty", "ok", "ok", "ok", "markup", "ok", "malformed", "ok", "empty"]
    expected = [
        (payload_id, status, payload_id == 3)
        for payload_id, status in enumerate(statuses, start=1)
    ]
    assert_same_rows(validated_df.select("payload_id", "status", "accepted"), expected)
    quarantined_df = (
        get_stored_table(spark, out, "quarantine/responses")
        .read()
        .select("payload_id", "status", "body")
    )
    assert_same_rows(
        quarantined_df,
        [
            (1, "empty", " \n"),
            (5, "markup", "\n <html>"),
            (7, "malformed", "{} retry"),
            (9, "empty", None),
        ],
    )


def test_deduplicates_by_request_id_across_response_kinds(spark, tables):
    page = [make_issue("A", "EQ", "1-Jan-2020")]
    payloads = [
        response("prices", {}, 1),
        response("master", page, 1),
        response("master", page, 2),
    ]
    assert_same_rows(
        ingest.master_issue_list(spark, tables(payloads=payloads)).select("payload_id"),
        [(3,)],
    )


def test_issue_list_extracts_only_objects_inside_arrays(spark, tables):
    page = [
        {"symbol": "A", "companyName": "", "company": "x"},
        5,
        {"symbol": "B", "companyName": None, "issuePrice": 72},
    ]
    payloads = [response("master", page, 1), response("master", {"symbol": "LONE"}, 2)]
    issues_df = ingest.master_issue_list(spark, tables(payloads=payloads))
    assert_same_rows(
        issues_df.select("list_pos", "company_name", "issue_price"),
        [(0, "", None), (2, "B", "72")],
    )


def test_recent_issues_require_month_name_and_year_from_2016(spark, tables):
    start_dates = (
        "2-march-2021 ",
        "01-Jan-2016",
        "31-Dec-2015",
        "2021-03-05",
        "-",
        "2-Mar-2021",
    )
    payloads = [
        response(
            "master",
            [make_issue("A", "EQ", start_date) for start_date in start_dates],
            1,
        )
    ]
    issues_df = ingest.recent_issues(spark, tables(payloads=payloads)).select(
        "issue_seq", "list_pos", "opened_on"
    )
    assert_same_rows(
        issues_df,
        [(1, 1, date(2016, 1, 1)), (2, 0, date(2021, 3, 2)), (3, 5, date(2021, 3, 2))],
    )


def test_info_entries_support_three_schema_variants(spark, tables):
    variants = [
        info(("bare", 1)),
        {"dataList": info(("list", 2)), "data": info(("ignored", 0))},
        {"dataList": None, "data": info(("data", None))},
        {"dataList": [], "data": info(("ignored", 0))},
        {"dataList": {"title": "lone"}, "data": info(("ignored", 0))},
        "not available",
    ]
    payloads = [
        make_detail_response(request_id, "A", "EQ", {"issueInfo": variant})
        for request_id, variant in enumerate(variants)
    ]
    entries_df = ingest.issue_info_entries(spark, tables(payloads=payloads)).select(
        "title", "entry_value"
    )
    assert_same_rows(entries_df, [("bare", "1"), ("list", "2"), ("data", None)])


def test_info_fields_use_first_entry_even_if_empty(spark, tables):
    entries = info(
        ("Issue Size", None),
        ("Issue Size (in Crores)", "40"),
        (f" Lot Size{NO_BREAK_SPACE}", ' "" 56 shares "\n'),
        ("FACE VALUE", "10"),
    )
    fields_df = ingest.issue_info_fields(
        spark,
        tables(payloads=[make_detail_response(1, "A", "EQ", {"issueInfo": entries})]),
    )
    assert_same_rows(
        fields_df.select("issue_size", "lot_size", "face_value"),
        [("", " 56 shares ", None)],
    )


def test_price_records_keep_unparseable_values_as_null(spark, tables):
    close_prices = [
        ("3-NOV-2024", 10.5),
        ("2024-11-04", "11"),
        ("31-Nov-2024", "-"),
        (None, None),
    ]
    body = {
        "data": [
            {"CH_TIMESTAMP": day, "CH_CLOSING_PRICE": close}
            for day, close in close_prices
        ]
        + ["junk"]
    }
    prices_df = ingest.price_records(
        spark, tables(payloads=[response("prices", body, 1)])
    )
    expected = [
        (0, date(2024, 11, 3), 10.5),
        (1, date(2024, 11, 4), 11.0),
        (2, None, None),
        (3, None, None),
    ]
    assert_same_rows(
        prices_df.select("record_pos", "trade_date", "close_price"), expected
    )


@pytest.fixture
def landed(tables) -> str:
    symbol_type_pairs = [
        ("BOTH", "SME"),
        ("BOTH", "SM"),
        ("FALLS", "SME"),
        ("LOST", "EQ"),
        (None, "EQ"),
    ]
    bids = [
        {"category": "Category"},
        {"category": ""},
        {"category": "QIB", "noOfTime": 2, "noOfSharesBid": "9"},
    ]
    payloads = [
        response(
            "master",
            [
                make_issue(*pair, f"{day}-Jan-2020")
                for day, pair in enumerate(symbol_type_pairs, start=1)
            ],
            1,
        ),
        make_detail_response(
            2, "BOTH", "EQ", {"issueInfo": info(("Discount", "-")), "bidDetails": bids}
        ),
        make_detail_response(3, "BOTH", "SM", {}),
        make_detail_response(4, "FALLS", "SM", "<html>"),
        make_detail_response(5, "FALLS", "EQ", {"bidDetails": {"category": "lone"}}),
        make_detail_response(6, "LOST", "EQ", "{"),
        make_detail_response(7, "LOST", "BE", {}),
        make_detail_response(8, None, "EQ", {}),
    ]
    return tables(payloads=payloads)


def test_uses_fallback_series_only_when_preferred_series_fails(spark, landed):
    expected = [
        (1, "BOTH", "SM", 3, False),
        (2, "BOTH", "EQ", 2, False),
        (3, "FALLS", "EQ", 5, True),
    ]
    assert_same_rows(ingest.resolve_issue_details(spark, landed), expected)


def test_ingest_writes_issues_and_reports_quarantined_and_unresolved_records(
    spark, landed, out
):
    staged_df = ingest.ingest_issue_details(spark, landed, out)

    assert_same_rows(
        staged_df.select("issue_seq", "discount"), [(1, None), (2, "-"), (3, None)]
    )
    assert_same_rows(get_stored_table(spark, out, "issues_raw").read(), staged_df)
    assert_same_rows(
        get_stored_table(spark, out, "quarantine/responses").read().select("status"),
        [("markup",), ("malformed",)],
    )
    assert {
        row["symbol"]: row["responses_seen"] for row in report(out, "unresolved_issues")
    } == {"LOST": 1, None: 0}


def test_rerun_with_empty_input_removes_bids_table(spark, landed, empty_dir, out):
    bids_df = ingest.ingest_bid_details(spark, landed, out)
    assert_same_rows(bids_df, [(2, 2, "BOTH", "BOTH", "QIB", None, None, "2")])

    assert ingest.ingest_bid_details(spark, empty_dir, out).isEmpty()
    assert not get_stored_table(spark, out, "bids_raw").is_written()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.ingest_issue_details, "issues_raw"),
        (cleaning.stage_issue_text, "issues_raw"),
        (second_source.ingest_performance_pages, "performance"),
    ],
)
def test_empty_input_writes_no_table(spark, empty_dir, out, job, table):
    assert job(spark, empty_dir, out).isEmpty()
    assert not list(Path(out, table).glob("*"))


def test_first_year_and_max_attempts_are_configurable(spark, tables):
    payloads = [
        response(
            "master",
            [
                make_issue("OLD", "EQ", "1-Jan-2015"),
                make_issue("NEW", "EQ", "1-Jan-2020"),
            ],
            1,
        ),
        response("master", [make_issue("RETRIED", "EQ", "1-Jan-2021")], 2, attempt=4),
    ]
    get_issues = partial(ingest.recent_issues, spark, tables(payloads=payloads))
    assert_same_rows(get_issues().select("symbol"), [("NEW",)])
    assert_same_rows(get_issues(first_year=2015).select("symbol"), [("OLD",), ("NEW",)])
    assert_same_rows(
        get_issues(max_attempts=4).select("symbol"), [("NEW",), ("RETRIED",)]
    )


def test_oversized_values_and_deep_nesting_do_not_drop_rows(spark, tables):
    long_string = "x" * 21_000_000
    long_number = "1" * 1100
    nested_array = "[" * 1001 + "]" * 1001
    payloads = [
        response(
            "master",
            [{"symbol": "LONG", "issuePrice": long_string}, 5, {"symbol": "NEXT"}],
            1,
        ),
        response("master", f'[{{"symbol": "DIGITS", "issuePrice": {long_number}}}]', 2),
        response("master", f'[{{"symbol": "DEEP", "other": {nested_array}}}]', 3),
        response("master", '[{"symbol": "ZERO", "issuePrice": -0}]', 4),
        make_detail_response(
            5,
            "A",
            "EQ",
            {"note": long_string, "issueInfo": {"dataList": info(("Discount", "5"))}},
        ),
    ]
    data_dir = tables(payloads=payloads)
    issues_df = ingest.master_issue_list(spark, data_dir).selectExpr(
        "list_pos", "symbol", "length(issue_price)"
    )
    expected = [
        (0, "LONG", len(long_string)),
        (2, "NEXT", None),
        (0, "DIGITS", 1100),
        (0, "DEEP", None),
        (0, "ZERO", 2),
    ]
    assert_same_rows(issues_df, expected)
    assert_same_rows(
        ingest.issue_info_entries(spark, data_dir).select("title", "entry_value"),
        [("Discount", "5")],
    )
