"""Tests for streaming jobs with late-arriving data, redelivery, crashes and restarts."""

import os
import random
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firstbell.plans import analysis, cleaning, enrichment, streams
from firstbell.schemas import RETURN_COLUMNS
from firstbell.sources.output import JobOutput
from firstbell.sources.stored_table import StoredTable
from firstbell.sources.tables import read_table, get_or_create_offerings_table
from firstbell.streaming.closes import LatestCloses, ListingReturns
from firstbell.streaming.responses import IssueDetailJoiner, ResumableEnrichment
from tests.support import (
    NAN,
    build_arrow_table,
    assert_same_rows,
    load,
    response,
    run_named_query,
    get_stored_table,
    to_sorted_tuples,
    write_tables,
)

LISTING_DATE = date(2024, 2, 20)

STREAMED_TABLES = {
    "stream_payload_health": "payloads",
    "stream_resolve_details": "payloads",
    "enrich_resumable": "payloads",
    "stream_bid_book": "bids_raw",
    "stream_price_upsert": "prices",
    "stream_listing_returns": "prices",
    "stream_yearly_summary": "offerings",
}


def append_input_file(data_dir: str, table_name: str, rows: list[dict]) -> None:
    """Write the rows as a new Parquet part file in the table's directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def list_batch_commits(output_dir: str) -> list[Path]:
    return sorted(Path(output_dir).glob("streams/*/*/progress/commits/[0-9]"))


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a micro-batch's final write."""
    last_commit = list_batch_commits(output_dir)[-1]
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_arrival_order_restart_and_batch_replay(
    spark, rough_dir, tables, out, name
):
    job = getattr(streams, name)
    table_name = STREAMED_TABLES[name]
    data_dir = (
        tables()
        if table_name == "offerings"
        else tables(offerings=load(rough_dir, "offerings"))
    )
    rows = load(rough_dir, table_name)
    random.Random(name).shuffle(rows)
    for batch_rows in (rows[::2], rows[1::2]):
        append_input_file(data_dir, table_name, batch_rows)
        job(spark, data_dir, out)

    delete_last_commit(out)
    assert_same_rows(job(spark, data_dir, out), run_named_query(rough_dir, name))
    assert len(list_batch_commits(out)) == 2


def test_backlog_spans_multiple_batches_and_old_files_are_not_skipped(
    spark, tables, out
):
    def make_offerings(*gains: float) -> list[dict]:
        return [
            {"security_type": "EQ", "ipo_year": 2021, "day_gain": gain}
            for gain in gains
        ]

    data_dir = tables()
    for gain in (1.0, 2.0, 3.0):
        append_input_file(data_dir, "offerings", make_offerings(gain))
    streams.stream_yearly_summary(spark, data_dir, out)
    assert len(list_batch_commits(out)) == 3

    append_input_file(data_dir, "offerings", make_offerings(-6.0))
    os.utime(Path(data_dir, "offerings.parquet", "part-3.parquet"), (1e9, 1e9))
    assert_same_rows(
        streams.stream_yearly_summary(spark, data_dir, out),
        [(2021, 4, 0.0, 75.0, 3.0, -6.0)],
    )


def test_modified_source_table_is_fully_reprocessed(spark, tables, out):
    def run_summary() -> list[tuple]:
        return to_sorted_tuples(
            streams.stream_yearly_summary(spark, data_dir, out).select(
                "ipo_year", "mean_gain"
            )
        )

    def make_offering(year: int, gain: float) -> dict:
        return {"security_type": "EQ", "ipo_year": year, "day_gain": gain}

    data_dir = tables(offerings=[make_offering(2020, 1.0)])
    assert run_summary() == [(2020, 1.0)]
    write_tables(Path(data_dir), offerings=[make_offering(2021, -50.0)])
    assert run_summary() == [(2021, -50.0)]

    data_dir = tables()
    append_input_file(data_dir, "offerings", [make_offering(2021, 2.0)])
    assert run_summary() == [(2021, 2.0)]
    pq.write_table(
        build_arrow_table("offerings", [make_offering(2021, 4.0)]),
        f"{data_dir}/offerings.parquet/part-0.parquet",
    )
    assert run_summary() == [(2021, 4.0)]


def test_changing_window_days_recomputes_returns(spark, tables, out):
    closes = {LISTING_DATE: 11.0, LISTING_DATE + timedelta(400): 15.0}
    prices = [
        {"symbol": "A", "series": "EQ", "trade_date": day, "close_price": close}
        for day, close in closes.items()
    ]
    data_dir = tables(
        offerings=[{"symbol": "A", "listing_date": LISTING_DATE, "issue_price": 10.0}]
    )
    for price in prices:
        append_input_file(data_dir, "prices", [price])
    for window_days, week_gain in ((15, 10.0), (900, 50.0)):
        returns_df = streams.stream_listing_returns(
            spark, data_dir, out, window_days=window_days
        )
        assert_same_rows(
            returns_df.select("day_gain", "week_gain"), [(10.0, week_gain)]
        )


def test_changing_first_year_and_max_attempts_recomputes_issue_detail_join(
    spark, tables, out
):
    def resolve_details(**options: int):
        return streams.stream_resolve_details(spark, data_dir, out, **options).select(
            "symbol", "detail_payload_id"
        )

    issues = [
        {"symbol": "OLD", "ipoStartDate": "1-Jan-2015"},
        {"symbol": "NEW", "ipoStartDate": "1-Jan-2020"},
    ]
    data_dir = tables()
    retried_detail = response("detail", {}, 2, attempt=4, symbol="NEW", series="EQ")
    append_input_file(
        data_dir, "payloads", [response("master", issues, 1), retried_detail]
    )
    assert_same_rows(resolve_details(), [("NEW", None)])
    assert_same_rows(
        resolve_details(first_year=2015, max_attempts=4), [("OLD", None), ("NEW", 2)]
    )


def test_stored_table_is_streamed_in_place_including_changes(
    spark, small_dir, tmp_path, out
):
    upstream_dir = str(tmp_path / "built")
    for upstream_job in (cleaning.refresh_offerings, enrichment.enrich_listing_returns):
        upstream_job(spark, small_dir, upstream_dir)
        expected = analysis.yearly_summary(spark, upstream_dir).drop("median_gain")
        assert_same_rows(
            streams.stream_yearly_summary(spark, upstream_dir, out), expected
        )
    assert not list(Path(out).glob("streams/*/*/inbox"))


def test_offerings_with_duplicate_issue_seq_get_separate_returns(spark, tables):
    shared_fields = {"issue_seq": 1, "listing_date": LISTING_DATE}
    offerings = [
        {"symbol": "A", "issue_price": 10.0, **shared_fields},
        {"symbol": "B", "issue_price": 100.0, **shared_fields},
    ]
    closes = [("A", 12.0), ("B", 150.0), ("B", 200.0)]
    prices = [
        {
            "symbol": symbol,
            "series": "EQ",
            "trade_date": LISTING_DATE,
            "close_price": close,
        }
        for symbol, close in closes
    ]
    returns_df = streams.stream_listing_returns(
        spark, tables(offerings=offerings, prices=prices)
    )
    assert_same_rows(
        returns_df.select("day_gain", "week_gain"), [(20.0, 20.0), (50.0, 100.0)]
    )


def test_scores_are_appended_exactly_once_on_batch_replay(
    spark, small_dir, empty_dir, out
):
    initial_scores = streams.stream_score_offerings(spark, small_dir, out).toArrow()
    assert len(list_batch_commits(out)) == 3
    delete_last_commit(out)
    assert_same_rows(
        streams.stream_score_offerings(spark, small_dir, out), initial_scores
    )
    assert streams.stream_score_offerings(spark, empty_dir).isEmpty()


def test_enrichment_resumes_after_mid_batch_crash(spark, data_dir, out, monkeypatch):
    original_upsert = StoredTable.upsert
    ledger_writes = []

    def fail_third_ledger_upsert(table: StoredTable, *args, **kwargs):
        if table.folder.name.endswith("ledger"):
            ledger_writes.append(table)
            if len(ledger_writes) == 3:
                raise RuntimeError("stopped on purpose")
        return original_upsert(table, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "upsert", fail_third_ledger_upsert)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        streams.enrich_resumable(spark, data_dir, out)
    assert len(list_batch_commits(out)) == 2

    assert_same_rows(
        streams.enrich_resumable(spark, data_dir, out),
        run_named_query(data_dir, "enrich_resumable"),
    )
    assert len(ledger_writes) == 4
    expected_unchanged = run_named_query(
        data_dir, "offerings_without_nan"
    ).drop_columns(list(RETURN_COLUMNS))
    assert_same_rows(
        get_stored_table(spark, out, "offerings").read().drop(*RETURN_COLUMNS),
        expected_unchanged,
    )


def test_preferred_price_response_fully_replaces_earlier_one(spark, tables, out):
    def make_response(payload_id: int, series: str, body) -> dict:
        return response(
            "prices",
            body,
            payload_id,
            payload_id=payload_id,
            symbol="A",
            series=series,
            from_date=LISTING_DATE,
        )

    def make_body(*closes: float | None) -> dict:
        days = (str(LISTING_DATE + timedelta(day)) for day in range(len(closes)))
        daily_closes = zip(days, closes, strict=True)
        return {
            "data": [
                {"CH_TIMESTAMP": day, "CH_CLOSING_PRICE": close}
                for day, close in daily_closes
            ]
        }

    def run_enrichment():
        return streams.enrich_resumable(spark, data_dir, out).select(*RETURN_COLUMNS)

    offering = {
        "symbol": "A",
        "security_type": "SME",
        "listing_date": LISTING_DATE,
        "issue_price": 10.0,
        "week_close": 7.0,
    }
    data_dir = tables(offerings=[offering])
    append_input_file(
        data_dir,
        "payloads",
        [
            make_response(1, "SM", {}),
            make_response(2, "SM", "<html>"),
            make_response(3, "EQ", make_body(11, 12)),
        ],
    )
    assert_same_rows(run_enrichment(), [(11.0, 12.0, 10.0, 20.0)])
    append_input_file(
        data_dir, "payloads", [make_response(4, "SM", make_body(15, None))]
    )
    assert_same_rows(run_enrichment(), [(15.0, 7.0, 50.0, None)])

    quarantined_df = (
        get_stored_table(spark, out, "quarantine/price_responses")
        .read()
        .select("payload_id", "status")
    )
    assert_same_rows(quarantined_df, [(1, "no_dated_records"), (2, "markup")])


def test_streams_share_output_dir_and_preserve_refresh_changes_between_runs(
    spark, tables, out
):
    existing_fields = {
        "start_date": date(2024, 2, 12),
        "listing_date": LISTING_DATE,
        "issue_price": 10.0,
    }
    updated_fields = {
        "start_date": "2024-02-12",
        "listing_date": str(LISTING_DATE),
        "registrar": "new",
    }
    data_dir = tables(
        offerings=[
            {"symbol": "SAME", **existing_fields},
            {"symbol": "REPRICED", **existing_fields},
        ],
        issues_raw=[
            {"symbol": "SAME", "issue_price": "10", **updated_fields},
            {"symbol": "REPRICED", **updated_fields},
        ],
        bids_raw=[],
    )
    append_input_file(data_dir, "payloads", [])
    streams.enrich_resumable(spark, data_dir, out)
    cleaning.refresh_offerings(spark, data_dir, out)

    body = {"data": [{"CH_TIMESTAMP": str(LISTING_DATE), "CH_CLOSING_PRICE": 12}]}
    make_response = partial(
        response, "prices", body, series="EQ", from_date=LISTING_DATE
    )
    append_input_file(
        data_dir,
        "payloads",
        [make_response(1, symbol="SAME"), make_response(2, symbol="REPRICED")],
    )
    assert (
        streams.stream_payload_health(spark, data_dir, out).first().response_count == 2
    )
    streams.enrich_resumable(spark, data_dir, out)

    offerings = (
        get_stored_table(spark, out, "offerings")
        .read()
        .select("symbol", "registrar", "day_gain")
    )
    assert_same_rows(offerings, [("SAME", "new", 20.0), ("REPRICED", "new", None)])


def make_price_response(
    payload_id: int, symbol: str, close: float | None, trade_date: date = LISTING_DATE
) -> dict:
    body = {"data": [{"CH_TIMESTAMP": str(trade_date), "CH_CLOSING_PRICE": close}]}
    return response(
        "prices",
        body,
        payload_id,
        payload_id=payload_id,
        symbol=symbol,
        series="EQ",
        from_date=trade_date,
    )


def test_enriches_new_rows_and_preserves_rows_enriched_by_another_job(
    spark, tables, out
):
    staged_fields = {
        "start_date": "2024-02-12",
        "listing_date": str(LISTING_DATE),
        "issue_price": "10",
    }
    data_dir = tables(
        offerings=[
            {"symbol": "OTHER", "listing_date": LISTING_DATE, "issue_price": 10.0}
        ],
        issues_raw=[
            {"symbol": "EARLY", **staged_fields},
            {"symbol": "LATE", **staged_fields},
        ],
        bids_raw=[],
        prices=[
            {
                "symbol": "OTHER",
                "series": "EQ",
                "trade_date": LISTING_DATE,
                "close_price": 12.0,
            }
        ],
    )

    def enrich_and_collect_gains() -> dict:
        return dict(
            streams.enrich_resumable(spark, data_dir, out)
            .select("symbol", "day_gain")
            .collect()
        )

    append_input_file(
        data_dir,
        "payloads",
        [make_price_response(5, "EARLY", 15), make_price_response(6, "OTHER", None)],
    )
    assert enrich_and_collect_gains() == {"OTHER": None}
    cleaning.refresh_offerings(spark, data_dir, out)
    enrichment.enrich_listing_returns(spark, data_dir, out)
    assert enrich_and_collect_gains() == {"OTHER": 20.0, "EARLY": 50.0, "LATE": None}
    append_input_file(
        data_dir,
        "payloads",
        [make_price_response(1, "OTHER", None), make_price_response(7, "LATE", 5)],
    )
    assert enrich_and_collect_gains() == {"OTHER": 20.0, "EARLY": 50.0, "LATE": -50.0}


@pytest.mark.parametrize(
    "name", ["enrichment", "pairings", "closes", "listing_returns"]
)
def test_micro_batch_reads_only_affected_partitions(spark, tables, out, name):
    listing_dates = {"OLD": date(2020, 1, 20), "NEW": LISTING_DATE}
    offerings = [
        {"symbol": symbol, "listing_date": day, "issue_price": 10.0}
        for symbol, day in listing_dates.items()
    ]
    output = JobOutput(spark, out)
    data_dir = tables(offerings=offerings)
    job = {
        "enrichment": lambda: ResumableEnrichment(
            output, get_or_create_offerings_table(output, data_dir)
        ),
        "pairings": lambda: IssueDetailJoiner(output),
        "closes": lambda: LatestCloses(output),
        "listing_returns": lambda: ListingReturns(
            output, read_table(spark, data_dir, "offerings")
        ),
    }[name]()

    def apply_batch(batch_id: int, symbol: str) -> None:
        price_row = {
            "price_seq": batch_id,
            "symbol": symbol,
            "series": "EQ",
            "trade_date": listing_dates[symbol],
            "close_price": 1.0,
        }
        batch_dir = tables(
            prices=[price_row],
            payloads=[make_price_response(batch_id, symbol, 1, listing_dates[symbol])],
        )
        job.apply(
            read_table(
                spark,
                batch_dir,
                "payloads" if name in ("enrichment", "pairings") else "prices",
            ),
            batch_id,
        )

    apply_batch(1, "OLD")
    other_partition_files = {
        file: file.read_bytes()
        for file in Path(out).rglob("*.parquet")
        if "=2024" not in str(file)
    }
    for file in other_partition_files:
        file.write_text("deliberately corrupted, so that reading it fails")
    apply_batch(10**9, "NEW")
    apply_batch(10**9 + 1, "NEW")
    for file, content in other_partition_files.items():
        file.write_bytes(content)
    assert other_partition_files and job.result().count() == (
        0 if name == "pairings" else 2
    )


def test_late_arriving_earlier_attempt_retracts_page_and_detail(spark, tables, out):
    def make_master_page(payload_id: int, attempt: int, *symbols: str | None) -> dict:
        issues = [
            {"symbol": symbol, "ipoStartDate": "1-Jan-2020"} for symbol in symbols
        ]
        return response("master", issues, 1, payload_id=payload_id, attempt=attempt)

    def make_detail(payload_id: int, attempt: int, symbol: str) -> dict:
        return response(
            "detail",
            {},
            2,
            payload_id=payload_id,
            attempt=attempt,
            symbol=symbol,
            series="SM",
        )

    data_dir = tables()
    append_input_file(
        data_dir,
        "payloads",
        [make_master_page(1, 2, "A", "B", None), make_detail(2, 2, "A")],
    )
    expected = [(1, 0, "A", "SM", 2), (1, 1, "B", None, None), (1, 2, None, None, None)]
    assert_same_rows(streams.stream_resolve_details(spark, data_dir, out), expected)

    append_input_file(data_dir, "payloads", [make_master_page(3, 1, "B", "A")])
    expected = [(3, 0, "B", None, None), (3, 1, "A", "SM", 2)]
    assert_same_rows(streams.stream_resolve_details(spark, data_dir, out), expected)

    append_input_file(data_dir, "payloads", [make_detail(4, 1, "B")])
    expected = [(3, 0, "B", "SM", 4), (3, 1, "A", None, None)]
    assert_same_rows(streams.stream_resolve_details(spark, data_dir, out), expected)


def test_price_upsert_keeps_latest_non_missing_close(spark, tables, out):
    def make_prices(*rows: tuple) -> list[dict]:
        columns = ("price_seq", "symbol", "close_price")
        return [
            {
                "series": "EQ",
                "trade_date": LISTING_DATE,
                **dict(zip(columns, row, strict=True)),
            }
            for row in rows
        ]

    data_dir = tables()
    append_input_file(
        data_dir,
        "prices",
        make_prices(
            (11, "FIXED", 1.0),
            (12, "STALE", 1.0),
            (13, "BLANKED", 1.0),
            (14, "FILLED", NAN),
        ),
    )
    streams.stream_price_upsert(spark, data_dir, out)
    append_input_file(
        data_dir,
        "prices",
        make_prices(
            (21, "FIXED", 2.0),
            (2, "STALE", 2.0),
            (23, "BLANKED", None),
            (4, "FILLED", 2.0),
        ),
    )
    append_input_file(data_dir, "prices", make_prices((30, None, 2.0)))

    closes_df = streams.stream_price_upsert(spark, data_dir, out).select(
        "symbol", "close_price", "price_seq"
    )
    assert_same_rows(
        closes_df,
        [
            ("FIXED", 2.0, 21),
            ("STALE", 1.0, 12),
            ("BLANKED", 1.0, 13),
            ("FILLED", 2.0, 4),
        ],
    )
    assert_same_rows(
        get_stored_table(spark, out, "quarantine/prices").read().select("price_seq"),
        [(30,)],
    )
