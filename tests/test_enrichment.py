"""Tests for computing listing returns from price history, using hand-written rows."""

import json
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firstbell.operators import price_windows
from firstbell.plans import enrichment
from firstbell.schemas import RETURN_COLUMNS
from tests.support import (
    NAN,
    assert_same_rows,
    get_executed_plan,
    run_named_query,
    get_stored_table,
)

LISTING_DATE = date(2024, 2, 20)


def make_offering(
    symbol: str | None, security_type: str | None = "EQ", **overrides
) -> dict:
    return {
        "symbol": symbol,
        "security_type": security_type,
        "listing_date": LISTING_DATE,
        "issue_price": 10.0,
        **overrides,
    }


def make_price(
    symbol: str | None, day_offset: int, close_price: float | None, series: str = "EQ"
) -> dict:
    return {
        "symbol": symbol,
        "series": series,
        "trade_date": LISTING_DATE + timedelta(day_offset),
        "close_price": close_price,
    }


def test_window_spans_sixteen_days_for_any_listing_date(spark, tables):
    offerings = [
        make_offering("A", listing_date=LISTING_DATE + timedelta(offset))
        for offset in range(17)
    ]
    prices = [make_price("A", day, float(day)) for day in range(-2, 40)]
    window_prices_df = enrichment.listing_window_prices(
        spark, tables(offerings=offerings, prices=prices)
    )
    expected = [
        (offset + 1, float(offset + day)) for offset in range(17) for day in range(16)
    ]
    assert_same_rows(window_prices_df.select("issue_seq", "close_price"), expected)


def test_selects_series_and_day_and_week_closes(spark, tables):
    offerings = [
        make_offering("LONG"),
        make_offering("GAP"),
        make_offering("REPEAT"),
        make_offering("BOTH", "SME"),
        make_offering("BOTH", "SM"),
        make_offering("LONG", "SME", issue_price=0.0),
        make_offering("SMONLY", None),
        make_offering(None),
        make_offering("LONG", day_gain=1.0),
    ]
    prices = [make_price("LONG", day, 10.0 + day) for day in range(7, 0, -1)]
    prices += [make_price("GAP", 0, NAN), make_price("GAP", 1, 12.0)]
    prices += [
        make_price("REPEAT", 0, float(close_price)) for close_price in range(20, 30)
    ]
    prices += [
        make_price("BOTH", 0, 30.0),
        make_price("BOTH", 9, None, "SM"),
        make_price("SMONLY", 0, 5.0, "SM"),
        make_price(None, 0, 5.0),
    ]

    returns_df = enrichment.listing_returns(
        spark, tables(offerings=offerings, prices=prices)
    )
    assert_same_rows(
        returns_df.select("issue_seq", "series", "record_count", *RETURN_COLUMNS),
        [
            (1, "EQ", 7, 11.0, 15.0, 10.0, 50.0),
            (2, "EQ", 2, None, 12.0, None, 20.0),
            (3, "EQ", 10, 20.0, 24.0, 100.0, 140.0),
            (4, "SM", 1, None, None, None, None),
            (5, "EQ", 1, 30.0, 30.0, 200.0, 200.0),
            (6, "EQ", 7, 11.0, 15.0, None, None),
        ],
    )


@pytest.mark.parametrize(
    "name", ["listing_window_prices", "listing_returns", "enrichment_coverage"]
)
def test_saturated_key_filter_does_not_change_results(
    spark, rough_dir, many_partitions, monkeypatch, name
):
    monkeypatch.setattr(
        price_windows, "maybe_among", partial(price_windows.maybe_among, words=1)
    )
    result_df = getattr(enrichment, name)(spark, rough_dir)
    assert all(
        "LeftSemi" in line
        for line in get_executed_plan(result_df).splitlines()
        if "BroadcastHashJoin" in line
    )
    assert_same_rows(result_df, run_named_query(rough_dir, name))


def test_window_length_is_configurable(spark, tables):
    data_dir = tables(
        offerings=[make_offering("A")],
        prices=[make_price("A", day, 10.0 + day) for day in (0, 3, 20, 70, 71)],
    )
    for window_days, expected in ((0, (1, 10.0)), (15, (2, 13.0)), (70, (4, 80.0))):
        returns_df = enrichment.listing_returns(
            spark, data_dir, window_days=window_days
        )
        assert_same_rows(returns_df.select("record_count", "week_close"), [expected])


def run_enrichment(spark, data_dir: str, output_dir: str | None = None):
    return enrichment.enrich_listing_returns(spark, data_dir, output_dir).select(
        "issue_seq", *RETURN_COLUMNS
    )


def read_enrichment_report(output_dir: str) -> dict:
    return json.loads(Path(output_dir, "reports", "enrichment.json").read_text())


def test_nulls_do_not_overwrite_existing_values_and_rerun_is_noop(spark, tables, out):
    offerings = [
        make_offering("A", week_close=99.0, week_gain=1.0, registrar="kept"),
        make_offering("A", day_close=NAN, day_gain=3.0),
        make_offering("A", issue_price=0.0),
    ]
    data_dir = tables(
        offerings=offerings, prices=[make_price("A", 0, 12.0), make_price("A", 1, None)]
    )
    expected = [
        (1, 12.0, 99.0, 20.0, 1.0),
        (2, None, None, 3.0, None),
        (3, 12.0, None, None, None),
    ]

    assert_same_rows(run_enrichment(spark, data_dir, out), expected)
    assert read_enrichment_report(out) == {"changed_rows": 2, "filled_day_gains": 1}
    table = get_stored_table(spark, out, "offerings")
    assert table.read().filter("issue_seq = 1").first().registrar == "kept"

    folders_before_rerun = table.data_folders()
    assert_same_rows(run_enrichment(spark, data_dir, out), expected)
    assert read_enrichment_report(out) == {"changed_rows": 0, "filled_day_gains": 0}
    assert table.data_folders() == folders_before_rerun


def test_adds_missing_return_columns(spark, tables):
    data_dir = tables(offerings=[make_offering("A")], prices=[make_price("A", 0, 12.0)])
    path = f"{data_dir}/offerings.parquet"
    pq.write_table(pq.read_table(path).drop_columns(list(RETURN_COLUMNS)), path)
    assert_same_rows(run_enrichment(spark, data_dir), [(1, 12.0, 12.0, 20.0, 20.0)])
