"""Tests for price paths and listing-window series selection, across start dates and on edge-case rows."""

import random
from datetime import date, timedelta

import pytest

from firstbell.operators import price_paths
from firstbell.operators.ordering import with_running_totals
from firstbell.plans import analysis
from firstbell.plans.catalog import get_all_jobs
from tests.support import NAN, assert_same_rows, run_named_query

# One month before the Unix epoch, so the tests cover both negative and positive epoch days.
START_DATE = date(1969, 12, 1)


def make_offering(
    symbol: str | None, day_offset: int, security_type: str = "EQ", **overrides
) -> dict:
    listing = {"listing_date": START_DATE + timedelta(day_offset), "issue_price": 10.0}
    return {"symbol": symbol, "security_type": security_type, **listing, **overrides}


def close(
    symbol: str | None, day_offset: int, price: float | None, series: str | None = "EQ"
) -> dict:
    return {
        "symbol": symbol,
        "series": series,
        "trade_date": START_DATE + timedelta(day_offset),
        "close_price": price,
    }


@pytest.mark.parametrize(
    "name",
    [
        "post_listing_price_path",
        "listing_returns",
        "listing_window_prices",
        "enrich_listing_returns",
    ],
)
def test_listing_window_matches_prices_for_any_start_date(spark, tables, name):
    rng, days = random.Random(0), range(300)
    offerings = [
        make_offering(symbol, day, security_type)
        for day in days
        for symbol in ("HOT", f"S{day}")
        for security_type in ("EQ", "SME")
    ]
    prices = [close("HOT", rng.choice(days), rng.uniform(5, 20)) for _ in range(900)]
    prices += [close("HOT", day, 7.0, "SM") for day in days[::37]]
    for day in days:
        prices += [
            close(f"S{day}", day + 15, 11.0),
            *(close(f"S{day}", day + offset, 3.0, "SM") for offset in (-1, 16)),
        ]
    data_dir = tables(offerings=offerings, prices=prices)
    assert_same_rows(
        get_all_jobs()[name](spark, data_dir), run_named_query(data_dir, name)
    )


def test_medians_handle_extreme_values_duplicate_ids_and_null_keys(spark, tables):
    offerings = [
        make_offering(symbol, 0, issue_seq=1) for symbol in ("A", "A", "B", "C", None)
    ]
    offerings.append(make_offering("A", 0, listing_date=None))
    closes_by_symbol = {
        "A": [10, 1, 20, 10],
        "B": [10, 50, 1, 10.01],
        "C": [1e300, 9e300, 3e300, 1e-300],
        None: [1, 1, 1, 1],
    }
    prices = [
        close(symbol, day, price)
        for symbol, closes in closes_by_symbol.items()
        for day, price in enumerate(closes)
    ]
    prices += [close("A", 1, NAN), close("A", 2, None), close("A", 3, 99, None)]
    prices.append(close("A", 4, 9) | {"trade_date": None})
    expected = [
        (1, 4, 100.0, 100.0, 0.0),
        (2, 4, 355.0, 255.0, 50.0),
        (3, 4, 177.5, 200.0, 75.0),
    ]
    expected.append((4, 4, 75.025, 100.0, 25.0))
    price_path_df = analysis.post_listing_price_path(
        spark, tables(offerings=offerings, prices=prices)
    )
    assert_same_rows(price_path_df, [("Mainboard (EQ)", *row) for row in expected])


def test_only_values_near_median_are_sorted(spark, tables, monkeypatch):
    row_counts = []

    def spy_running_totals(df, *args):
        row_counts.append(df.count())
        return with_running_totals(df, *args)

    monkeypatch.setattr(price_paths, "with_running_totals", spy_running_totals)
    numbers = range(1, 1001)
    prices = [
        close(str(number), day, price)
        for number in numbers
        for day, price in enumerate([100, number])
    ]
    data_dir = tables(
        offerings=[make_offering(str(number), 0) for number in numbers], prices=prices
    )
    assert_same_rows(
        analysis.post_listing_price_path(spark, data_dir),
        run_named_query(data_dir, "post_listing_price_path"),
    )
    assert 0 < sum(row_counts) < 50
