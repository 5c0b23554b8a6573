"""Check that approximate aggregations stay within their error bounds."""

import math
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from firstbell.plans import analysis, evaluation, modelling, quality
from tests.support import load, to_records, compute_roc_auc, run_named_query


@pytest.fixture(params=["large_dir", "rough_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_key(rows: list[dict], key_func) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def assert_within_rank_tolerance(
    estimate: float, values: list[float], quantile: float
) -> None:
    values, count = np.array(values), len(values)
    assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_approx_gain_quartiles(spark, folder):
    listings_by_year = group_by_key(
        to_records(run_named_query(folder, "listed_offerings")),
        lambda row: row["ipo_year"],
    )
    estimates = to_records(analysis.approx_gain_quartiles(spark, folder))
    assert {row["ipo_year"] for row in estimates} == listings_by_year.keys() - {None}
    for row in estimates:
        gains = [listing["day_gain"] for listing in listings_by_year[row["ipo_year"]]]
        assert row["listed_count"] == len(gains)
        for name, quantile in (("q1", 0.25), ("median_gain", 0.5), ("q3", 0.75)):
            assert_within_rank_tolerance(row[name], gains, quantile)


def test_approx_feature_medians(spark, folder):
    train_rows = [
        row
        for row in to_records(run_named_query(folder, "split_features"))
        if row["split_name"] == "train"
    ]
    estimates = to_records(modelling.approx_feature_medians(spark, folder))
    assert len(estimates) == 9
    for row in estimates:
        values = [
            example[row["feature"]]
            for example in train_rows
            if example[row["feature"]] is not None
        ]
        assert (row["value_count"], row["missing_count"]) == (
            len(values),
            len(train_rows) - len(values),
        )
        if values:
            assert_within_rank_tolerance(row["median_estimate"], values, 0.5)
        else:
            assert row["median_estimate"] is None


def assert_roc_auc_estimates(spark, data_dir: str) -> None:
    groups = group_by_key(
        to_records(run_named_query(data_dir, "logged_cases")),
        lambda row: (row["model_name"], row["scored_at"].year),
    )
    estimates = to_records(evaluation.approx_roc_auc(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        predictions = groups[row["model_name"], row["score_year"]]
        labels = [pred["label"] for pred in predictions]
        assert (row["positives"], row["negatives"]) == (
            labels.count(1),
            labels.count(0),
        )
        assert row["roc_auc"] == pytest.approx(
            compute_roc_auc(labels, [pred["p_gain"] for pred in predictions]), abs=0.003
        )


def test_approx_roc_auc(spark, folder):
    assert_roc_auc_estimates(spark, folder)


def test_approx_roc_auc_with_scores_too_close_for_fixed_bins(spark, tables):
    rng = random.Random(2)
    gains = [rng.gauss(0, 1) for _ in range(6000)]
    log_rows = [
        {
            "model_name": "timid",
            "p_gain": 0.6 + rng.gauss(gain, 1) * 1e-9,
            "actual_gain": gain,
        }
        for gain in gains
    ]
    log_rows.append({"model_name": "one label", "p_gain": 0.3, "actual_gain": 1.0})
    assert_roc_auc_estimates(
        spark,
        tables(
            score_log=[{**row, "scored_at": datetime(2024, 1, 1)} for row in log_rows]
        ),
    )


def test_approx_price_coverage(spark, folder):
    rows_with_keys = [
        row
        for row in load(folder, "prices")
        if row["trade_date"] and row["series"] is not None
    ]
    groups = group_by_key(
        rows_with_keys, lambda row: (row["trade_date"].year, row["series"])
    )
    estimates = to_records(quality.approx_price_coverage(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        prices = groups[row["trade_year"], row["series"]]
        filled_count = sum(
            price["close_price"] is not None and not math.isnan(price["close_price"])
            for price in prices
        )
        assert (row["record_count"], row["filled_count"]) == (len(prices), filled_count)
        symbols = {price["symbol"] for price in prices} - {None}
        assert row["symbol_estimate"] == pytest.approx(len(symbols), rel=0.05, abs=2)
