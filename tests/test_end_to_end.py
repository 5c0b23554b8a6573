"""Tests for multi-stage pipelines, checked against the individual jobs' reference SQL run in sequence."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from firstbell.plans import analysis, cleaning, end_to_end, ingest, streams
from firstbell.schemas import RETURN_COLUMNS
from tests.support import (
    assert_same_rows,
    load,
    to_records,
    report,
    run_named_query,
    get_stored_table,
    write_tables,
)


@pytest.fixture
def expected_summary(tables):
    """Return a function that computes the expected summary by running each job's reference SQL in sequence."""

    def compute_summary(data_dir: str) -> pa.Table:
        bids = run_named_query(data_dir, "ingest_bid_details").sort_by(
            [("issue_seq", "ascending"), ("bid_pos", "ascending")]
        )
        staging_dir = tables(
            issues_raw=to_records(run_named_query(data_dir, "ingest_issue_details")),
            bids_raw=to_records(bids),
        )
        offerings = run_named_query(staging_dir, "build_offerings")
        returns = run_named_query(
            tables(
                offerings=to_records(offerings), payloads=load(data_dir, "payloads")
            ),
            "enrich_resumable",
        )
        enriched_dir = tables(
            offerings=to_records(
                offerings.join(returns.drop_columns("symbol"), "issue_seq")
            )
        )

        summary = run_named_query(enriched_dir, "yearly_summary")
        medians_by_year = (
            run_named_query(enriched_dir, "listed_offerings")
            .to_pandas()
            .groupby("ipo_year")["total_subscription"]
            .median()
        )
        aligned_medians = np.array(
            [medians_by_year[year] for year in summary["ipo_year"].to_pylist()], float
        )
        return summary.append_column(
            "median_total_subscription", pa.array(aligned_medians, from_pandas=True)
        )

    return compute_summary


@pytest.mark.parametrize("data", ["rough_dir", "empty_dir"])
def test_pipeline_runs_all_stages(request, spark, expected_summary, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        end_to_end.responses_to_yearly_summary(spark, data_dir),
        expected_summary(data_dir),
    )


def test_failed_run_resumes_without_rerunning_completed_stages(
    spark, data_dir, expected_summary, out, monkeypatch
):
    def simulate_failure(*args):
        raise RuntimeError("stopped on purpose")

    def get_data_folders(table_name: str) -> list:
        return get_stored_table(spark, out, table_name).data_folders()

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(end_to_end.merging, "merge_offerings", simulate_failure)
        end_to_end.responses_to_yearly_summary(spark, data_dir, out)
    with pytest.raises(ValueError, match="validate, ingest, merge$"):
        end_to_end.responses_to_yearly_summary(spark, data_dir, out, stage="enrich")
    staged_folders = get_data_folders("issues_raw")

    expected = expected_summary(data_dir)
    assert_same_rows(
        end_to_end.responses_to_yearly_summary(spark, data_dir, out), expected
    )
    assert get_data_folders("issues_raw") == staged_folders
    assert (
        len(report(out, "unresolved_issues"))
        == run_named_query(data_dir, "unresolved_issues").num_rows
    )
    failed_responses = [
        row
        for row in to_records(run_named_query(data_dir, "validate_payloads"))
        if row["status"] != "ok"
    ]
    assert len(report(out, "failed_responses")) == len(failed_responses)

    assert (
        "day_gain"
        not in end_to_end.responses_to_yearly_summary(
            spark, data_dir, out, stage="merge"
        ).columns
    )
    assert_same_rows(
        end_to_end.responses_to_yearly_summary(spark, data_dir, out), expected
    )
    assert get_data_folders("issues_raw") == staged_folders


def test_completed_pipeline_reruns_when_responses_or_settings_change(
    spark, small_dir, tables, expected_summary, out
):
    data_dir = tables(payloads=[])
    assert end_to_end.responses_to_yearly_summary(spark, data_dir, out).isEmpty()
    write_tables(Path(data_dir), payloads=load(small_dir, "payloads"))
    assert_same_rows(
        end_to_end.responses_to_yearly_summary(spark, data_dir, out),
        expected_summary(small_dir),
    )
    assert end_to_end.responses_to_yearly_summary(
        spark, data_dir, out, first_year=2100
    ).isEmpty()


def test_individual_jobs_run_in_sequence_produce_report(
    spark, small_dir, expected_summary, out
):
    ingest.ingest_issue_details(spark, small_dir, out)
    ingest.ingest_bid_details(spark, small_dir, out)
    cleaning.build_offerings(spark, out, out)
    streams.enrich_resumable(spark, small_dir, out)
    analysis.analysis_report(spark, out, out)
    expected = expected_summary(small_dir).drop_columns("median_total_subscription")
    assert expected.num_rows
    assert_same_rows(spark.read.parquet(f"{out}/charts/yearly_summary"), expected)


def replace_return_columns(offerings: pa.Table, enriched: pa.Table) -> pa.Table:
    return_columns = list(RETURN_COLUMNS)
    return offerings.drop_columns(return_columns).join(
        enriched.select(["issue_seq", *return_columns]), "issue_seq"
    )


def test_updates_offerings_incrementally_from_responses(spark, rough_dir, tables, out):
    def compute_expected_offerings(offerings: pa.Table) -> pa.Table:
        bids = run_named_query(data_dir, "ingest_bid_details").sort_by(
            [("issue_seq", "ascending"), ("bid_pos", "ascending")]
        )
        issues = run_named_query(data_dir, "ingest_issue_details")
        staging_dir = tables(
            issues_raw=to_records(issues),
            bids_raw=to_records(bids),
            offerings=to_records(offerings),
        )
        refreshed = run_named_query(staging_dir, "refresh_offerings").drop_columns(
            "action"
        )
        enrichment_input_dir = tables(
            offerings=to_records(refreshed), payloads=load(data_dir, "payloads")
        )
        return replace_return_columns(
            refreshed, run_named_query(enrichment_input_dir, "enrich_resumable")
        )

    data_dir = tables(offerings=load(rough_dir, "offerings"), payloads=[])
    payloads = load(rough_dir, "payloads")
    expected = run_named_query(data_dir, "offerings_without_nan")
    assert_same_rows(
        end_to_end.update_offerings_from_responses(spark, data_dir, out), expected
    )
    for received_payloads in (payloads[::2], payloads):
        write_tables(Path(data_dir), payloads=received_payloads)
        expected = compute_expected_offerings(expected)
        assert_same_rows(
            end_to_end.update_offerings_from_responses(spark, data_dir, out), expected
        )
    assert_same_rows(
        end_to_end.update_offerings_from_responses(spark, data_dir, out), expected
    )
    assert (
        expected.num_rows
        == len(set(expected["issue_seq"]))
        > len(load(rough_dir, "offerings"))
    )
    assert report(out, "failed_responses") and report(out, "unresolved_issues")


@pytest.mark.parametrize("data", ["rough_dir", "empty_dir"])
def test_publishes_report_before_and_after_refresh(request, spark, tables, out, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    offerings = run_named_query(data_dir, "offerings_without_nan")
    batch = {name: load(data_dir, name) for name in ("issues_raw", "bids_raw")}
    for run_no in (1, 2):
        enrichment_input_dir = tables(
            offerings=to_records(offerings), prices=load(data_dir, "prices")
        )
        enriched = replace_return_columns(
            offerings, run_named_query(enrichment_input_dir, "enrich_listing_returns")
        )
        snapshot_dir = tables(offerings=to_records(enriched), **batch)
        expected += [
            (run_no, *row.values())
            for row in to_records(run_named_query(snapshot_dir, "gain_by_period"))
        ]
        offerings = run_named_query(snapshot_dir, "refresh_offerings")

    assert_same_rows(end_to_end.refresh_and_republish(spark, data_dir, out), expected)
    for chart in ("yearly_summary", "gain_overview"):
        assert_same_rows(
            spark.read.parquet(f"{out}/charts/{chart}"),
            run_named_query(snapshot_dir, chart),
        )


def test_refresh_counts_duplicate_offerings_and_those_with_null_symbol_or_year(
    spark, tables
):
    base_offering = {
        "security_type": "EQ",
        "ipo_year": 2024,
        "listing_date": date(2024, 2, 20),
        "issue_price": 10.0,
    }
    duplicate_offering = {
        **base_offering,
        "issue_seq": 9,
        "symbol": "B",
        "day_gain": -10.0,
    }
    base_price = {"series": "EQ", "trade_date": date(2024, 2, 20), "close_price": 15.0}
    data_dir = tables(
        offerings=[
            {**base_offering, "symbol": "A", "ipo_year": None},
            base_offering,
            duplicate_offering,
            duplicate_offering,
        ],
        prices=[{**base_price, "symbol": "A"}, base_price],
        issues_raw=[{"symbol": "A"}],
        bids_raw=[],
    )
    year_row = ("2024", 2, -10.0, -10.0, 0.0, 100.0, -10.0, -10.0)
    overall_row = ("all", 3, 10.0, -10.0, 100 / 3, 200 / 3, 50.0, -10.0)
    expected = [(run_no, *row) for run_no in (1, 2) for row in (year_row, overall_row)]
    assert_same_rows(end_to_end.refresh_and_republish(spark, data_dir), expected)
