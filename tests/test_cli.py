"""Tests for the command-line interface."""

import re

import pytest

from firstbell.cli import main
from firstbell.plans.catalog import get_all_jobs
from tests.support import assert_same_rows, run_named_query


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_prints_sorted_result(spark, small_dir, capsys):
    main(["volume_by_year", small_dir, "--show", "3"])
    assert re.findall(r"20\d\d", capsys.readouterr().out) == ["2016", "2017", "2018"]


def test_job_reads_output_dir_of_previous_job(spark, small_dir, out, tmp_path):
    main(["stage_issue_text", small_dir, out])
    main(["parse_issue_dates", out, "--save", str(tmp_path / "dates")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "dates")),
        run_named_query(small_dir, "parse_issue_dates"),
    )


def test_job_parameters_are_exposed_as_cli_options(spark, small_dir, tmp_path):
    main(
        [
            "pending_price_requests",
            small_dir,
            "--window-days",
            "3",
            "--save",
            str(tmp_path / "requests"),
        ]
    )
    window_lengths_df = spark.read.parquet(str(tmp_path / "requests")).selectExpr(
        "datediff(to_date, from_date)"
    )
    assert_same_rows(window_lengths_df.distinct(), [(3,)])


def test_error_message_names_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="offerings.parquet"):
        main(["yearly_summary", str(tmp_path)])
