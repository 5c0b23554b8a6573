"""Physical plan checks, with automatic broadcast joins disabled to match the plans chosen for large data."""

import re

import pytest

from firstbell.operators.merging import merge_offerings
from firstbell.plans import steps
from firstbell.plans.catalog import get_all_jobs
from firstbell.sources.output import JobOutput
from firstbell.sources.tables import read_table, get_or_create_offerings_table
from firstbell.streaming.closes import ListingReturns
from tests.support import get_executed_plan, capture_executed_plans

pytestmark = pytest.mark.usefixtures("many_partitions")

# Maximum shuffles per job: (in the returned plan, in total including eagerly executed steps).
EXPECTED_SHUFFLES = {
    "parse_issue_amounts": (0, 0),
    "parse_issue_dates": (0, 0),
    "clean_bids": (0, 0),
    "subscription_gain_points": (0, 0),
    "gain_outliers_by_year": (0, 2),
    "model_features": (0, 0),
    "chronological_split": (0, 4),
    "bids_by_symbol": (1, 1),
    "metric_correlations": (1, 1),
    "issue_info_fields": (1, 3),
    "price_records": (1, 3),
    "rolling_mean_gain": (1, 5),
    "population_sizes": (2, 2),
    "enrichment_coverage": (8, 9),
    "listing_window_prices": (8, 10),
}


@pytest.fixture
def plan(spark, small_dir):
    return lambda name: get_executed_plan(get_all_jobs()[name](spark, small_dir))


@pytest.fixture
def all_plans(spark, small_dir, settings):
    settings(
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return lambda name: capture_executed_plans(
        spark, lambda: get_all_jobs()[name](spark, small_dir)
    )


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_nested_loop_joins_and_python_udfs(
    plan, all_plans, name
):
    for plan_text, max_shuffles in zip(
        (plan(name), all_plans(name)), EXPECTED_SHUFFLES[name], strict=True
    ):
        assert (
            "Scan" in plan_text
            and len(re.findall(r"- Exchange ", plan_text)) <= max_shuffles
        )
        assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "listing_returns",
        "listing_window_prices",
        "enrich_listing_returns",
        "enrichment_coverage",
        "audit_stored_returns",
        "staged_to_yearly_summary",
    ],
)
def test_prices_are_scanned_once_with_date_pushdown_and_semi_join_filter(
    all_plans, name
):
    plan_text = all_plans(name)
    (scan,) = [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "prices.parquet" in line
    ]
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(trade_date,20.*LessThanOrEqual\(trade_date,20",
        scan,
    )
    assert re.search("BroadcastHashJoin.*xxhash64.*LeftSemi", plan_text)


@pytest.mark.parametrize(
    "name", ["staged_to_yearly_summary", "listing_returns", "listing_window_prices"]
)
def test_listing_window_joins_use_sort_merge_despite_small_size_estimates(
    all_plans, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    joins = re.findall(
        r"(\w+Join)\S* \[(?:coalesce\()?symbol#[^]]*?(trade_date|listing_date)#",
        all_plans(name),
    )
    assert set(joins) == {
        ("SortMergeJoin", "trade_date"),
        ("SortMergeJoin", "listing_date"),
    }


def test_listing_window_is_shuffled_as_one_row_and_joined_prices_are_not_reshuffled(
    all_plans,
):
    plan_text = all_plans("post_listing_price_path")
    assert "offset#" not in plan_text
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(symbol#\d+, listing_date#", plan_text
            )
        )
        == 1
    )


def test_price_micro_batch_does_not_broadcast_offerings_or_stored_returns(
    spark, small_dir, out, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "10m",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    job = ListingReturns(
        JobOutput(spark, out), read_table(spark, small_dir, "offerings")
    )
    prices = read_table(spark, small_dir, "prices")
    job.apply(prices.filter("price_seq % 2 = 0"), 0)

    def run_second_batch():
        job.apply(prices.filter("price_seq % 2 = 1"), 1)
        return job.result()

    joins = re.findall(
        r"(\w+Join)\S* \[.*\], (Inner|LeftOuter)",
        capture_executed_plans(spark, run_second_batch),
    )
    assert set(joins) == {("SortMergeJoin", "Inner"), ("SortMergeJoin", "LeftOuter")}


def count_file_scans(path: str, plan_text: str) -> int:
    return len(
        [line for line in plan_text.splitlines() if "FileScan" in line and path in line]
    )


def test_report_charts_share_file_scans(all_plans):
    assert 0 < count_file_scans("firstbell-scratch", all_plans("analysis_report")) <= 27


def test_each_refresh_step_scans_stored_table_once(spark, small_dir, out, settings):
    settings(
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    output = JobOutput(spark, out)
    table = get_or_create_offerings_table(output, small_dir)
    issues, bids, prices = (
        read_table(spark, small_dir, name)
        for name in ("issues_raw", "bids_raw", "prices")
    )

    def upsert_and_backfill():
        changes = steps.upsert_batch(output, table, merge_offerings(issues, bids))
        steps.backfill_returns_from_history(output, table, prices, 15)
        return changes

    assert (
        count_file_scans(
            table.data_folders()[0].name,
            capture_executed_plans(spark, upsert_and_backfill),
        )
        == 2
    )


def test_approx_medians_do_not_shuffle_feature_rows(all_plans):
    plan_text = all_plans("approx_feature_medians")
    (sketch_plan,) = [
        plan
        for plan in plan_text.split("== Physical Plan ==")
        if "qib_subscription" in plan
    ]
    assert re.findall(r"- Exchange (\w+)", sketch_plan) in ([], ["SinglePartition"])


def test_scan_uses_predicate_pushdown_and_column_pruning(plan, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan_text = plan("yearly_summary")
    assert (
        "ReadSchema: struct<security_type:string,ipo_year:int,day_gain:double>"
        in plan_text
    )
    pushed_filters = plan_text.partition("PushedFilters:")[2]
    assert (
        "IsNotNull(day_gain)" in pushed_filters and "In(security_type" in pushed_filters
    )


def test_response_body_is_validated_once_and_parsed_once(plan):
    plan_text = plan("issue_info_entries")
    assert len([line for line in plan_text.splitlines() if "malformed" in line]) == 1
    assert len([line for line in plan_text.splitlines() if "parseJson" in line]) == 1
