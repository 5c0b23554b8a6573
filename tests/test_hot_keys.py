"""Check that partitions stay balanced when one hot key accounts for a third of the rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from firstbell.operators import cross_check, merging, returns, staging
from firstbell.schemas import BIDS_RAW_SCHEMA, ISSUES_RAW_SCHEMA, OFFERINGS_SCHEMA
from firstbell.scratch import checkpoint
from firstbell.sources.tables import conform_to_schema

ROWS = 120_000


@pytest.fixture
def table(spark, settings):
    """Return a factory for skewed DataFrames, with AQE size thresholds scaled down to match and auto-broadcast disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        }
    )
    skewed_df = spark.range(ROWS, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 'HOT', concat('S', id)) AS symbol"
    )
    return lambda *exprs: skewed_df.selectExpr("symbol", *exprs)


def assert_complete_and_balanced(df: DataFrame, non_null_column: str) -> None:
    partition_sizes_df = (
        checkpoint(df)
        .groupBy(spark_partition_id())
        .agg(count(non_null_column).alias("rows"))
    )
    total_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("rows"), F.max("rows")
    ).first()
    assert total_rows == ROWS
    assert max_partition_rows < ROWS / 10


def test_merge_offerings_handles_skewed_symbol(table):
    issues_df = conform_to_schema(table("id AS issue_seq"), ISSUES_RAW_SCHEMA)
    bids_df = conform_to_schema(
        table("id AS bid_seq", "'Total' AS category", "string(id) AS subscription"),
        BIDS_RAW_SCHEMA,
    )
    assert_complete_and_balanced(
        merging.merge_offerings(issues_df, bids_df), "total_subscription"
    )


def test_issue_detail_join_handles_skewed_symbol(table):
    issues_df = table("id AS issue_seq", "'EQ' AS security_type")
    joined_df = staging.with_selected_detail(
        issues_df, table("id AS payload_id", "'EQ' AS series")
    )
    assert_complete_and_balanced(joined_df, "detail_payload_id")


def test_listing_returns_handle_symbol_and_date_skew_on_both_sides(table):
    date_expr = "date_add(DATE '2024-02-20', if(symbol = 'HOT', 0, int(id % 900)))"
    pending_df = table(
        "id AS issue_seq",
        "'EQ' AS security_type",
        f"{date_expr} AS listing_date",
        "id + 1D AS issue_price",
    )
    prices_df = table(
        "id AS price_seq",
        "'EQ' AS series",
        f"{date_expr} AS trade_date",
        "double(id) AS close_price",
    )
    assert_complete_and_balanced(
        returns.listing_returns(pending_df, prices_df), "week_gain"
    )


def test_cross_check_handles_company_name_skew_on_both_sides(table):
    page_exprs = ("id AS page_id", "1 AS row_pos", "2024 AS page_year")
    reported_gains_df = table(
        *page_exprs, "symbol AS company", "'1%' AS listing_gain_text"
    )
    offerings_df = table(
        "id AS issue_seq",
        "2024 AS ipo_year",
        "symbol AS company_name",
        "double(id) AS day_gain",
    )
    assert_complete_and_balanced(
        cross_check.cross_check_gains(
            reported_gains_df, conform_to_schema(offerings_df, OFFERINGS_SCHEMA)
        ),
        "day_gain",
    )
