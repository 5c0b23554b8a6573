"""Test lookup joins with skewed keys and size-limited broadcast joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from firstbell.operators.joins import (
    join_group_stats,
    lookup_join,
    maybe_among,
    materialize,
)
from firstbell.operators.rows import has_more_rows_than
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def rows(spark):
    return spark.sql(
        "VALUES (1, 'a'), (2, 'a'), (3, NULL), (4, ''), (5, 'z') AS (id, key)"
    )


@pytest.fixture
def table(spark):
    return spark.sql(
        "VALUES ('a', 10), (NULL, 20), ('b', 30) AS (key, value)"
    ).repartition(2)


def test_null_join_keys_match_only_with_match_nulls(rows, table):
    assert_same_rows(
        lookup_join(rows, table, ["key"]).select("id", "value"),
        enumerate([10, 10, None, None, None], start=1),
    )
    matched_df = lookup_join(rows, table, ["key"], "inner", match_nulls=True)
    assert_same_rows(matched_df.select("id", "value"), [(1, 10), (2, 10), (3, 20)])


def test_skew_join_optimization_applies_to_aggregated_lookup_table(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    join_key = when(col("id") % 3 == 0, "hot").otherwise(
        (col("id") % 5000).cast("string")
    )
    skewed_df = spark.range(90_000, numPartitions=8).withColumn("key", join_key)
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_group_stats_are_broadcast_only_within_row_limit(
    rows, table, many_partitions, limit, is_broadcast
):
    joined_df = join_group_stats(rows, table, ["key"], max_broadcast_rows=limit)
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, [(1, "a", 10), (2, "a", 10), (3, None, 20)])


@pytest.mark.parametrize("limit", [10, 1000])
def test_materialize_computes_input_once_regardless_of_size(spark, limit):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    materialized_df = materialize(
        spark.range(100).mapInArrow(count_rows, "id long").groupBy("id").count(), limit
    )
    assert_same_rows(materialized_df, [(row_id, 1) for row_id in range(100)])
    assert rows_read.value == 100


def test_global_aggregate_is_added_without_join(rows, table):
    result_df = join_group_stats(
        rows.select("id"), table.agg(F.sum("value").alias("total")), []
    )
    assert "Join" not in get_executed_plan(result_df)
    assert_same_rows(result_df, [(row_id, 60) for row_id in range(1, 6)])


def test_has_more_rows_than_is_exact(spark):
    df = spark.range(100, numPartitions=9)
    assert [has_more_rows_than(df, limit) for limit in (0, 99, 100)] == [
        True,
        True,
        False,
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_unless_saturated(
    spark,
):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 50)
    for num_words, max_rows in ((1000, 2500), (1, 100_000)):
        filtered_df = maybe_among(df, keys_df, ["id"], num_words)
        assert (
            keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() <= max_rows
        )
