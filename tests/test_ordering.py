"""Test global row numbers and running aggregates against pandas, with rows spread over many range partitions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from firstbell.operators import ordering
from firstbell.operators.joins import MAX_BROADCAST_ROWS
from tests.support import assert_same_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

ORDER_COLUMNS = ["day", "id"]


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Return sorted, skewed data in which one day and one group each account for more than half of the rows."""
    rng, num_rows = np.random.default_rng(5), 900
    columns = {
        "id": rng.permutation(num_rows) * 7,
        "day": np.where(rng.random(num_rows) < 0.6, 20, rng.integers(0, 40, num_rows)),
        "group": rng.choice(np.array(["hot", "hot", "hot", "cold", None]), num_rows),
        "value": rng.normal(size=num_rows),
    }
    return pd.DataFrame(columns).sort_values(ORDER_COLUMNS, ignore_index=True)


@pytest.fixture
def rows(spark, frame):
    return spark.createDataFrame(
        table(frame.sample(frac=1, random_state=1))
    ).repartition(5)


def table(frame: pd.DataFrame) -> pa.Table:
    return pa.Table.from_pandas(frame, preserve_index=False)


def test_row_numbers_are_consecutive_in_sort_order(rows, frame):
    assert_same_rows(
        ordering.with_row_number(rows, ORDER_COLUMNS),
        table(frame.assign(row_no=frame.index + 1)),
    )


def test_skewed_sort_key_is_spread_across_partitions(rows, frame):
    partition_sizes_df = (
        ordering.with_row_number(rows, ORDER_COLUMNS)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < len(frame) / 4


def test_running_totals_accumulate_across_partitions(rows, frame):
    totals_df = ordering.with_running_totals(
        rows, ORDER_COLUMNS, {"total": col("value")}
    )
    assert_same_rows(totals_df, table(frame.assign(total=frame["value"].cumsum())))


def test_running_totals_are_unchanged_after_shuffle_output_loss(spark, rows):
    totals_df = ordering.with_running_totals(
        rows, ORDER_COLUMNS, {"total": col("value")}
    )
    expected = totals_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(totals_df, expected)


def test_running_totals_reset_per_group(rows, frame):
    totals_df = ordering.with_running_totals(
        rows, ORDER_COLUMNS, {"total": col("value")}, groups=["group"]
    )
    assert_same_rows(
        totals_df,
        table(
            frame.assign(total=frame.groupby("group", dropna=False)["value"].cumsum())
        ),
    )


def test_running_totals_when_group_count_exceeds_broadcast_limit(spark):
    num_rows = 3 * (MAX_BROADCAST_ROWS + 1)
    df = spark.range(num_rows).selectExpr("id", "id div 3 AS group")
    totals_df = ordering.with_running_totals(
        df, ["id"], {"total": lit(1)}, groups=["group"]
    )
    assert totals_df.where("total = id % 3 + 1").count() == num_rows


@pytest.mark.parametrize("block_rows", [1, 37, ordering.ROLLING_BLOCK_ROWS])
def test_rolling_mean_spans_block_boundaries(rows, frame, block_rows):
    rolling_df = ordering.with_rolling_mean(
        rows,
        ORDER_COLUMNS,
        "value",
        name="mean",
        size=20,
        min_rows=5,
        block_rows=block_rows,
    )
    assert_same_rows(
        rolling_df,
        table(frame.assign(mean=frame["value"].rolling(20, min_periods=5).mean())),
    )


def test_first_n_per_key_applies_limit_before_shuffle(rows, frame):
    first_n_df = ordering.get_first_n_per_key(rows, ["group"], ORDER_COLUMNS, count=3)
    assert_same_rows(first_n_df, table(frame.groupby("group", dropna=False).head(3)))
    assert "row_number(), 3, Partial" in get_executed_plan(first_n_df)


def test_top_n_ranks_start_at_one(rows, frame):
    assert_same_rows(
        ordering.get_top_n(rows, ORDER_COLUMNS, 3).select("place", "id"),
        enumerate(frame["id"][:3], start=1),
    )
