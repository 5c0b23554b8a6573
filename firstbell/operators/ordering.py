"""Row numbers and running aggregates over a global ordering, without moving all rows to a single partition.

A window without a partition key runs in one task, and one partitioned by date or model name has the same problem
on a hot key. These operators range-partition the rows on the *full* sort key instead. Each partition is processed
independently, and only one total per partition is carried over to the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from firstbell.operators.joins import join_group_stats
from firstbell.scratch import checkpoint

ROLLING_BLOCK_ROWS = 100_000

Columns = Sequence[Column | str]


def get_first_n_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows for each key.

    Spark applies the limit within each input partition before the shuffle, so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= count).drop("_rank")


def get_top_n(df: DataFrame, order_by: Columns, count: int) -> DataFrame:
    """Return the first ``count`` rows in ascending ``order_by`` order, with their 1-based rank as ``place``."""
    entry = struct(struct(*order_by).alias("order"), struct(*df.columns).alias("row"))
    top_df = (
        df.orderBy(*order_by)
        .limit(count)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_df.select(posexplode("entries")).select(
        (col("pos") + 1).alias("place"), "col.row.*"
    )


def with_row_number(
    df: DataFrame, order_by: Columns, name: str = "row_no"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must not have ties."""
    return with_presorted_row_number(
        _range_partition_and_sort(df, order_by), spark_partition_id(), name
    )


def with_presorted_row_number(
    df: DataFrame, partition_key: Column, name: str = "row_no"
) -> DataFrame:
    """Add row numbers to already sorted rows, without a shuffle.

    ``partition_key`` identifies and orders the input chunks, such as files. Each must be read in full by one task.
    """
    partitioned_df = _checkpoint_range_partitions(
        df.withColumn("_slot", monotonically_increasing_id()), partition_key
    )
    sizes_df = partitioned_df.groupBy("_group", "_range").agg(
        F.count("*").alias("size"), F.min("_slot").alias("first_slot")
    )
    preceding_count = coalesce(
        F.sum("size").over(_preceding_partitions_window()), lit(0)
    )
    offsets_df = sizes_df.select(
        "_range", (preceding_count + 1 - col("first_slot")).alias("_shift")
    )
    return join_group_stats(partitioned_df, offsets_df, ["_range"]).select(
        *df.columns, (col("_slot") + col("_shift")).alias(name)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Columns,
    totals: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each name and non-null expression in ``totals``.

    The sums restart in each group. ``order_by`` must not have ties within a group.
    """
    partitioned_df = _checkpoint_range_partitions(
        _range_partition_and_sort(df, [*groups, *order_by]),
        spark_partition_id(),
        groups,
    )
    subtotals_df = partitioned_df.groupBy("_group", "_range").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = struct(
        *(
            coalesce(F.sum(name).over(_preceding_partitions_window()), lit(0)).alias(
                name
            )
            for name in totals
        )
    )
    offsets_df = subtotals_df.select("_group", "_range", offsets.alias("_carry"))

    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (col("_carry")[name] + F.sum(value).over(running_window)).alias(name)
        for name, value in totals.items()
    )
    return join_group_stats(partitioned_df, offsets_df, ["_group", "_range"]).select(
        *df.columns, *running_totals
    )


def with_rolling_mean(
    df: DataFrame,
    order_by: Columns,
    value_col: str,
    *,
    name: str,
    size: int,
    min_rows: int,
    block_rows: int = ROLLING_BLOCK_ROWS,
) -> DataFrame:
    """Add the mean of ``value_col`` over the last ``size`` rows, or null if fewer than ``min_rows`` are non-null.

    Rows are partitioned into equal-sized blocks, each of which also gets a copy of the previous block's last rows.
    """
    block_rows = max(block_rows, size)
    primary_block = expr(f"_position div {block_rows}")
    last_overlap_block = expr(f"(_position + {size - 1}) div {block_rows}")
    blocks_df = with_row_number(df, order_by, "_position").withColumn(
        "_block", explode(sequence(primary_block, last_overlap_block))
    )
    rolling_window = (
        Window.partitionBy("_block").orderBy("_position").rowsBetween(1 - size, 0)
    )
    mean = when(
        F.count(value_col).over(rolling_window) >= min_rows,
        avg(value_col).over(rolling_window),
    )
    return (
        blocks_df.withColumn(name, mean)
        .filter(col("_block") == primary_block)
        .drop("_block", "_position")
    )


def _range_partition_and_sort(df: DataFrame, order_by: Columns) -> DataFrame:
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def _checkpoint_range_partitions(
    df: DataFrame, partition_key: Column, groups: Sequence[str] = ()
) -> DataFrame:
    """Tag rows with their group and partition, then checkpoint so nondeterministic range boundaries survive a reread."""
    return checkpoint(
        df.withColumns({"_group": struct(*groups), "_range": partition_key})
    )


def _preceding_partitions_window() -> WindowSpec:
    """Return a window over preceding partitions: one row each, so bounded by the number of shuffle partitions."""
    return (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
