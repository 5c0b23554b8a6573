"""Skew-tolerant many-to-one joins and size-checked broadcast joins."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from firstbell.scratch import checkpoint

MAX_BROADCAST_ROWS = 50_000

# Maximum Bloom filter size in 64-bit words. With eight million keys, the false positive rate is 3%.
BLOOM_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size that has at most one row per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. A
    table that was just aggregated by the join key does not, so a plain join would process a hot key in one task.
    Null-safe equality partitions on different expressions than the aggregation, which gives that side its own shuffle.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(
            reduce(operator.and_, (col(key).isNotNull() for key in keys))
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def maybe_among(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], words: int = BLOOM_WORDS
) -> DataFrame:
    """Pre-filter ``rows`` before a join with a Bloom filter of the keys in ``wanted``, without shuffling ``rows``.

    All matching rows are kept, plus some false positives. The filter is broadcast as a table of its non-zero words.
    More keys raise the false positive rate, but the table never exceeds ``words`` rows. The key columns must have
    the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 24) % words
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = wanted.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    might_contain = (word_index == bloom_df["word"]) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")


def materialize(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Evaluate a table of narrow rows once: in driver memory if it has at most ``max_rows``, else as a checkpoint."""
    if df.isLocal():
        return df
    # The projection creates a separate cache entry, so unpersisting it does not evict one held by the caller.
    cached_df = df.select("*").persist()
    try:
        arrow_table = cached_df.limit(max_rows + 1).toArrow()
        if arrow_table.num_rows > max_rows:
            return checkpoint(cached_df)
    finally:
        cached_df.unpersist()
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def join_group_stats(
    rows: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each row to the statistics of its group, dropping rows whose group is not in ``stats_df``.

    If ``stats_df`` is small enough, it is broadcast to avoid shuffling ``rows``; otherwise a regular lookup join
    is used. With no keys, ``stats_df`` must be a single row of statistics for the whole table.
    """
    stats_df = materialize(stats_df, max_broadcast_rows)
    if not keys:
        return rows.withColumns(
            {name: stats_df.select(name).scalar() for name in stats_df.columns}
        )
    return lookup_join(
        rows,
        broadcast(stats_df) if stats_df.isLocal() else stats_df,
        keys,
        "inner",
        match_nulls=True,
    )
