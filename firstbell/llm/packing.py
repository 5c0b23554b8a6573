"""Pack document pieces into as few training sequences as possible, without splitting any piece."""

from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from firstbell.llm.arrays import nested_literal
from firstbell.llm.packing_plan import PackingLayout, plan_layouts
from firstbell.llm.steps import write_and_read
from firstbell.llm.tokens import MAX_SEQUENCE_TOKENS
from firstbell.scratch import get_checkpoint_dir

# Pieces of the same length are ranked in up to this many salt buckets, so a common length does not become a hot key.
MAX_SALTS = 16_384
_MIN_PIECES_PER_SALT = 64

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces_df: DataFrame, capacity: int = MAX_SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``. Sequences are filled contiguously from 0.

    The packing plan for the whole corpus is built from the ``length`` histogram, which has at most ``capacity`` rows.
    Pieces are then ranked within each length, and each rank maps to a slot in the plan. This requires one shuffle of
    the pieces, which are first written to the checkpoint directory to avoid recomputation.

    Pieces of equal length are ordered by a hash of their columns, so the result does not depend on partitioning.
    Duplicate rows each get their own slot. Pieces whose length is null or outside [1, ``capacity``] get a null
    ``sequence_id`` and ``offset``.
    """
    spark = pieces_df.sparkSession
    pieces_df = pieces_df.drop("sequence_id", "offset")
    nested_df = pieces_df.select(struct("*").alias("piece"), "length")
    hashable_cols = (
        col("piece")[name] for name, dtype in pieces_df.dtypes if "map<" not in dtype
    )
    nested_df = write_and_read(
        nested_df.withColumn("draw", xxhash64(*hashable_cols)),
        get_checkpoint_dir(spark).unused_child("pieces"),
    )

    length_counts = dict(
        nested_df.filter(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    slots_df = broadcast(_slots(spark, plan_layouts(length_counts, capacity)))
    in_rank_range = (col("rank") >= col("first_rank")) & (col("rank") < col("end_rank"))
    assigned_df = _rank_within_length(nested_df, length_counts).join(
        slots_df, (col("length") == col("slot_length")) & in_rank_range, "left"
    )
    return assigned_df.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, token ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    by_sequence = packed_df.filter(col("sequence_id").isNotNull()).groupBy(
        "sequence_id"
    )
    return by_sequence.agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    ).select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _rank_within_length(
    nested_df: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Rank pieces from 0 within each length, offsetting each salt bucket's row numbers by the preceding bucket sizes."""
    salts_by_length = [
        length_counts.get(length, 0) // _MIN_PIECES_PER_SALT + 1
        for length in range(max(length_counts, default=0) + 1)
    ]
    num_salts = least(
        get(
            nested_literal(salts_by_length, "array<long>"),
            col("length").try_cast("int"),
        ),
        lit(MAX_SALTS),
    )
    salted_df = nested_df.withColumns(
        {"group": coalesce("length", lit(0)), "salt": pmod("draw", num_salts)}
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("group").orderBy("salt"))
    bucket_sizes_df = salted_df.groupBy("group", "salt").count()
    bucket_offsets_df = bucket_sizes_df.select(
        "group", "salt", (cumulative_count - col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("group", "salt").orderBy("draw")
    )
    numbered_df = salted_df.withColumn("place", row_number).join(
        bucket_offsets_df, ["group", "salt"]
    )
    return numbered_df.select(
        "piece", "length", (col("before") + col("place") - 1).alias("rank")
    )


def _slots(spark: SparkSession, layouts: Iterable[PackingLayout]) -> DataFrame:
    """Build a lookup table mapping rank ranges to sequences and offsets, with one row per layout and piece length."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for piece_counts, num_sequences in layouts:
        offset = 0
        for length, count in sorted(piece_counts.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * num_sequences
            slots.append(
                (length, first_rank, next_rank[length], count, first_sequence, offset)
            )
            offset += count * length
        first_sequence += num_sequences
    columns = {
        name: pa.array([slot[index] for slot in slots], pa.int64())
        for index, name in enumerate(_SLOT_COLUMNS)
    }
    return spark.createDataFrame(pa.table(columns))
