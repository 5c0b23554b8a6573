"""Substring deduplication: remove long passages that appear in an earlier document, using fixed blocks as anchors.

1. *Index.* Split each document into non-overlapping blocks of half the minimum match length, so that every duplicate
   passage contains at least one complete block of its source document.
2. *Probe.* Look up every rolling window of the block length in the index.
3. *Extend.* Expand each hit and anchor to all the windows of the minimum match length that contain it, and compare
   their fingerprints. Joining each fingerprint to its earliest document, rather than comparing every hit-anchor pair,
   keeps this linear when thousands of documents share a block. Overlapping matches are merged into maximal spans.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, struct

from firstbell.llm.batches import Columns, map_texts, with_text_columns
from firstbell.llm.steps import (
    ROW_KEY,
    Materializer,
    select_keyed_texts,
    scratch_tables,
    temp_column_name,
    join_results,
)
from firstbell.llm.words import (
    HASH_MULTIPLIERS,
    RollingHash,
    TokenizedTexts,
    lists_by_row,
    concat_ranges,
    to_struct_array,
)
from firstbell.operators.joins import lookup_join, maybe_among
from firstbell.scratch import checkpoint

MIN_WORDS = 50

# Truncate block keys to 48 bits so the largest shuffle compresses better. A collision only costs an extra extension.
_BLOCK_KEY_BITS = 0xFFFF_FFFF_FFFF_0000

# Use a shuffle hash join for up to this many anchors per shuffle partition, to avoid sorting the probe side.
_MAX_HASHED_ANCHORS = 1_000_000

_FINGERPRINT_COLUMNS = ("high", "low")


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, using a 128-bit fingerprint per window.
    Matching runs against the original input, and repeats within a single document are kept. The remaining text keeps
    its whitespace. Adds the columns ``n_words``, ``n_removed``, and ``repeats``: the removed spans as zero-based,
    end-exclusive word positions, each with the smallest ``source_id`` that contains part of the span.

    A null text stays null and has no words. Rows with a null id are left unchanged and never used as a source. Rows
    that share an id are each evaluated on their own text and are not deduplicated against each other.
    """
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    with scratch_tables(docs.sparkSession) as materialize:
        candidates_df = materialize(_find_anchor_hits(texts, min_words, materialize))
        matches = checkpoint(
            materialize(_extend_matches(texts, candidates_df, min_words))
        )
    matches_col = temp_column_name()
    schema = "text string, n_words long, n_removed long, repeats array<struct<start: int, end: int, source_id: long>>"
    joined_df = join_results(docs, matches.withColumnRenamed("matches", matches_col))
    return with_text_columns(
        joined_df,
        partial(_remove_matches, min_words=min_words),
        schema,
        "text",
        matches_col,
    ).drop(matches_col)


def _block_length(min_words: int) -> int:
    return (min_words + 1) // 2


def _find_anchor_hits(
    texts: DataFrame, min_words: int, materialize: Materializer
) -> DataFrame:
    """Return each document's ``hits`` (blocks from earlier documents) and ``anchors`` (its blocks in later ones)."""
    texts = texts.select("doc_id", "text")
    schema = "doc_id long, block long"
    anchors_df = materialize(
        map_texts(
            texts,
            partial(_hash_fixed_blocks, min_words=min_words),
            f"{schema}, surroundings long",
        )
    )
    index_df = anchors_df.groupBy("block").agg(F.min("doc_id").alias("first_id"))
    if anchors_df.count() <= _MAX_HASHED_ANCHORS * int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        index_df = index_df.hint("shuffle_hash")
    probes_df = map_texts(
        texts, partial(_hash_rolling_blocks, min_words=min_words), schema
    )
    hits_df = materialize(
        lookup_join(probes_df, index_df, ["block"], "inner")
        .filter(col("first_id") < col("doc_id"))
        .drop("first_id")
    )

    latest_hits_df = hits_df.groupBy("block").agg(F.max("doc_id").alias("last_id"))
    sources_df = (
        lookup_join(anchors_df, latest_hits_df, ["block"], "inner")
        .filter(col("doc_id") < col("last_id"))
        # Anchors with the same surrounding words expand to the same windows, so keep only the earliest.
        .groupBy(col("block").alias("anchor"), "surroundings")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    combined_df = hits_df.unionByName(sources_df, allowMissingColumns=True)
    return combined_df.groupBy("doc_id").agg(
        collect_set("block").alias("hits"), collect_set("anchor").alias("anchors")
    )


def _extend_matches(
    texts: DataFrame, candidates_df: DataFrame, min_words: int
) -> DataFrame:
    """Return each document's ``matches``: the windows around its hits that equal a window around an earlier anchor."""

    def fingerprint_windows(blocks_col: str) -> DataFrame:
        blocks_df = candidates_df.filter(F.size(blocks_col) > 0).select(
            "doc_id", col(blocks_col).alias("blocks")
        )
        candidate_texts_df = maybe_among(texts, blocks_df, ["doc_id"]).join(
            blocks_df, "doc_id"
        )
        schema = "doc_id long, text_hash long, high long, low long, position int"
        return map_texts(
            candidate_texts_df, partial(_expand_to_windows, min_words=min_words), schema
        )

    sources_df = (
        fingerprint_windows("anchors")
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.min("doc_id").alias("source_id"))
    )
    matched_df = lookup_join(
        fingerprint_windows("hits"), sources_df, _FINGERPRINT_COLUMNS, "inner"
    ).filter(col("source_id") < col("doc_id"))
    by_document = (
        matched_df.select(*ROW_KEY, "position", "source_id")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
    )
    return by_document.agg(
        collect_list(struct("position", "source_id")).alias("matches")
    )


def _block_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes & _BLOCK_KEY_BITS).view(np.int64)


def _window_starts(words: TokenizedTexts, min_words: int) -> np.ndarray:
    """Return every word index where a full block can start, skipping texts shorter than ``min_words``."""
    return np.flatnonzero(
        (words.remaining >= _block_length(min_words))
        & (words.counts >= min_words)[words.rows]
    )


def _hash_rolling_blocks(batch: pa.RecordBatch, min_words: int) -> Columns:
    words = TokenizedTexts(batch["text"])
    starts = _window_starts(words, min_words)
    block_keys = _block_keys(RollingHash(words)(starts, _block_length(min_words)))
    return {"doc_id": batch["doc_id"].take(words.rows[starts]), "block": block_keys}


def _hash_fixed_blocks(batch: pa.RecordBatch, min_words: int) -> Columns:
    words = TokenizedTexts(batch["text"])
    block_length = _block_length(min_words)
    block_counts = np.where(words.counts >= min_words, words.counts // block_length, 0)
    starts = np.repeat(words.bounds[:-1], block_counts) + block_length * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    rolling_hash = RollingHash(words)
    left_lengths = np.minimum(words.positions(starts), min_words - block_length)
    right_lengths = np.minimum(words.remaining[starts], min_words)
    return {
        "doc_id": batch["doc_id"].take(words.rows[starts]),
        "block": _block_keys(rolling_hash(starts, block_length)),
        "surroundings": (
            rolling_hash(starts - left_lengths, left_lengths) * HASH_MULTIPLIERS[0]
            + rolling_hash(starts, right_lengths)
        ).view(np.int64),
    }


def _expand_to_windows(batch: pa.RecordBatch, min_words: int) -> Columns:
    """Emit one fingerprint for each window of ``min_words`` words that contains any of its row's ``blocks``."""
    words = TokenizedTexts(batch["text"])
    block_length = _block_length(min_words)
    high_hash, low_hash = (RollingHash(words, base) for base in HASH_MULTIPLIERS[::2])
    block_starts = _window_starts(words, min_words)
    target_keys = (
        batch["blocks"].flatten().to_numpy()
        + pc.list_parent_indices(batch["blocks"]).to_numpy()
    )
    block_starts = block_starts[
        np.isin(
            _block_keys(high_hash(block_starts, block_length))
            + words.rows[block_starts],
            target_keys,
        )
    ]

    min_starts = block_starts - np.minimum(
        words.positions(block_starts), min_words - block_length
    )
    max_starts = block_starts - np.maximum(min_words - words.remaining[block_starts], 0)
    window_starts = np.flatnonzero(
        _coverage_mask(min_starts, max_starts + 1, len(words))
    )
    return {name: batch[name].take(words.rows[window_starts]) for name in ROW_KEY} | {
        "high": high_hash(window_starts, min_words).view(np.int64),
        "low": low_hash(window_starts, min_words).view(np.int64),
        "position": words.positions(window_starts),
    }


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the indices covered by any ``[start, end)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_matches(texts: pa.Array, matches: pa.Array, min_words: int) -> Columns:
    """Merge each text's matches into maximal spans and remove them along with their trailing whitespace."""
    words = TokenizedTexts(texts)
    flat_matches = matches.flatten()
    match_starts = (
        words.bounds[pc.list_parent_indices(matches).to_numpy()]
        + flat_matches.field("position").to_numpy()
    )
    order = np.argsort(match_starts)
    match_starts, rows = match_starts[order], words.rows[match_starts[order]]
    group_starts = np.flatnonzero(
        (np.diff(match_starts, prepend=0) > min_words) | (np.diff(rows, prepend=-1) > 0)
    )
    span_starts = match_starts[group_starts]
    span_ends = np.maximum.reduceat(match_starts, group_starts) + min_words
    rows = rows[group_starts]

    text_ends = words.text_starts[1:] - 1
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.raw))[span_ends], text_ends[rows]
    )
    kept_parts = [[] for _ in range(len(texts))]
    cursors = words.text_starts.tolist()
    for row, start, end in zip(
        rows.tolist(), words.starts[span_starts].tolist(), span_byte_ends.tolist()
    ):
        kept_parts[row].append(words.raw[cursors[row] : start])
        cursors[row] = end
    deduped_texts = [
        b"".join([*parts, words.raw[start:end]])
        for parts, start, end in zip(kept_parts, cursors, text_ends.tolist())
    ]

    repeats = to_struct_array(
        start=words.positions(span_starts),
        end=words.positions(span_ends - 1) + 1,
        source_id=np.minimum.reduceat(
            flat_matches.field("source_id").to_numpy()[order], group_starts
        ),
    )
    return {
        "text": pa.array(
            deduped_texts, pa.binary(), mask=np.asarray(texts.is_null())
        ).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(rows, span_ends - span_starts, len(texts)).astype(
            np.int64
        ),
        "repeats": lists_by_row(repeats, rows, len(texts)),
    }
