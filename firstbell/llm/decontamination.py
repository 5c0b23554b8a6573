"""Detect benchmark contamination in documents using word-level Wu-Manber multi-pattern matching."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from firstbell.llm.arrays import let
from firstbell.llm.batches import Columns, with_text_columns
from firstbell.llm.steps import (
    ROW_KEY,
    select_keyed_texts,
    temp_column_name,
    join_results,
)
from firstbell.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    lists_by_row,
    mix64,
    concat_ranges,
    slice_by_weight,
)

WINDOW_WORDS = 10

# The search index is about 16 times the size of the benchmark text it is built from.
SHARD_BYTES = 8 << 20

_BLOCK_WORDS = 3
_LANE_WORDS = 128
_MAX_COMPARISONS = 100_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the words in each document that are part of an n-gram from any benchmark item (``item_id``, ``text``).

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An n-gram is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The added columns are
    ``n_words``; ``n_hit``, the number of words covered by any match; ``passages``, the matched spans as 0-based,
    end-exclusive word offsets; ``item_ids``, sorted as strings; and ``contaminated``.

    The benchmark size is computed first. If it fits in ``shard_bytes``, it is broadcast and the documents are not
    shuffled. A larger benchmark is sharded, which gives the same result but takes one scan of the documents per shard.

    Null and empty texts have no words, in both inputs. An item with a null ID still matches but is not listed, and a
    duplicate item is listed once. Each document row is checked independently, even if its ID is null or duplicated.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    num_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / shard_bytes
        ),
    )
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    first_shard, *other_shards = (
        items.filter(shard_id == i) for i in range(num_shards)
    )

    hits_col = temp_column_name()
    result_df = _search_shard(docs, first_shard, window_words, hits_col)
    if other_shards:
        shard_dfs = (
            _search_shard(select_keyed_texts(docs), shard, window_words, hits_col)
            for shard in other_shards
        )
        result_df = _merge_shard_results(
            result_df,
            reduce(DataFrame.unionByName, shard_dfs).filter(size(hits_col) > 0),
            [hits_col, "item_ids"],
        )
    n_hit = size(hits_col).cast("long")
    output_cols = {
        "n_hit": n_hit,
        "passages": let(col(hits_col), _consecutive_runs),
        "contaminated": n_hit > 0,
    }
    return result_df.withColumns(output_cols).drop(hits_col)


def _search_shard(
    docs: DataFrame, items: DataFrame, window_words: int, hits_col: str
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), window_words)
    )
    schema = f"n_words long, {hits_col} array<int>, item_ids array<string>"
    return with_text_columns(
        docs, lambda texts: broadcast_index.value.search(texts, hits_col), schema
    )


def _merge_shard_results(
    base_df: DataFrame, other_df: DataFrame, array_cols: list[str]
) -> DataFrame:
    """Merge the other shards' matches into ``array_cols``. A document has at most one distinct array per shard."""
    other_col = temp_column_name()
    collected_arrays = struct(
        *(flatten(collect_set(name)).alias(name) for name in array_cols)
    )
    joined_df = join_results(
        base_df, other_df.groupBy(*ROW_KEY).agg(collected_arrays.alias(other_col))
    )
    merged_cols = {
        name: sort_array(array_union(name, coalesce(col(other_col)[name], array())))
        for name in array_cols
    }
    return joined_df.withColumns(merged_cols).drop(other_col)


def _consecutive_runs(positions: Column) -> Column:
    """Collapse consecutive integers in an ascending array into end-exclusive ranges."""
    run_starts = F.filter(
        positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


class _BenchmarkIndex:
    """Search index with one matcher per pattern length, since one short pattern would reduce the shifts for all."""

    def __init__(self, items: pa.Table, window_words: int):
        self.item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_indices = (
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()
        )
        words = _split_words(items["text"].combine_chunks())
        lengths = np.minimum(words.counts, window_words)[words.rows]
        self.matchers = []
        for length in np.unique(lengths).tolist():
            starts = np.flatnonzero((lengths == length) & (words.remaining >= length))
            self.matchers.append(
                WuManber(words, starts, length, item_indices[words.rows[starts]])
            )

    def search(self, texts: pa.Array, hits_col: str) -> Columns:
        words = _split_words(texts)
        hit_mask = np.zeros(len(words), bool)
        row_item_pairs = np.empty(0, np.int64)
        for matcher in self.matchers:
            for starts, pattern_ids in matcher.occurrences(words):
                hit_mask[starts[:, None] + np.arange(matcher.length)] = True
                rows, pattern_ids = np.divmod(
                    np.unique(words.rows[starts] << 32 | pattern_ids), 1 << 32
                )
                item_counts, item_indices = matcher.owners(pattern_ids)
                row_item_pairs = np.union1d(
                    row_item_pairs, np.repeat(rows, item_counts) << 32 | item_indices
                )
        hit_indices = np.flatnonzero(hit_mask)
        rows, item_indices = np.divmod(row_item_pairs, 1 << 32)
        return {
            "n_words": words.counts,
            hits_col: lists_by_row(
                words.positions(hit_indices), words.rows[hit_indices], len(texts)
            ),
            "item_ids": lists_by_row(
                self.item_ids.take(item_indices), rows, len(texts)
            ),
        }


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)


class WuManber:
    """Wu-Manber matcher for the patterns of ``length`` words that begin at ``starts``.

    ``item_indices`` gives the benchmark item that each pattern belongs to, or -1 if the item has no ID.
    """

    def __init__(
        self,
        words: TokenizedTexts,
        starts: np.ndarray,
        length: int,
        item_indices: np.ndarray,
    ):
        self.length = length
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._last_block = length - self._block

        # Shift table: a window can advance until its last block aligns with its rightmost occurrence in any pattern.
        self._shifts = np.full(
            16 * len(words) + 1, min(self._last_block + 1, 255), np.uint8
        )
        for offset in range(self._last_block + 1):
            self._shifts[self._slots(words, starts + offset)] = min(
                self._last_block - offset, 255
            )

        encoded = words.joined(starts, length).dictionary_encode()
        pattern_ids = encoded.indices.to_numpy().astype(np.int64)
        self._patterns = encoded.dictionary
        keys = self._bucket_keys(
            words, starts[np.unique(pattern_ids, return_index=True)[1]]
        )
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]
        self._ownership = np.unique(
            (pattern_ids << 32 | item_indices)[item_indices >= 0]
        )

    def owners(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of items containing each pattern, and their indices concatenated in pattern order."""
        start, end = (
            np.searchsorted(self._ownership, bound << 32)
            for bound in (pattern_ids, pattern_ids + 1)
        )
        return (
            end - start,
            self._ownership[concat_ranges(start, end - start)] & 0xFFFFFFFF,
        )

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start index and pattern ID of every match in batches, verified by exact byte comparison."""
        candidates = self.stops(words)
        keys = self._bucket_keys(words, candidates)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in slice_by_weight(bucket_sizes, _MAX_COMPARISONS):
            starts = np.repeat(candidates[batch], bucket_sizes[batch])
            pattern_ids = self._bucketed[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            is_match = np.asarray(
                pc.equal(
                    words.joined(starts, self.length), self._patterns.take(pattern_ids)
                )
            )
            yield starts[is_match], pattern_ids[is_match]

    def stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return the start indices of the candidate windows that the shift table cannot skip.

        The words are split into fixed-size lanes, which are scanned in lockstep to vectorise the search.
        """
        end = len(words) - self.length + 1
        cursors = np.arange(0, end, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors + self._last_block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        candidates = np.concatenate(candidates)
        return candidates[words.remaining[candidates] >= self.length]

    def _block_hashes(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return reduce(
            lambda acc, word_hash: mix64(acc) + word_hash,
            (words.hashes[starts + i] for i in range(self._block)),
        )

    def _slots(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, starts) % len(self._shifts)

    def _bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Build sort keys that bucket windows by last-block hash, then order each bucket by first-block hash."""
        return (
            self._slots(words, starts + self._last_block) << 32
            | self._block_hashes(words, starts) >> 32
        )
