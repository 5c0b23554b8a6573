"""Repetition quality filters, based on the fraction of each text made up of duplicate n-grams and lines."""

import operator
from collections.abc import Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firstbell.llm.batches import Columns, with_text_columns
from firstbell.llm.words import (
    NON_NEWLINE,
    RollingHash,
    TokenizedTexts,
    sizes_to_offsets,
    byte_class,
    mix64,
    run_starts,
)

# Maximum fraction of duplicate characters for each n-gram length, and for lines. The thresholds for 5- to 10-grams
# and for lines come from Rae et al. (2021); shorter n-grams get higher ones because natural text repeats them more.
MAX_NGRAM_SHARES = {
    2: 0.6,
    3: 0.4,
    4: 0.25,
    5: 0.15,
    6: 0.14,
    7: 0.13,
    8: 0.12,
    9: 0.11,
    10: 0.10,
}
MAX_LINE_SHARE = 0.2

REPEAT_WINDOW = 3

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_repetition_rules(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_line_share: float = MAX_LINE_SHARE,
    max_ngram_shares: Mapping[int, float] = MAX_NGRAM_SHARES,
) -> DataFrame:
    """Compute repetition metrics and flag which documents to keep, in a single pass without a shuffle.

    Words are split on ASCII whitespace and lines on newlines. Character counts cover the code points inside words.
    N-grams and lines are compared by 64-bit hash, only within the same text. Adds the following columns:

    * ``n_words``, ``word_chars``, and ``n_symbols``, which counts ``#*$%&|<>``;
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: number of words covered by a trigram that occurs more than once, first occurrence included;
    * ``dup_line_share`` and ``dup_Ngram_share`` for each length N: fraction of characters covered by a line or
      N-gram seen earlier in the text, counting each character once;
    * ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in ``n_repeat_words``;
    * ``kept``: not ``base_failed``, and no share exceeds its threshold.

    A null or empty text gets zero for every metric, so it fails the length check. Rows are evaluated independently,
    regardless of id.
    """
    thresholds = {"dup_line_share": max_line_share} | {
        f"dup_{n}gram_share": limit for n, limit in max_ngram_shares.items()
    }
    schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in thresholds),
        ]
    )
    metrics_df = with_text_columns(
        docs, partial(_measure_repetition, lengths=set(max_ngram_shares)), schema
    )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    within_thresholds = reduce(
        operator.and_, (col(name) <= limit for name, limit in thresholds.items())
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_thresholds}
    )


def _measure_repetition(texts: pa.Array, lengths: set[int]) -> Columns:
    words = TokenizedTexts(texts)
    word_lengths = words.code_points(words.ends) - words.code_points(words.starts)
    char_offsets = sizes_to_offsets(word_lengths)
    word_chars = np.diff(char_offsets[words.bounds])

    def count_per_text(
        starts: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.rows[starts], weights, len(texts)).astype(np.int64)

    def compute_char_share(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return count_per_text(
            starts, char_offsets[ends] - char_offsets[starts]
        ) / np.maximum(word_chars, 1)

    line_starts, line_ends = _find_duplicate_lines(texts, words)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(words.flags(_SYMBOLS)), words.text_starts)
        ),
        "n_dup_lines": count_per_text(line_starts),
        "dup_line_share": compute_char_share(line_starts, line_ends),
    }

    rolling_hash, starts = RollingHash(words), np.arange(len(words))
    for length in sorted(lengths | {REPEAT_WINDOW}):
        starts = starts[words.remaining[starts] >= length]
        has_duplicates, seen_before = _flag_duplicates(
            rolling_hash(starts, length), words.rows[starts]
        )
        if length in lengths:
            metrics[f"dup_{length}gram_share"] = compute_char_share(
                starts[seen_before], _non_overlapping_ends(starts[seen_before], length)
            )
        # Prune candidates: a longer n-gram can only repeat if its prefix does.
        starts = starts[has_duplicates]
        if length == REPEAT_WINDOW:
            metrics["n_repeat_words"] = count_per_text(
                starts, _non_overlapping_ends(starts, length) - starts
            )
    return metrics


def _find_duplicate_lines(
    texts: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of each non-blank line that duplicates an earlier line."""
    lines = TokenizedTexts(texts, NON_NEWLINE)
    starts = np.searchsorted(words.starts, lines.starts)
    ends = np.searchsorted(words.starts, lines.ends)
    is_duplicate = _flag_duplicates(lines.hashes, lines.rows)[1] & (ends > starts)
    return starts[is_duplicate], ends[is_duplicate]


def _flag_duplicates(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash occurs more than once in its row, and whether it occurs earlier in it."""
    keys = hashes + mix64(row_indices.astype(np.uint64))
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    group_sizes = np.diff(group_starts, append=len(keys))
    has_duplicates = np.empty(len(keys), bool)
    has_duplicates[order] = np.repeat(group_sizes > 1, group_sizes)
    seen_before = np.ones(len(keys), bool)
    seen_before[np.minimum.reduceat(order, group_starts)] = False
    return has_duplicates, seen_before


def _non_overlapping_ends(starts: np.ndarray, length: int) -> np.ndarray:
    """Return each window's end, clipped to the start of the next window so that no word is counted twice."""
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
