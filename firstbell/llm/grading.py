"""Grade text quality by ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed tokens scores each text, and ordered thresholds divide the score range into grades:
``P(grade >= k) = sigmoid(score - threshold[k])``.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from firstbell.llm.batches import (
    Columns,
    ship_library,
    iter_text_slices,
    with_text_columns,
)
from firstbell.llm.fitting import MAX_EXAMPLES, sample_labelled_texts, minimise, sigmoid
from firstbell.llm.steps import scratch_tables
from firstbell.llm.words import TokenizedTexts, mix64
from firstbell.operators.ordering import get_first_n_per_key

NUM_FEATURES = 1 << 18

# Target size of the labelled text that each task fits a model on.
SHARD_BYTES = 12 << 20

# Lookup table for a word's first and last bytes: lowercase, uppercase, digit and non-ASCII bytes each form one class.
_WORD_SHAPE_BYTES = np.arange(256, dtype=np.uint64)
for _first, _last in (b"09", b"AZ", b"az", b"\x80\xff"):
    _WORD_SHAPE_BYTES[_first : _last + 1] = _first


@dataclass(frozen=True)
class GradeModel:
    """Ordinal regression parameters. ``thresholds[k]`` separates grade ``k`` from grade ``k + 1``."""

    weights: np.ndarray
    thresholds: np.ndarray


class _SparseFeatures(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def merits(self, weights: np.ndarray, row_count: int) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, row_count)


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade_count: int,
    *,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.01,
    shard_bytes: int = SHARD_BYTES,
) -> GradeModel:
    """Fit a model on at most ``max_examples`` documents labelled in ``ratings`` (``doc_id``, ``grade``).

    Grades range from 0 to ``grade_count - 1``. Examples are hash-partitioned into shards of about ``shard_bytes``.
    Each task maximises its shard's log-likelihood with L2 regularisation of strength ``penalty``. The per-shard
    models are then averaged, which preserves threshold order. The result does not depend on cluster size.

    Ratings that are null, have no id or are out of range are ignored, and each document's highest rating is used.
    Rows are deduplicated by id, keeping the text with the smallest hash. A grade absent from the training data gets
    near-zero probability. With no examples, all grades are equally likely.
    """
    if grade_count < 2:
        raise ValueError("a scale needs at least two grades")
    ship_library(docs.sparkSession)
    valid_ratings = ratings.filter(col("grade").between(0, grade_count - 1))
    with scratch_tables(docs.sparkSession) as materialize:
        examples = materialize(
            sample_labelled_texts(docs, valid_ratings, "grade", max_examples)
        )
        if not examples.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
            examples = materialize(
                get_first_n_per_key(examples, ["doc_id"], [xxhash64("text")])
            )
        num_shards = max(
            1,
            math.ceil(
                (examples.agg(F.sum(octet_length("text"))).first()[0] or 0)
                / shard_bytes
            ),
        )
        shard_models = (
            examples.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _fit_shard(shard, grade_count, penalty),
                "slot long, value double",
            )
        )
        totals = (
            shard_models.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
        )

    weighted_sums = np.zeros(NUM_FEATURES + grade_count)
    weighted_sums[totals["slot"].to_numpy()] = totals["value"].to_numpy()
    weights, thresholds, (example_count,) = np.split(weighted_sums, [NUM_FEATURES, -1])
    if not example_count:
        return GradeModel(weights, _thresholds_from_counts(np.ones(grade_count)))
    return GradeModel(weights / example_count, thresholds / example_count)


def grade_texts(
    docs: DataFrame, model: GradeModel, *, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``kept``, without a shuffle.

    ``kept`` is true when the tail probability is at least ``min_probability``. A null or empty text has a score of 0,
    is graded accordingly, and is never kept. Each row's grade depends only on its text.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def grade_batch(texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts)
        scores = _extract_features(words).merits(
            broadcast_model.value.weights, len(texts)
        )
        tail_probs = sigmoid(scores - broadcast_model.value.thresholds[:, None])
        keep_mask = (tail_probs[min_grade - 1] >= min_probability) & (words.counts > 0)
        return {
            "expected_grade": tail_probs.sum(axis=0),
            "tail_probability": tail_probs[min_grade - 1],
            "kept": keep_mask,
        }

    return with_text_columns(
        docs,
        grade_batch,
        "expected_grade double, tail_probability double, kept boolean",
    )


def _extract_features(words: TokenizedTexts, row_offset: int = 0) -> _SparseFeatures:
    """Return the square root of the term frequency of each hashed word, word shape and shape bigram.

    A word shape encodes the first and last bytes, the approximate length and whether the word repeats the previous
    one. Shapes capture all-caps text, markup and repetition even in out-of-vocabulary words.
    """
    raw_bytes = np.frombuffer(words.raw, np.uint8)
    has_previous = np.roll(words.remaining, 1) > 1
    is_repeat = has_previous & (words.hashes == np.roll(words.hashes, 1))
    log_lengths = np.log2(words.ends - words.starts).astype(np.uint64)
    boundary_bytes = (
        _WORD_SHAPE_BYTES[raw_bytes[words.starts]] << 8
        | _WORD_SHAPE_BYTES[raw_bytes[words.ends - 1]]
    )
    shapes = mix64(boundary_bytes << 8 | log_lengths << 1 | is_repeat)
    shape_bigrams = mix64(shapes + np.where(has_previous, mix64(np.roll(shapes, 1)), 1))

    feature_ids = (
        np.stack([words.hashes, shapes, shape_bigrams]) % NUM_FEATURES
    ).astype(np.int64)
    flat_indices, counts = np.unique(
        words.rows * NUM_FEATURES + feature_ids, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, NUM_FEATURES)
    return _SparseFeatures(
        rows + row_offset, columns, np.sqrt(counts / words.counts[rows])
    )


def _fit_shard(shard: pa.Table, grade_count: int, penalty: float) -> pa.Table:
    """Fit one shard and return its weights, thresholds and a 1, in slot order, each scaled by the example count."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = shard["text"].combine_chunks()
    grades = shard["label"].to_numpy()
    feature_chunks = (
        _extract_features(TokenizedTexts(texts[chunk]), chunk.start)
        for chunk in iter_text_slices(texts)
    )
    features = _SparseFeatures(*map(np.concatenate, zip(*feature_chunks)))
    active_mask = np.bincount(features.columns, minlength=NUM_FEATURES) > 0
    features = features._replace(columns=(np.cumsum(active_mask) - 1)[features.columns])

    thresholds = _thresholds_from_counts(
        np.bincount(grades, minlength=grade_count) + 0.5
    )
    initial_params = np.concatenate(
        [thresholds[:1], np.log(np.diff(thresholds)), np.zeros(active_mask.sum())]
    )
    fitted_params = minimise(
        partial(_ordinal_loss, features, grades, grade_count, penalty),
        initial_params,
        tolerance=1e-5,
    )
    thresholds, weights = _unpack_parameters(fitted_params, grade_count)
    slots = np.concatenate(
        [np.flatnonzero(active_mask), NUM_FEATURES + np.arange(grade_count)]
    )
    return pa.table(
        {
            "slot": slots,
            "value": len(grades) * np.concatenate([weights, thresholds, [1]]),
        }
    )


def _thresholds_from_counts(counts: np.ndarray) -> np.ndarray:
    """Return the thresholds at which a score of 0 yields grade probabilities proportional to ``counts``."""
    cumulative_counts = np.cumsum(counts)[:-1]
    return np.log(cumulative_counts / (counts.sum() - cumulative_counts))


def _unpack_parameters(
    parameters: np.ndarray, grade_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights. Fitting the first threshold and the log gaps keeps thresholds ordered."""
    first_threshold, log_gaps, weights = np.split(parameters, [1, grade_count - 1])
    return np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)])), weights


def _ordinal_loss(
    features: _SparseFeatures,
    grades: np.ndarray,
    grade_count: int,
    penalty: float,
    parameters: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood and its gradient.

    A grade between thresholds a and b has probability sigmoid(score - a) * sigmoid(b - score) * (1 - exp(a - b)).
    """
    thresholds, weights = _unpack_parameters(parameters, grade_count)
    scores = features.merits(weights, len(grades))
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_logits = bounds[grades] - scores
    upper_logits = scores - bounds[grades + 1]
    gaps = np.diff(thresholds)
    interior_counts = np.bincount(grades, minlength=grade_count)[1:-1]
    loss = (
        np.logaddexp(0, lower_logits) + np.logaddexp(0, upper_logits)
    ).sum() - interior_counts @ np.log(-np.expm1(-gaps))

    prob_below = sigmoid(lower_logits)
    prob_above = sigmoid(upper_logits)
    threshold_grad = (
        np.bincount(grades, prob_below, grade_count)[1:]
        - np.bincount(grades, prob_above, grade_count)[:-1]
    )
    shift_grad = np.cumsum(threshold_grad[::-1])[::-1]
    log_gap_grad = gaps * (
        shift_grad[1:] + interior_counts * np.exp(-gaps) / np.expm1(-gaps)
    )
    weight_grad = np.bincount(
        features.columns,
        (prob_above - prob_below)[features.rows] * features.values,
        len(weights),
    )
    gradient = np.concatenate([shift_grad[:1], log_gap_grad, weight_grad])
    return (
        loss + penalty / 2 * (parameters @ parameters),
        gradient + penalty * parameters,
    )
