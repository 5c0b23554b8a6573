"""Detect toxic passages as the maximal scoring segments of a text's token log-odds.

Tokens are weighted by log-odds under a Dirichlet prior (Monroe, Colaresi and Quinn, 2008). One linear scan finds all
maximal scoring segments (Ruzzo and Tompa, 1999). In clean text, segment scores follow an extreme-value distribution,
which gives each segment's significance for a text of that length (Karlin and Altschul, 1990 and 1993). A short insult
is therefore detected in a long text, and length alone does not cause a text to be flagged.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from firstbell.llm.batches import Columns, map_texts, with_text_columns
from firstbell.llm.fitting import MAX_EXAMPLES, sample_labelled_texts, minimise, sigmoid
from firstbell.llm.steps import Materializer, scratch_tables
from firstbell.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    lists_by_row,
    mix64,
    run_starts,
    to_struct_array,
)

# Tokens are hashed into this many buckets, which bounds the model size regardless of the vocabulary.
TOKEN_BUCKETS = 1 << 22

# Each word also yields a prefix of this length as its stem, so that weights generalize across inflections.
STEM_CHARS = 5

# A token indicates toxicity if its odds ratio exceeds MIN_ODDS_RATIO by this many standard errors.
MIN_ODDS_RATIO = 2.0
STANDARD_ERRORS = 2.0

_COUNTING_SLICE_BYTES = 2 << 20
_SEGMENTS_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long, log_odds: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Positive log-odds of toxic tokens, sorted by token. All other words get the ``background`` score."""

    tokens: np.ndarray
    log_odds: np.ndarray
    background: float


@dataclass(frozen=True)
class NullDistribution:
    """A clean text of n words is expected to contain ``rate * n * exp(-decay * s)`` segments that score s or more."""

    rate: float
    decay: float
    max_expected: float

    def significant(self, segments: Column, n_words: Column) -> Column:
        """Keep segments with an expected count (E-value) below ``max_expected``, adding ``-log(E)`` as ``surprise``."""
        log_count = log(self.rate * n_words)
        scored = transform(
            segments,
            lambda seg: seg.withField(
                "surprise", self.decay * seg["log_odds"] - log_count
            ),
        )
        return F.filter(
            scored, lambda seg: seg["surprise"] > -math.log(self.max_expected)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``slope`` and ``intercept`` map a text's passage evidence to the log-odds of toxicity.

    ``base_rate`` is the probability that a text is toxic despite having no significant passage.
    """

    lexicon: Lexicon
    law: NullDistribution
    slope: float
    intercept: float
    base_rate: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    prior_strength: float = 5.0,
    max_expected: float = 0.1,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    The prior gives each token ``prior_strength`` pseudo-counts, split between the classes by word count. A passage
    is significant if a clean text of the same length is expected to contain fewer than ``max_expected`` that score at
    least as high. ``max_expected`` must lie in (0, 1]. Calibration scores each word with leave-one-out counts.

    Null labels and ids are ignored, and a document with conflicting labels is toxic. If no token indicates toxicity,
    every text scores approximately the fraction of toxic examples, or approximately 0 if there are none.
    """
    if not 0 < max_expected <= 1:
        raise ValueError("max_expected must lie in (0, 1]")
    with scratch_tables(docs.sparkSession) as materialize:
        examples = sample_labelled_texts(docs, labels, "toxic", max_examples)
        examples = materialize(
            examples.select("text", (col("label") > 0).alias("toxic"))
        )
        lexicon, clean_loo, toxic_loo = _build_lexicons(
            _count_tokens(examples, materialize), prior_strength
        )
        clean = examples.filter(~col("toxic"))
        toxic = examples.filter(col("toxic"))
        segments_df = materialize(
            _with_segments(clean, clean_loo)
            .unionByName(_with_segments(toxic, toxic_loo))
            .drop("text")
        )
        null_dist = _fit_null_distribution(
            segments_df.filter(~col("toxic")), max_expected
        )
        return ToxicityModel(
            lexicon, null_dist, *_fit_calibration(segments_df, null_dist)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's significant ``passages``, its ``score`` from 0 to 1 and ``n_words``, without a shuffle.

    A passage has its ``start`` and ``end`` in code points, its ``log_odds`` and its ``surprise``. A text without
    passages, such as a null or empty one, gets the model's base score. Each row's score depends only on its text.
    """
    segments_df = _with_segments(docs, model.lexicon)
    passages_df = segments_df.withColumn(
        "passages", model.law.significant(col("passages"), col("n_words"))
    )
    passage_prob = 1 / (
        1 + exp(-model.slope * _evidence(col("passages")) - model.intercept)
    )
    return passages_df.withColumn(
        "score", 1 - (1 - model.base_rate) * (1 - passage_prob)
    )


class Segment(NamedTuple):
    """A span of words from ``first`` to ``last``, with the cumulative score before (``low``) and after (``high``)."""

    first: int
    last: int
    low: float
    high: float
    nearest_lower: int


def maximal_segments(
    matches: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Find all maximal scoring segments from (position, score) pairs. Unmatched words score ``background``."""
    segments: list[Segment] = []
    total, prev_position = 0.0, None
    for position, score in matches:
        total += (
            0 if prev_position is None else background * (position - prev_position - 1)
        )
        first, low = position, total
        total, prev_position = total + score, position
        candidate_idx = len(segments) - 1
        while candidate_idx >= 0:
            candidate = segments[candidate_idx]
            if candidate.low < low:
                if candidate.high >= total:
                    break
                first, low = candidate.first, candidate.low
                del segments[candidate_idx:]
            candidate_idx = candidate.nearest_lower
        segments.append(Segment(first, position, low, total, candidate_idx))
    return segments


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and a two-row array of token ids: one row for whole words and one for stems."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = TokenizedTexts(normalized, ALPHANUMERIC)
    return words, (
        np.stack([words.hashes, mix64(words.prefix_hashes(STEM_CHARS))]) % TOKEN_BUCKETS
    ).astype(np.int64)


def _count_slice_tokens(batch: pa.RecordBatch) -> Columns:
    words, tokens = _tokenize(batch["text"])
    prev_hashes = np.where(np.roll(words.remaining, 1) > 1, np.roll(words.hashes, 1), 0)
    next_hashes = np.where(words.remaining > 1, np.roll(words.hashes, -1), 0)
    context_bits = np.uint64(1) << (
        mix64(mix64(mix64(prev_hashes) + words.hashes) + next_hashes) >> 58
    )

    keys = (2 * tokens + np.asarray(batch["toxic"])[words.rows]).ravel()
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    token, toxic = np.divmod(keys[order[group_starts]], 2)
    contexts = np.bitwise_or.reduceat(
        np.tile(context_bits, 2)[order], group_starts
    ).view(np.int64)
    return {
        "token": token,
        "toxic": toxic == 1,
        "uses": np.diff(group_starts, append=len(keys)),
        "contexts": contexts,
    }


def _count_tokens(examples: DataFrame, materialize: Materializer) -> DataFrame:
    """Count each token's occurrences in toxic (``in_toxic``) and clean (``in_clean``) examples.

    Duplicates of one toxic text must not make its rare words look toxic. Each occurrence hashes its context into a
    64-bit bitmap, and a token's count is capped at the linear-counting estimate of its distinct contexts. A token
    whose bitmap is saturated is discounted by the average ratio of the other tokens in its class.
    """
    schema = "token long, toxic boolean, uses long, contexts long"
    partial_counts = map_texts(
        examples, _count_slice_tokens, schema, _COUNTING_SLICE_BYTES
    )
    class_filters = {"in_toxic": col("toxic"), "in_clean": ~col("toxic")}

    def aggregate_counts(name: str) -> Column:
        uses, contexts = (
            when(class_filters[name], col(column)).otherwise(0)
            for column in ("uses", "contexts")
        )
        unset_bits = 64 - bit_count(bit_or(contexts))
        distinct = when(
            unset_bits > 0, least(F.sum(uses), F.round(64 * log(64 / unset_bits)))
        )
        return struct(F.sum(uses).alias("uses"), distinct.alias("distinct")).alias(name)

    def discount_counts(name: str) -> Column:
        uses = col(name)["uses"]
        distinct = col(name)["distinct"]
        ratio = (
            token_counts.filter(distinct.isNotNull())
            .agg(try_divide(F.sum(distinct), F.sum(uses)))
            .first()[0]
        )
        return coalesce(distinct, F.round(uses * (ratio or 1))).alias(name)

    token_counts = materialize(
        partial_counts.groupBy("token").agg(*map(aggregate_counts, class_filters))
    )
    return token_counts.select("token", *map(discount_counts, class_filters))


def _build_lexicons(counts: DataFrame, prior_strength: float) -> list[Lexicon]:
    """Build the full lexicon and two leave-one-out variants, with one fewer clean or toxic occurrence per token."""
    toxic_total, clean_total = (
        (total or 0) + 1
        for total in counts.agg(F.sum("in_toxic"), F.sum("in_clean")).first()
    )
    prior_rate = prior_strength / (toxic_total + clean_total)

    def log_odds(toxic_held_out: int, clean_held_out: int) -> Column:
        toxic = (
            greatest(col("in_toxic") - toxic_held_out, lit(0))
            + prior_rate * toxic_total
        )
        clean = (
            greatest(col("in_clean") - clean_held_out, lit(0))
            + prior_rate * clean_total
        )
        bound = log(
            toxic / toxic_total / (clean / clean_total)
        ) - STANDARD_ERRORS * sqrt(1 / toxic + 1 / clean)
        return when(bound > math.log(MIN_ODDS_RATIO), bound).otherwise(0.0)

    variants = {
        "whole": log_odds(0, 0),
        "for_clean": log_odds(0, 1),
        "for_toxic": log_odds(1, 0),
    }
    vocab = (
        counts.select("token", "in_toxic", "in_clean")
        .withColumns(variants)
        .filter(col("for_clean") > 0)
    )
    tokens, in_toxic, in_clean, *weights = (
        column.to_numpy() for column in vocab.toArrow().sort_by("token").columns
    )
    background = math.log(
        (1 - in_toxic.sum() / toxic_total) / (1 - in_clean.sum() / clean_total)
    )
    return [
        Lexicon(tokens[weight > 0], weight[weight > 0], background)
        for weight in weights
    ]


def _with_segments(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    return with_text_columns(
        docs, lambda texts: _scan(texts, broadcast_lexicon.value), _SEGMENTS_SCHEMA
    )


def _scan(texts: pa.Array, lexicon: Lexicon) -> Columns:
    words, tokens = _tokenize(texts)
    in_lexicon = np.isin(tokens, lexicon.tokens, kind="table")
    scores = np.zeros(tokens.shape)
    scores[in_lexicon] = lexicon.log_odds[
        np.searchsorted(lexicon.tokens, tokens[in_lexicon])
    ]
    scores = scores.max(axis=0)

    match_idx = np.flatnonzero(scores)
    by_text = groupby(
        zip(match_idx.tolist(), scores[match_idx].tolist()),
        lambda match: words.rows[match[0]],
    )
    segments = [
        segment
        for _, matches in by_text
        for segment in maximal_segments(matches, lexicon.background)
    ]
    first_words, last_words = (
        np.array([(seg.first, seg.last) for seg in segments], np.int64).reshape(-1, 2).T
    )
    text_offsets = words.code_points(words.text_starts[words.rows[first_words]])
    passages = to_struct_array(
        start=words.code_points(words.starts[first_words]) - text_offsets,
        end=words.code_points(words.ends[last_words]) - text_offsets,
        log_odds=np.array([seg.high - seg.low for seg in segments]),
    )
    return {
        "n_words": words.counts,
        "passages": lists_by_row(passages, words.rows[first_words], len(texts)),
    }


def _fit_null_distribution(
    clean_df: DataFrame, max_expected: float
) -> NullDistribution:
    """Fit the null distribution by maximum likelihood. A pseudo-segment of score 1 keeps it defined with no data."""
    totals = clean_df.agg(
        F.sum("n_words"),
        F.sum(size("passages")),
        F.sum(_sum_field(col("passages"), "log_odds")),
    )
    n_words, n_segments, total_score = ((total or 0) + 1 for total in totals.first())
    return NullDistribution(
        n_segments / n_words, n_segments / total_score, max_expected
    )


def _sum_field(passages: Column, field: str) -> Column:
    return aggregate(passages, lit(0.0), lambda acc, passage: acc + passage[field])


def _evidence(passages: Column) -> Column:
    return log1p(_sum_field(passages, "surprise"))


def _fit_calibration(
    segments_df: DataFrame, null_dist: NullDistribution
) -> tuple[float, float, float]:
    """Fit a logistic calibration to a histogram of the examples' evidence. Return the slope, intercept and base rate.

    Toxic examples without evidence determine the base rate. Including them in the fit would only flatten the slope.
    """
    evidence_bin = F.round(
        _evidence(null_dist.significant(col("passages"), col("n_words"))), 2
    )
    histogram = sorted(
        segments_df.groupBy(evidence_bin).agg(count("*"), count_if("toxic")).collect()
    )
    # A clean pseudo-example with zero evidence determines the score when there are no real ones.
    evidence, examples, toxic = np.array([(0, 1, 0), *histogram], float).T
    is_zero = evidence == 0
    slope, intercept = minimise(
        partial(_logistic_loss, evidence, examples, np.where(is_zero, 1e-3, toxic)),
        np.zeros(2),
    )
    return (
        float(slope),
        float(intercept),
        float(toxic[is_zero].sum() / examples[is_zero].sum()),
    )


def _logistic_loss(
    evidence: np.ndarray, examples: np.ndarray, toxic: np.ndarray, line: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient. A small L2 penalty keeps the slope finite when the classes are separable."""
    slope, intercept = line
    margins = slope * evidence + intercept
    errors = examples * sigmoid(margins) - toxic
    loss = examples @ np.logaddexp(0, margins) - toxic @ margins + 0.05 * slope**2
    return loss, np.array([errors @ evidence + 0.1 * slope, errors.sum()])
