"""Binary classification metrics, computed per group from predictions with ``label`` and ``p_gain`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from firstbell.functions.aggregates import approx_quantiles
from firstbell.functions.market import gain_label
from firstbell.functions.numbers import is_not_null_or_nan
from firstbell.operators.joins import join_group_stats
from firstbell.operators.ordering import with_running_totals

DECISION_THRESHOLD = 0.5

# Column name of each confusion matrix cell, keyed by (label, prediction).
CONFUSION_CELLS = {
    (0, 0): "true_neg",
    (0, 1): "false_pos",
    (1, 0): "false_neg",
    (1, 1): "true_pos",
}

_CLASS_METRICS = ("precision_score", "recall_score", "f1_score")


def predicted_label(p_gain: Column) -> Column:
    """Return 1 strictly above the threshold, otherwise 0. A score of exactly 0.5 predicts no gain."""
    return (p_gain > DECISION_THRESHOLD).cast("int")


def logged_cases(score_log: DataFrame) -> DataFrame:
    """Return the logged predictions with a known outcome, deduplicating repeated deliveries."""
    valid_df = score_log.filter(
        is_not_null_or_nan(col("p_gain")) & is_not_null_or_nan(col("actual_gain"))
    )
    predictions = valid_df.select(
        "score_id",
        "model_name",
        year("scored_at").alias("score_year"),
        "p_gain",
        "actual_gain",
    )
    return predictions.distinct().withColumn("label", gain_label(col("actual_gain")))


def compute_confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with the four cells of its confusion matrix."""
    actual = col("label")
    predicted = predicted_label(col("p_gain"))
    cells = (
        count_if((actual == label) & (predicted == pred)).alias(name)
        for (label, pred), name in CONFUSION_CELLS.items()
    )
    return predictions.groupBy(*keys).agg(*cells)


def _total_count() -> Column:
    return sum(map(col, CONFUSION_CELLS.values()))


def _support(label: int) -> Column:
    return col(CONFUSION_CELLS[label, 0]) + col(CONFUSION_CELLS[label, 1])


def _accuracy() -> Column:
    return (col("true_neg") + col("true_pos")) / _total_count()


def unpivot_confusion_matrix(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the output of :func:`compute_confusion_matrix` into four rows per group, including zero counts."""
    rows = (
        struct(
            lit(label).alias("label"),
            lit(pred).alias("prediction"),
            col(name).alias("case_count"),
        )
        for (label, pred), name in CONFUSION_CELLS.items()
    )
    return confusion_df.select(*keys, inline(array(*rows)))


def compute_accuracy(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy and the always-predict-1 baseline from the output of :func:`compute_confusion_matrix`."""
    return confusion_df.select(
        *keys,
        _total_count().alias("case_count"),
        _accuracy().alias("accuracy"),
        (_support(1) / _total_count()).alias("positive_share"),
    )


def class_report(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 from the output of :func:`compute_confusion_matrix`.

    A ratio with a zero denominator is reported as 0.
    """

    def class_metrics(label: int) -> list[Column]:
        correct = col(CONFUSION_CELLS[label, label])
        predicted = col(CONFUSION_CELLS[0, label]) + col(CONFUSION_CELLS[1, label])
        ratios = (
            (correct, predicted),
            (correct, _support(label)),
            (2 * correct, predicted + _support(label)),
        )
        return [coalesce(try_divide(*ratio), lit(0.0)) for ratio in ratios]

    def report_row(name: str, metrics: Sequence[Column], support: Column) -> Column:
        metric_cols = (
            metric.alias(column)
            for metric, column in zip(metrics, _CLASS_METRICS, strict=True)
        )
        return struct(
            lit(name).alias("class_name"), *metric_cols, support.alias("support")
        )

    negative_metrics = class_metrics(0)
    positive_metrics = class_metrics(1)
    metric_pairs = list(zip(negative_metrics, positive_metrics, strict=True))
    weighted_avg = [
        (neg * _support(0) + pos * _support(1)) / _total_count()
        for neg, pos in metric_pairs
    ]
    report_rows = array(
        report_row("0", negative_metrics, _support(0)),
        report_row("1", positive_metrics, _support(1)),
        report_row(
            "macro avg", [(neg + pos) / 2 for neg, pos in metric_pairs], _total_count()
        ),
        report_row("weighted avg", weighted_avg, _total_count()),
    )
    return confusion_df.select(*keys, inline(report_rows))


def _aggregate_by_score(
    predictions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count positives and negatives per distinct score. This also avoids a hot key when a model's score is constant."""
    label = col("label")
    return predictions.groupBy(*keys, "p_gain").agg(
        count_if(label == 1).alias("winners"),
        count_if(label == 0).alias("losers"),
        *extra_aggs,
    )


def _roc_auc(cumulative_negatives: Column) -> Column:
    """Aggregate distinct scores into ROC AUC: the share of correctly ranked positive-negative pairs, ties as half."""
    negatives_below = cumulative_negatives - col("losers") / 2
    return try_divide(
        F.sum(col("winners") * negatives_below),
        F.sum("winners").cast("double") * F.sum("losers"),
    )


def evaluate_predictions(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts, confusion matrix, accuracy and exact ROC AUC per group. AUC is null with only one class."""
    ranked = with_running_totals(
        _aggregate_by_score(predictions, keys),
        ["p_gain"],
        {"losers_so_far": col("losers")},
        keys,
    )
    predicted = predicted_label(col("p_gain"))
    cells = (
        F.sum(
            when(predicted == pred, col("winners" if label else "losers")).otherwise(0)
        ).alias(name)
        for (label, pred), name in CONFUSION_CELLS.items()
    )
    totals = ranked.groupBy(*keys).agg(
        *cells, _roc_auc(col("losers_so_far")).alias("roc_auc")
    )
    return totals.withColumns(
        {
            "positives": _support(1),
            "negatives": _support(0),
            "case_count": _total_count(),
            "accuracy": _accuracy(),
        }
    )


def estimate_roc_auc(
    predictions: DataFrame, keys: Sequence[str], points: int = 500
) -> DataFrame:
    """Approximate ROC AUC in one aggregation, with an error of at most ``1.5 / points`` for any score distribution.

    Each class is summarized by ``points`` evenly spaced quantiles of its scores. That shifts its CDF, and therefore
    the AUC, by at most half a quantile step plus a quarter step of sketch error.
    """
    label = col("label")
    probabilities = [(step + 0.5) / points for step in range(points)]

    def class_quantiles(class_label: int) -> Column:
        scores = approx_quantiles(
            when(label == class_label, col("p_gain")), probabilities, 4 * points
        )
        return struct(lit(class_label).alias("label"), scores.alias("scores"))

    sketches = predictions.groupBy(*keys).agg(
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
        array(class_quantiles(0), class_quantiles(1)).alias("classes"),
    )
    group_cols = [*keys, "positives", "negatives"]
    quantiles_df = sketches.select(*group_cols, inline("classes")).withColumn(
        "p_gain", explode("scores")
    )
    cumulative_negatives = F.sum("losers").over(
        Window.partitionBy(*keys).orderBy("p_gain")
    )
    ranked = _aggregate_by_score(quantiles_df, group_cols).withColumn(
        "losers_so_far", cumulative_negatives
    )
    return ranked.groupBy(*group_cols).agg(
        _roc_auc(col("losers_so_far")).alias("roc_auc")
    )


def compute_threshold_tradeoff(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute recall, specificity and mean gain when selecting rows at or above each score. Needs ``actual_gain``."""
    per_score = _aggregate_by_score(
        predictions, keys, F.sum("actual_gain").alias("earnings")
    )
    total_cols = {
        f"picked_{name}": col(name) for name in ("winners", "losers", "earnings")
    }
    cumulative = with_running_totals(per_score, [desc("p_gain")], total_cols, keys)
    overall = cumulative.groupBy(*keys).agg(
        F.sum("winners").alias("all_winners"), F.sum("losers").alias("all_losers")
    )
    pick_count = col("picked_winners") + col("picked_losers")
    return join_group_stats(cumulative, overall, keys).select(
        *keys,
        col("p_gain").alias("threshold"),
        pick_count.alias("pick_count"),
        try_divide("picked_winners", "all_winners").alias("winners_kept"),
        try_divide(col("all_losers") - col("picked_losers"), "all_losers").alias(
            "losers_avoided"
        ),
        (col("picked_earnings") / pick_count).alias("mean_pick_gain"),
    )
