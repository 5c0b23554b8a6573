"""Test model evaluation metrics on a hand-written score log."""

from datetime import datetime

import pytest

from firstbell.plans import evaluation
from tests.support import NAN, assert_same_rows


@pytest.fixture
def log_dir(tables) -> str:
    """Write a log of three models: one with a score tied across classes, one with only positives, and one unlabelled."""
    predictions = [
        ("tied", 0.1, -10.0),
        ("tied", 0.5, 0.0),
        ("tied", 0.5, 20.0),
        ("tied", 0.9, 40.0),
        ("tied", NAN, 5.0),
        ("winners", 0.7, 1.0),
        ("waiting", 0.7, None),
    ]
    rows = [
        {
            "model_name": name,
            "p_gain": score,
            "actual_gain": gain,
            "scored_at": datetime(2024, 1, 1),
        }
        for name, score, gain in predictions
    ]
    return tables(score_log=[*rows, {**rows[0], "score_id": 1}])


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(spark, log_dir):
    assert_same_rows(
        evaluation.model_roc_auc(spark, log_dir),
        [("tied", 2, 2, 0.875), ("winners", 1, 0, None)],
    )


def test_score_at_threshold_predicts_negative_class(spark, log_dir):
    confusion_df = (
        evaluation.model_confusion_counts(spark, log_dir)
        .filter("model_name = 'tied'")
        .drop("model_name")
    )
    assert_same_rows(confusion_df, [(0, 0, 2), (0, 1, 0), (1, 0, 1), (1, 1, 1)])


def test_missing_class_has_zero_f1_and_zero_weight(spark, log_dir):
    report_df = evaluation.model_class_report(spark, log_dir).filter(
        "model_name = 'winners'"
    )
    expected = [
        ("0", 0.0, 0),
        ("1", 1.0, 1),
        ("macro avg", 0.5, 1),
        ("weighted avg", 1.0, 1),
    ]
    assert_same_rows(report_df.select("class_name", "f1_score", "support"), expected)


def test_tied_scores_share_one_threshold(spark, log_dir):
    assert_same_rows(
        evaluation.model_threshold_tradeoff(spark, log_dir),
        [
            ("tied", 0.9, 1, 0.5, 1.0, 40.0),
            ("tied", 0.5, 3, 1.0, 0.5, 20.0),
            ("tied", 0.1, 4, 1.0, 0.0, 12.5),
            ("winners", 0.7, 1, 1.0, None, 1.0),
        ],
    )
