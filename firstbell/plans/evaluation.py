"""Jobs that evaluate logged model predictions against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from firstbell.ml import metrics
from firstbell.sources.tables import read_table

_MODEL_KEY = ("model_name",)


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.logged_cases(read_table(spark, data_dir, "score_log"))


def _load_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_matrix(
        _read_labelled_predictions(spark, data_dir), _MODEL_KEY
    )


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and the baseline accuracy of always predicting a gain."""
    return metrics.compute_accuracy(_load_confusion_matrix(spark, data_dir), _MODEL_KEY)


def model_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1, per class (loss and gain) and averaged."""
    return metrics.class_report(_load_confusion_matrix(spark, data_dir), _MODEL_KEY)


def model_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four cells of each model's confusion matrix."""
    return metrics.unpivot_confusion_matrix(
        _load_confusion_matrix(spark, data_dir), _MODEL_KEY
    )


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    results = metrics.evaluate_predictions(
        _read_labelled_predictions(spark, data_dir), _MODEL_KEY
    )
    return results.select(*_MODEL_KEY, "positives", "negatives", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model and year to within 0.003, without sorting the score log."""
    return metrics.estimate_roc_auc(
        _read_labelled_predictions(spark, data_dir), (*_MODEL_KEY, "score_year")
    )


def model_threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gains captured, losses avoided and return from buying at or above each score threshold."""
    return metrics.compute_threshold_tradeoff(
        _read_labelled_predictions(spark, data_dir), _MODEL_KEY
    )
