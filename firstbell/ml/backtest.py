"""Walk-forward backtesting: each year is predicted by a model trained only on earlier years."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from firstbell.concurrency import run_concurrently
from firstbell.ml.classifiers import (
    LOGISTIC,
    TrainingSet,
    repartition_for_training,
    score,
)
from firstbell.ml.features import LABELS
from firstbell.ml.metrics import evaluate_predictions


def walk_forward(examples: DataFrame, model_name: str = LOGISTIC) -> DataFrame:
    """Return row counts, accuracy and ROC AUC for each year whose training data contains both labels."""
    dated = examples.filter(col("ipo_year").isNotNull())
    dated = repartition_for_training(dated, dated.count(), model_name)
    empty_df = dated.limit(0).selectExpr(
        "ipo_year", "0L AS train_rows", "label", "0D AS p_gain"
    )
    folds = (
        partial(_predict_year, dated, year, model_name)
        for year in _testable_years(dated)
    )
    predictions = reduce(
        DataFrame.unionByName, run_concurrently(examples.sparkSession, folds), empty_df
    )
    return evaluate_predictions(predictions, ["ipo_year", "train_rows"]).select(
        col("ipo_year").cast("int"),
        "train_rows",
        col("case_count").alias("test_rows"),
        col("positives").alias("test_positives"),
        "accuracy",
        "roc_auc",
    )


def _testable_years(dated: DataFrame) -> list[float]:
    labels_by_year = sorted(
        dated.groupBy("ipo_year").agg(collect_set("label")).collect()
    )
    test_years, seen_labels = [], set()
    for year, labels in labels_by_year:
        if seen_labels == set(LABELS):
            test_years.append(year)
        seen_labels.update(labels)
    return test_years


def _predict_year(dated: DataFrame, year: float, model_name: str) -> DataFrame:
    training_set = TrainingSet.prepare(dated.filter(col("ipo_year") < year))
    scored = score(
        training_set.fit(model_name, is_laid_out=True),
        dated.filter(col("ipo_year") == year),
    )
    return scored.select(
        "ipo_year",
        lit(training_set.size).cast("bigint").alias("train_rows"),
        "label",
        "p_gain",
    )
