"""Jobs that prepare features, train the classifiers and score offerings."""

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstbell.concurrency import run_concurrently
from firstbell.functions.market import gain_label
from firstbell.ml import (
    backtest,
    classifiers,
    features,
    metrics,
    onnx_scoring,
    preparation,
)
from firstbell.ml.classifiers import (
    BOOSTED_TREES,
    LOGISTIC,
    RANDOM_FOREST,
    TREE_MODEL_NAMES,
    TrainingSet,
)
from firstbell.ml.features import FEATURES
from firstbell.operators import merging, populations
from firstbell.operators.joins import materialize
from firstbell.sources.output import JobOutput
from firstbell.sources.tables import read_table


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the nine features for each offering with a known first-day gain."""
    return features.build_examples(read_table(spark, data_dir, "offerings"))


def _load_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.split_by_time(model_features(spark, data_dir))


def _prepare_training_set(split: DataFrame) -> TrainingSet:
    return TrainingSet.prepare(features.filter_train_split(split))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the oldest 80% of labelled offerings to the training set and the rest to the test set."""
    labelled = populations.filter_labelled(read_table(spark, data_dir, "offerings"))
    return features.build_split_index(labelled).select(
        "issue_seq", "row_no", "start_date", "split_name"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gain/loss class distribution of each split, and the class weights that balance it."""
    return features.class_balance(_load_train_test_split(spark, data_dir))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with the training set median."""
    split = _load_train_test_split(spark, data_dir)
    medians = preparation.compute_training_medians(features.filter_train_split(split))
    return preparation.impute(split, medians).select(
        "issue_seq", "split_name", "label", *FEATURES
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier inputs: features imputed, centred and scaled using training set statistics."""
    split = _load_train_test_split(spark, data_dir)
    stats = preparation.PreprocessingStats.fit(features.filter_train_split(split))
    return stats.standardize(split).select(
        "issue_seq", "split_name", "label", *FEATURES
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's training median with a quantile sketch, and count its present and missing values."""
    return preparation.estimate_medians(
        features.filter_train_split(_load_train_test_split(spark, data_dir))
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in the log-odds of a gain per standard deviation of each feature."""
    training_set = _prepare_training_set(_load_train_test_split(spark, data_dir))
    return classifiers.coefficients(
        spark, training_set.fit(LOGISTIC) if training_set.has_both_labels else None
    )


def _predict_test_split(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    split = _load_train_test_split(spark, data_dir)
    scored = classifiers.score(
        _prepare_training_set(split).fit(model_name), features.get_test_split(split)
    )
    return scored.select("issue_seq", "label", "p_gain", "prediction")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on the older offerings and score the newest ones."""
    return _predict_test_split(spark, data_dir, LOGISTIC)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced random forest of 200 trees on the older offerings and score the newest ones."""
    return _predict_test_split(spark, data_dir, RANDOM_FOREST)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 gradient-boosted trees on the older offerings and score the newest ones."""
    return _predict_test_split(spark, data_dir, BOOSTED_TREES)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven most important features of each tree model."""
    return classifiers.top_features(
        spark,
        _prepare_training_set(_load_train_test_split(spark, data_dir)).fit_all(
            TREE_MODEL_NAMES
        ),
    )


def _save_forest(forest: PipelineModel, output: JobOutput) -> str:
    path = (output.folder / "models" / RANDOM_FOREST).path
    forest.write().overwrite().save(path)
    return path


def train_and_compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all three classifiers on the same split, evaluate them on the test set, and save the random forest."""
    output = JobOutput(spark, output_dir)
    split = _load_train_test_split(spark, data_dir)
    training_set = _prepare_training_set(split)
    test_df = features.get_test_split(split)
    models = training_set.fit_all()

    scored = (
        classifiers.score(models[name], test_df).withColumn("model_name", lit(name))
        for name in models
    )
    results = materialize(
        metrics.evaluate_predictions(
            reduce(DataFrame.unionByName, scored), ["model_name"]
        )
    )
    tree_models = {name: models[name] for name in TREE_MODEL_NAMES}
    run_concurrently(
        spark,
        [
            lambda: _save_forest(models[RANDOM_FOREST], output),
            lambda: output.report("class_balance", features.class_balance(split)),
            lambda: output.report(
                "class_report", metrics.class_report(results, ["model_name"])
            ),
            lambda: output.report(
                "feature_importances", classifiers.top_features(spark, tree_models)
            ),
        ],
    )
    return results.select(
        "model_name",
        lit(training_set.size).cast("bigint").alias("train_rows"),
        col("case_count").alias("test_rows"),
        col("positives").alias("test_positives"),
        *metrics.CONFUSION_CELLS.values(),
        "accuracy",
        "roc_auc",
    )


def save_reload_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the random forest, then score every offering with the reloaded model.

    The job fails if the reloaded model scores any offering differently from the original.
    """
    offerings = read_table(spark, data_dir, "offerings")
    split = _load_train_test_split(spark, data_dir)
    forest = _prepare_training_set(split).fit(RANDOM_FOREST)
    reloaded_model = PipelineModel.load(
        _save_forest(forest, JobOutput(spark, output_dir))
    )

    unlabelled = features.with_features(offerings).filter(~populations.is_labelled())
    all_offerings = split.unionByName(
        unlabelled.select(
            "issue_seq", lit("unlabelled").alias("split_name"), *FEATURES
        ),
        allowMissingColumns=True,
    )
    return classifiers.verify_and_score(reloaded_model, forest, all_offerings).select(
        "issue_seq",
        "split_name",
        col("label").alias("actual"),
        "p_gain",
        "prediction",
        "confidence",
    )


def score_staged_issues(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score the newly staged issues with a random forest trained on the existing offerings.

    If ``model_dir`` is set, load the model saved there by an earlier job instead of training a new one.
    """
    forest = (
        PipelineModel.load(model_dir)
        if model_dir
        else _prepare_training_set(_load_train_test_split(spark, data_dir)).fit(
            RANDOM_FOREST
        )
    )
    batch = merging.merge_offerings(
        read_table(spark, data_dir, "issues_raw"),
        read_table(spark, data_dir, "bids_raw"),
    )
    scored = classifiers.score(forest, features.with_features(batch, stored_years=True))
    return scored.select(
        "issue_seq",
        "symbol",
        "total_subscription",
        "p_gain",
        "prediction",
        "confidence",
    )


def _score_and_label_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    model = onnx_scoring.load_latest_model(read_table(spark, data_dir, "model_files"))
    scored = onnx_scoring.score_with_onnx(
        features.with_features(read_table(spark, data_dir, "offerings")), model
    )
    return scored.withColumn("label", gain_label(col("day_gain")))


def score_with_supplied_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every offering with the latest exported ONNX model, including the actual label where known."""
    scored = _score_and_label_offerings(spark, data_dir).withColumnRenamed(
        "label", "actual"
    )
    return scored.select(
        "issue_seq", "company_name", "prediction", "p_gain", "confidence", "actual"
    )


def supplied_model_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest exported model on all labelled offerings by year, to validate it before use."""
    labelled = populations.filter_known_year(
        _score_and_label_offerings(spark, data_dir).filter(populations.is_labelled())
    )
    results = metrics.evaluate_predictions(labelled, ["ipo_year"])
    return results.select(
        col("ipo_year").cast("int"), "positives", "negatives", "accuracy", "roc_auc"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic regression on each year, training only on earlier years."""
    return backtest.walk_forward(model_features(spark, data_dir))
