"""Test preprocessing on hand-written rows, logistic regression against Newton's method, and tree models on held-out data."""

from datetime import date
from functools import partial
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, spark_partition_id

from firstbell.concurrency import run_concurrently
from firstbell.ml import classifiers, onnx_scoring
from firstbell.ml.features import FEATURES
from firstbell.plans import modelling, streams
from firstbell.sources.tables import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    load,
    to_records,
    report,
    compute_roc_auc,
    run_named_query,
)


def make_labelled_offerings(*prices: float | None, gain: float = 1.0) -> list[dict]:
    return [
        {"start_date": date(2021, 3, 5), "issue_price": price, "day_gain": gain}
        for price in prices
    ]


def column(df, name: str) -> list:
    return [row[name] for row in to_records(df.orderBy("issue_seq"))]


def test_undated_offerings_are_assigned_to_test_split(spark, tables):
    offerings = [
        {"day_gain": 0.0},
        *make_labelled_offerings(*range(8)),
        {"day_gain": NAN},
    ]
    split_df = modelling.chronological_split(spark, tables(offerings=offerings))
    assert column(split_df, "split_name") == ["test"] + ["train"] * 7 + ["test"]


def test_ipo_year_is_derived_only_when_null_in_all_labelled_rows(spark, tables):
    def get_ipo_years(offerings: list[dict]) -> list:
        return column(
            modelling.model_features(spark, tables(offerings=offerings)), "ipo_year"
        )

    assert get_ipo_years([*make_labelled_offerings(1), {"ipo_year": 1999}]) == [2021]
    assert get_ipo_years(
        [*make_labelled_offerings(1), {"ipo_year": 1999, "day_gain": 1.0}]
    ) == [None, 1999]


def test_imputes_missing_values_with_training_median_or_zero(spark, tables):
    imputed_df = modelling.impute_features(
        spark, tables(offerings=make_labelled_offerings(1, 2, NAN, 3, 10, 1000, None))
    )
    assert column(imputed_df, "issue_price") == [1, 2, 2.5, 3, 10, 1000, 2.5]
    assert set(column(imputed_df, "qib_subscription")) == {0}


def test_standardization_uses_population_stddev_and_only_centers_constant_features(
    spark, tables
):
    offerings = [
        {**row, "nii_subscription": 0.1}
        for row in make_labelled_offerings(1, 3, 1, 3, 1, 3)
    ] + make_labelled_offerings(5, None)
    offerings[-1]["nii_subscription"] = 2.1
    scaled_df = modelling.standardize_features(spark, tables(offerings=offerings))
    assert column(scaled_df, "issue_price") == pytest.approx(
        [-1, 1, -1, 1, -1, 1, 3, 0]
    )
    assert column(scaled_df, "nii_subscription") == [0] * 7 + [2]


def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[list(FEATURES)]])


def predict_probabilities(pdf: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-build_design_matrix(pdf) @ weights))


def fit_reference_logistic_regression(train_pdf: pd.DataFrame) -> np.ndarray:
    """Minimize the summed log loss plus half the squared weights with Newton's method. The intercept is first and unpenalized."""
    design_matrix = build_design_matrix(train_pdf)
    weights = np.zeros(1 + len(FEATURES))
    penalty = np.diag([0.0] + [1.0] * len(FEATURES))
    for _ in range(50):
        probs = predict_probabilities(train_pdf, weights)
        gradient = (
            design_matrix.T @ (probs - train_pdf["label"].to_numpy())
            + penalty @ weights
        )
        weights -= np.linalg.solve(
            design_matrix.T * (probs * (1 - probs)) @ design_matrix + penalty, gradient
        )
    return weights


def test_logistic_regression_matches_reference_solution(spark, rough_dir):
    features_pdf = (
        run_named_query(rough_dir, "standardize_features")
        .to_pandas()
        .sort_values("issue_seq")
    )
    weights = fit_reference_logistic_regression(
        features_pdf[features_pdf["split_name"] == "train"]
    )

    coefficients = dict(modelling.logistic_coefficients(spark, rough_dir).collect())
    assert [coefficients[term] for term in ("intercept", *FEATURES)] == pytest.approx(
        weights, rel=1e-3, abs=1e-4
    )
    expected = predict_probabilities(
        features_pdf[features_pdf["split_name"] == "test"], weights
    )
    assert column(
        modelling.train_logistic(spark, rough_dir), "p_gain"
    ) == pytest.approx(expected, rel=1e-3)


def test_scoring_works_in_session_with_observed_metrics(spark, small_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("id")).collect()
    assert modelling.train_logistic(session, small_dir).where("p_gain > 0").count() > 0


def test_single_class_yields_no_coefficients_and_empty_input_yields_no_model(
    spark, tables, empty_dir
):
    assert modelling.logistic_coefficients(
        spark, tables(offerings=make_labelled_offerings(1, 2, 3))
    ).isEmpty()
    assert modelling.walk_forward_backtest(spark, empty_dir).isEmpty()
    with pytest.raises(ValueError, match="no training rows"):
        modelling.train_random_forest(spark, empty_dir)


def test_random_forest_trained_only_on_negatives_predicts_negative(spark, tables):
    scored_df = modelling.train_random_forest(
        spark,
        tables(offerings=make_labelled_offerings(1, 2, 3, float("inf"), 5, gain=-1.0)),
    )
    assert_same_rows(scored_df, [(5, 0, 0.0, 0)])


def test_random_forest_is_deterministic_across_core_counts(
    spark, data_dir, monkeypatch
):
    examples_df = modelling.model_features(spark, data_dir).where("issue_seq % 3 > 0")
    make_small_forest = partial(
        classifiers.RandomForestClassifier, numTrees=10, seed=classifiers.SEED
    )
    monkeypatch.setattr(classifiers, "_classifier", lambda *args: make_small_forest())

    def fit_and_score(num_cores: int):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        model = classifiers.TrainingSet.prepare(examples_df.repartition(num_cores)).fit(
            classifiers.RANDOM_FOREST
        )
        return (
            classifiers.score(model, examples_df)
            .select("issue_seq", "p_gain")
            .toArrow()
        )

    assert_same_rows(fit_and_score(2), fit_and_score(5))


@pytest.mark.parametrize("row_count", [500_000, 1_500_000])
def test_random_forest_partition_size_stays_bounded_as_input_grows(spark, row_count):
    examples_df = spark.range(row_count).selectExpr(
        "id AS issue_seq", "0 AS label", *(f"0D {name}" for name in FEATURES)
    )
    repartitioned_df = classifiers.repartition_for_training(
        examples_df, row_count, classifiers.RANDOM_FOREST
    )
    total_rows, max_partition_rows = (
        repartitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert total_rows == row_count
    assert max_partition_rows < 52_000


def test_backtest_handles_many_years(spark, tables):
    offerings = [
        {"ipo_year": year, "day_gain": -1.0 if year == 600 else 1.0}
        for year in range(1, 602)
    ]
    backtest_df = modelling.walk_forward_backtest(spark, tables(offerings=offerings))
    assert_same_rows(backtest_df, [(601, 600, 1, 1, 1.0, None)])


def test_backtest_matches_yearly_refit(spark, data_dir):
    pdf = (
        run_named_query(data_dir, "model_features")
        .to_pandas()
        .dropna(subset="ipo_year")
    )
    expected = []
    for year in sorted(pdf["ipo_year"].unique())[1:]:
        train_mask = pdf["ipo_year"] < year
        test_mask = pdf["ipo_year"] == year
        features_pdf = pdf[list(FEATURES)]
        imputed_pdf = features_pdf.fillna(features_pdf[train_mask].median())
        stddevs = imputed_pdf[train_mask].std(ddof=0).replace(0, 1)
        scaled_pdf = ((imputed_pdf - imputed_pdf[train_mask].mean()) / stddevs).assign(
            label=pdf["label"]
        )
        scores = predict_probabilities(
            scaled_pdf[test_mask],
            fit_reference_logistic_regression(scaled_pdf[train_mask]),
        )
        labels = pdf["label"][test_mask]
        accuracy = ((scores > 0.5) == labels).mean()
        expected.append(
            (
                year,
                train_mask.sum(),
                test_mask.sum(),
                labels.sum(),
                accuracy,
                compute_roc_auc(labels, scores),
            )
        )

    actual = (
        modelling.walk_forward_backtest(spark, data_dir).orderBy("ipo_year").collect()
    )
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-3)


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory) -> SimpleNamespace:
    """Concurrently run every job that fits full-size tree models and return the results."""
    output_dir = str(tmp_path_factory.mktemp("training"))
    jobs = {
        "comparison": partial(
            modelling.train_and_compare_models, output_dir=output_dir
        ),
        "importances": modelling.feature_importances,
        "boosted": modelling.train_boosted_trees,
        "forest": modelling.train_random_forest,
        "reloaded": modelling.save_reload_and_score,
        "staged": modelling.score_staged_issues,
    }
    results = run_concurrently(
        spark, (partial(job, spark, data_dir) for job in jobs.values())
    )
    return SimpleNamespace(
        output_dir=output_dir, **dict(zip(jobs, results, strict=True))
    )


def test_all_models_beat_random_baseline_on_test_split(data_dir, trained):
    class_counts = {
        (row["split_name"], row["label"]): row
        for row in to_records(run_named_query(data_dir, "class_balance"))
    }
    results = to_records(trained.comparison)
    assert sorted(row["model_name"] for row in results) == sorted(
        classifiers.MODEL_NAMES
    )
    for row in results:
        assert row["train_rows"] == class_counts["train", 1]["split_rows"]
        assert row["test_rows"] == class_counts["test", 1]["split_rows"]
        assert (
            row["test_positives"]
            == row["false_neg"] + row["true_pos"]
            == class_counts["test", 1]["row_count"]
        )
        assert (
            row["true_neg"] + row["false_pos"] == class_counts["test", 0]["row_count"]
        )
        assert row["accuracy"] == (row["true_neg"] + row["true_pos"]) / row["test_rows"]
        assert row["roc_auc"] >= 0.7
    assert len(report(trained.output_dir, "class_report")) == 12
    assert len(report(trained.output_dir, "class_balance")) == 4


def test_feature_importances_are_normalized_and_forest_ranks_subscription_first(
    trained,
):
    report_rows = report(trained.output_dir, "feature_importances")
    assert_same_rows(trained.importances, [row.values() for row in report_rows])
    for model_name, ranking_pdf in (
        trained.importances.toPandas().sort_values("place").groupby("model_name")
    ):
        assert list(ranking_pdf["place"]) == list(range(1, 8))
        assert (
            ranking_pdf["importance"].is_monotonic_decreasing
            and ranking_pdf["feature"].is_unique
        )
        assert 7 / 9 <= ranking_pdf["importance"].sum() <= 1
        assert model_name != classifiers.RANDOM_FOREST or ranking_pdf["feature"].iloc[
            0
        ].endswith("_subscription")


def test_standalone_boosted_trees_match_comparison_roc_auc(trained):
    scored_pdf = trained.boosted.toPandas()
    comparison_row = trained.comparison.where(
        col("model_name") == classifiers.BOOSTED_TREES
    ).first()
    assert compute_roc_auc(scored_pdf["label"], scored_pdf["p_gain"]) == pytest.approx(
        comparison_row.roc_auc
    )


def test_random_forest_meets_minimum_recall_for_both_classes(trained):
    is_correct = (col("prediction") == col("label")).cast("int")
    recalls = trained.forest.groupBy("label").agg(avg(is_correct)).collect()
    assert len(recalls) == 2 and all(recall >= 0.45 for _, recall in recalls)


def test_saved_random_forest_pipeline_scores_raw_features(spark, data_dir, trained):
    loaded_model = PipelineModel.load(f"{trained.output_dir}/models/random_forest")
    test_df = modelling.model_features(spark, data_dir).join(
        trained.forest, "issue_seq", "left_semi"
    )
    assert_same_rows(
        classifiers.score(loaded_model, test_df).select(*trained.forest.columns),
        trained.forest,
    )


def test_reloaded_random_forest_scores_every_offering(data_dir, trained):
    test_df = trained.reloaded.where("split_name = 'test'")
    assert_same_rows(
        test_df.select("issue_seq", "p_gain"),
        trained.forest.select("issue_seq", "p_gain"),
    )
    scored_pdf = trained.reloaded.toPandas()
    assert sorted(scored_pdf["issue_seq"]) == sorted(
        row["issue_seq"] for row in load(data_dir, "offerings")
    )
    assert (
        scored_pdf["actual"].isna() == (scored_pdf["split_name"] == "unlabelled")
    ).all()
    assert scored_pdf["confidence"].between(50, 100).all()


def test_verify_and_score_raises_when_reloaded_scores_differ(spark, small_dir, trained):
    examples_df = modelling.model_features(spark, small_dir)
    logistic_model = classifiers.TrainingSet.prepare(examples_df).fit(
        classifiers.LOGISTIC
    )
    with pytest.raises(RuntimeError, match="differently from the original"):
        classifiers.verify_and_score(
            logistic_model,
            PipelineModel.load(f"{trained.output_dir}/models/random_forest"),
            examples_df,
        )


def test_staged_issue_scores_correlate_with_total_subscription(data_dir, trained):
    scored_pdf = trained.staged.toPandas()
    assert (
        len(scored_pdf) == len(load(data_dir, "issues_raw"))
        and scored_pdf["p_gain"].notna().all()
    )
    assert (
        scored_pdf[["p_gain", "total_subscription"]].dropna().rank().corr().iloc[0, 1]
        >= 0.6
    )


def test_saved_model_scores_staged_issues_without_training_data(
    spark, data_dir, tables, trained
):
    staged_only_dir = tables(
        issues_raw=load(data_dir, "issues_raw"), bids_raw=load(data_dir, "bids_raw")
    )
    scored_df = modelling.score_staged_issues(
        spark, staged_only_dir, f"{trained.output_dir}/models/random_forest"
    )
    assert_same_rows(scored_df, trained.staged)


def compute_onnx_forecasts(data_dir: str) -> pd.DataFrame:
    """Score every offering with a single direct ONNX Runtime call to the latest model."""
    issue_sizes_pdf = run_named_query(data_dir, "issue_size_numbers").to_pandas()
    pdf = (
        run_named_query(data_dir, "offerings_without_nan")
        .to_pandas()
        .merge(issue_sizes_pdf)
    )
    pdf["ipo_month"] = pd.to_datetime(pdf["start_date"]).dt.month
    pdf["is_sme"] = pdf["security_type"].isin(["SME", "SM"])
    latest_model = max(load(data_dir, "model_files"), key=lambda row: row["model_id"])
    inputs = {name: pdf[[name]].to_numpy(np.float32) for name in FEATURES}
    pdf["prediction"], class_probs = onnxruntime.InferenceSession(
        latest_model["model_bytes"]
    ).run(None, inputs)
    pdf["p_gain"] = [probs[1] for probs in class_probs]
    pdf["confidence"] = [
        100 * probs[label]
        for probs, label in zip(class_probs, pdf["prediction"], strict=True)
    ]
    pdf["actual"] = (pdf["day_gain"] > 0).where(pdf["day_gain"].notna())
    return pdf.sort_values("issue_seq")


def assert_same_forecasts(
    scored_df, expected_pdf: pd.DataFrame, *extra_columns: str
) -> None:
    columns = ["issue_seq", "prediction", "p_gain", "confidence", *extra_columns]
    actual_pdf = scored_df.orderBy("issue_seq").toPandas()[columns]
    np.testing.assert_allclose(
        actual_pdf.to_numpy(float), expected_pdf[columns].to_numpy(float), rtol=1e-5
    )


def test_onnx_batch_and_streaming_scores_match_reference(spark, rough_dir):
    expected_pdf = compute_onnx_forecasts(rough_dir)
    assert_same_forecasts(
        modelling.score_with_supplied_model(spark, rough_dir), expected_pdf, "actual"
    )
    assert_same_forecasts(
        streams.stream_score_offerings(spark, rough_dir),
        expected_pdf[expected_pdf["day_gain"].isna()],
    )


def test_onnx_yearly_metrics_match_reference(spark, rough_dir):
    expected = []
    for year, year_pdf in (
        compute_onnx_forecasts(rough_dir).dropna(subset="day_gain").groupby("ipo_year")
    ):
        labels = list(year_pdf["actual"].astype(int))
        accuracy = float(((year_pdf["p_gain"] > 0.5) == labels).mean())
        expected.append(
            (
                int(year),
                labels.count(1),
                labels.count(0),
                accuracy,
                compute_roc_auc(labels, year_pdf["p_gain"]),
            )
        )

    actual = (
        modelling.supplied_model_by_year(spark, rough_dir).orderBy("ipo_year").collect()
    )
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-4)


def test_rejects_oversized_model_before_fetching(spark, small_dir):
    with pytest.raises(ValueError, match="more than the 1000"):
        onnx_scoring.load_latest_model(
            read_table(spark, small_dir, "model_files"), max_bytes=1000
        )
