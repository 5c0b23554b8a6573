"""The three MLlib classifiers: hyperparameters, training, scoring, coefficients and feature importances."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from firstbell.concurrency import run_concurrently
from firstbell.ml.features import FEATURES, LABELS, balanced_weight
from firstbell.ml.metrics import predicted_label
from firstbell.ml.preparation import PreprocessingStats
from firstbell.scratch import checkpoint

LOGISTIC = "logistic"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"
MODEL_NAMES = (LOGISTIC, RANDOM_FOREST, BOOSTED_TREES)
TREE_MODEL_NAMES = (RANDOM_FOREST, BOOSTED_TREES)

SEED = 42

# Training makes hundreds of passes, each costing a task and a partial aggregate per partition. So use this many
# partitions, provided the rows per partition stay within the limits below. The random forest grows all its trees in
# each pass, so far smaller partitions justify the task overhead. MLlib samples per partition, so for reproducibility
# the partition count must depend only on the data, never on the cluster.
DEFAULT_PARTITIONS = 8
MIN_PARTITION_ROWS = {LOGISTIC: 20_000, RANDOM_FOREST: 250, BOOSTED_TREES: 5_000}
# The random forest stores a bootstrap count and a node id per row and tree, so each pass reads about 2.7 KB per row.
MAX_PARTITION_ROWS = {LOGISTIC: 200_000, RANDOM_FOREST: 50_000, BOOSTED_TREES: 200_000}

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(LABELS)}}


def repartition_for_training(
    examples: DataFrame, row_count: int, model_name: str
) -> DataFrame:
    """Repartition and sort by ``issue_seq`` only, so that a given seed produces the same model on any cluster."""
    preferred_partitions = min(
        DEFAULT_PARTITIONS, row_count // MIN_PARTITION_ROWS[model_name]
    )
    num_partitions = max(
        1, preferred_partitions, math.ceil(row_count / MAX_PARTITION_ROWS[model_name])
    )
    train_df = examples.select("issue_seq", "label", *FEATURES)
    return checkpoint(
        train_df.repartition(num_partitions, "issue_seq").sortWithinPartitions(
            "issue_seq"
        )
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows and their preprocessing statistics, computed once and reused across fits."""

    preparation: PreprocessingStats
    rows: DataFrame
    negatives: int
    positives: int

    @classmethod
    def prepare(cls, train_df: DataFrame) -> TrainingSet:
        negatives, positives = train_df.agg(
            *(count_if(col("label") == label) for label in LABELS)
        ).first()
        return cls(PreprocessingStats.fit(train_df), train_df, negatives, positives)

    @property
    def size(self) -> int:
        return self.negatives + self.positives

    @property
    def has_both_labels(self) -> bool:
        return self.negatives > 0 and self.positives > 0

    def fit(self, model_name: str, *, is_laid_out: bool = False) -> PipelineModel:
        """Fit one classifier. The returned pipeline includes preprocessing, so it scores raw features.

        Set ``is_laid_out`` to skip repartitioning rows that already come from :func:`repartition_for_training`.
        """
        if not self.size:
            raise ValueError(
                "there are no training rows: at least two offerings need a first-day gain"
            )
        classifier = _classifier(model_name, self.size)
        class_count = when(col("label") == 1, self.positives).otherwise(self.negatives)
        partitioned_df = (
            self.rows
            if is_laid_out
            else repartition_for_training(self.rows, self.size, model_name)
        )
        preprocessor = self.preparation.as_pipeline()
        features_df = preprocessor.transform(partitioned_df).select(
            col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
            "features",
            balanced_weight(lit(self.size), class_count).alias("balanced_weight"),
        )
        return PipelineModel(
            [*preprocessor.stages, _drop_training_summary(classifier.fit(features_df))]
        )

    def fit_all(
        self, model_names: Sequence[str] = MODEL_NAMES
    ) -> dict[str, PipelineModel]:
        """Fit several classifiers concurrently."""
        models = run_concurrently(
            self.rows.sparkSession, (partial(self.fit, name) for name in model_names)
        )
        return dict(zip(model_names, models, strict=True))


def _classifier(model_name: str, train_count: int) -> Estimator:
    if model_name == LOGISTIC:
        # MLlib averages the loss, so regParam = 1/n is equivalent to an L2 penalty of 0.5 * ||w||^2 on the summed loss.
        return LogisticRegression(
            regParam=1 / train_count, standardization=False, maxIter=1000, tol=1e-7
        )
    if model_name == RANDOM_FOREST:
        return RandomForestClassifier(
            numTrees=200,
            maxDepth=8,
            featureSubsetStrategy="sqrt",
            weightCol="balanced_weight",
            seed=SEED,
            cacheNodeIds=True,
        )
    if model_name == BOOSTED_TREES:
        return GBTClassifier(maxIter=100, maxDepth=4, stepSize=0.1, seed=SEED)
    raise ValueError(
        f"unknown model {model_name!r}; choose one of {', '.join(MODEL_NAMES)}"
    )


def _drop_training_summary(model: JavaModel) -> JavaModel:
    """Remove the training summary, which would otherwise serialize the whole SparkSession into every scoring task.

    In Spark 4.1 that serialization fails once anything in the session has used ``DataFrame.observe``.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``p_gain``, ``prediction`` and ``confidence``, the predicted class's probability in percent."""
    p_gain = col("p_gain")
    scored = model.transform(rows).select(
        *rows.columns, vector_to_array(col("probability"))[1].alias("p_gain")
    )
    confidence = greatest(p_gain, 1 - p_gain) * 100
    return scored.withColumns(
        {"prediction": predicted_label(p_gain), "confidence": confidence}
    )


def verify_and_score(
    reloaded_model: PipelineModel, original_model: PipelineModel, rows: DataFrame
) -> DataFrame:
    """Run :func:`score` with a reloaded model, raising if any row's probability differs from the original model's."""
    expected = score(original_model, rows).select(
        *rows.columns, col("p_gain").alias("expected")
    )
    scored = checkpoint(score(reloaded_model, expected))
    mismatch_count = scored.filter(
        F.abs(col("p_gain") - col("expected")) > 1e-12
    ).count()
    if mismatch_count:
        raise RuntimeError(
            f"the copy scores {mismatch_count} rows differently from the original"
        )
    return scored.drop("expected")


def coefficients(spark: SparkSession, model: PipelineModel | None) -> DataFrame:
    """Return a logistic model's intercept and coefficients on the standardized scale; empty if ``model`` is None."""
    terms = []
    if model is not None:
        lr_model = model.stages[-1]
        terms = zip(
            ("intercept", *FEATURES),
            (lr_model.intercept, *lr_model.coefficients),
            strict=True,
        )
    return _create_parameter_df(
        spark, terms, {"term": pa.string(), "coefficient": pa.float64()}
    )


def top_features(
    spark: SparkSession, models: Mapping[str, PipelineModel], count: int = 7
) -> DataFrame:
    """Return the top ``count`` features of each tree model, ranked by impurity-based feature importance."""
    rows = []
    for model_name, model in models.items():
        importances = zip(
            FEATURES, model.stages[-1].featureImportances.toArray(), strict=True
        )
        ranked = sorted(importances, key=lambda item: (-item[1], item[0]))[:count]
        rows += [(model_name, rank, *item) for rank, item in enumerate(ranked, start=1)]
    columns = {
        "model_name": pa.string(),
        "place": pa.int32(),
        "feature": pa.string(),
        "importance": pa.float64(),
    }
    return _create_parameter_df(spark, rows, columns)


def _create_parameter_df(
    spark: SparkSession, rows: Iterable[tuple], columns: Mapping[str, pa.DataType]
) -> DataFrame:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))
