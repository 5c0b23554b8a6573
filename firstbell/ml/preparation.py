"""Feature imputation and scaling using training set statistics.

MLlib's own stages are unsuitable here: ``Imputer`` uses an approximate median and fails on an all-null column, and
``StandardScaler`` uses the sample standard deviation. The statistics are computed exactly instead and embedded in
a ``SQLTransformer``, so that a saved pipeline consists of built-in stages and loads without this package.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    when,
)

from firstbell.functions.aggregates import has_variation
from firstbell.functions.numbers import finite_or_null
from firstbell.ml.features import FEATURES
from firstbell.operators.quantiles import median_of, aggregate_with_quantiles
from firstbell.operators.rows import coalesce_for_sketches


def compute_training_medians(train_df: DataFrame) -> dict[str, float]:
    """Return the exact median of each feature, or 0 if it has no finite values."""
    finite_df = train_df.select(
        *(finite_or_null(col(name)).alias(name) for name in FEATURES)
    )
    medians = aggregate_with_quantiles(
        finite_df, [], {name: median_of(name) for name in FEATURES}
    ).first()
    return {name: medians[name] or 0.0 for name in FEATURES}


def _build_imputation_sql(name: str, median: float) -> str:
    """Build SQL that imputes the median. NaN and infinity also count as missing, since no model can use them."""
    return f"if(abs({name}) <= {sys.float_info.max!r}D, {name}, {median!r}D)"


def impute(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Fill missing feature values with the given medians."""
    return df.withColumns(
        {name: expr(_build_imputation_sql(name, medians[name])) for name in FEATURES}
    )


@dataclass(frozen=True)
class PreprocessingStats:
    """Per-feature medians for imputation, and the means and population standard deviations after imputation."""

    medians: Mapping[str, float]
    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> PreprocessingStats:
        """Compute the statistics from ``train_df``. A constant feature is centred on its exact value and not scaled."""

        def build_moments(name: str) -> Column:
            varies = has_variation(col(name))
            mean = coalesce(when(varies, avg(name)), F.min(name), lit(0.0))
            return struct(
                mean.alias("mean"),
                when(varies, stddev_pop(name)).otherwise(1.0).alias("deviation"),
            )

        medians = compute_training_medians(train_df)
        stats = (
            impute(train_df, medians)
            .agg(*(build_moments(name).alias(name) for name in FEATURES))
            .first()
        )
        return cls(
            medians,
            {name: stats[name].mean for name in FEATURES},
            {name: stats[name].deviation for name in FEATURES},
        )

    def _standardized_sql(self, name: str) -> str:
        return f"({_build_imputation_sql(name, self.medians[name])} - ({self.means[name]!r}D)) / {self.deviations[name]!r}D"

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their imputed, centred and scaled values."""
        return df.withColumns(
            {name: expr(self._standardized_sql(name)) for name in FEATURES}
        )

    def as_pipeline(self) -> PipelineModel:
        """Return a pipeline that adds the standardized ``features`` vector and leaves the raw columns unchanged."""
        scaled_exprs = {
            f"scaled_{name}": self._standardized_sql(name) for name in FEATURES
        }
        select_list = ", ".join(
            f"{sql} AS {name}" for name, sql in scaled_exprs.items()
        )
        return PipelineModel(
            [
                SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
                VectorAssembler(inputCols=list(scaled_exprs), outputCol="features"),
            ]
        )


def estimate_medians(train_df: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Approximate each feature's median in a single scan, with a relative rank error of at most ``1 / accuracy``."""

    def build_estimate(name: str) -> Column:
        return struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            (count("*") - count(name)).alias("missing_count"),
            percentile_approx(name, 0.5, accuracy).alias("median_estimate"),
        )

    return (
        coalesce_for_sketches(train_df)
        .agg(array(*map(build_estimate, FEATURES)).alias("estimates"))
        .select(inline("estimates"))
    )
