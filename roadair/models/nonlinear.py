"""A nonlinear challenger model: the linear model plus a cubic correction fitted to its residuals.

The correction uses all polynomial terms up to degree three, so it can capture nonlinear speed
effects and interactions between congestion and hour of day. It is fitted deterministically in one
pass with a ridge penalty. A zero correction is a feasible solution, so the training error never
exceeds that of the linear model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadair.functions.numeric import clamp
from roadair.models.features import TARGET
from roadair.models.linear import Z_COLUMNS, LinearModel, standardise
from roadair.sources import filesystem

CORRECTION_FOLDER = "correction"
DEGREE = 3

# Clip the correction's inputs to this many standard deviations, so outliers are not cubed.
FEATURE_LIMIT = 3.0

# Ridge strength as a pseudo-count of rows, so shrinkage towards zero weakens as the data grows.
PRIOR_ROWS = 500


@dataclass(frozen=True)
class NonlinearModel:
    """A linear `base` model and its residual `correction`, which is None without training data."""

    base: LinearModel
    correction: PipelineModel | None = None

    @classmethod
    def fit(cls, df: DataFrame) -> NonlinearModel:
        """Fit both models on a DataFrame containing the feature and target columns."""
        base = LinearModel.fit(df)
        if not base.terms:
            return cls(base)
        stages = [
            VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="z"),
            PolynomialExpansion(degree=DEGREE, inputCol="z", outputCol="products"),
            GeneralizedLinearRegression(
                featuresCol="products",
                labelCol="residual",
                predictionCol="correction",
                family="gaussian",
                regParam=PRIOR_ROWS / df.count(),
            ),
        ]
        residuals = _clip_features(df, base).withColumn(
            "residual", col(TARGET) - base.prediction()
        )
        return cls(base, Pipeline(stages=stages).fit(residuals))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NonlinearModel:
        """Load the model saved under `folder`."""
        base = LinearModel.load(spark, folder)
        if not base.terms:
            return cls(base)
        return cls(base, PipelineModel.load(filesystem.join(folder, CORRECTION_FOLDER)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the base model and the correction, if any, under `folder`."""
        self.base.save(spark, folder)
        if self.correction:
            self.correction.write().overwrite().save(
                filesystem.join(folder, CORRECTION_FOLDER)
            )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_aqi` to a DataFrame containing the feature columns."""
        if not self.correction:
            return df.withColumn("predicted_aqi", self.base.prediction())
        predicted = (self.base.prediction() + col("correction")).alias("predicted_aqi")
        return self.correction.transform(_clip_features(df, self.base)).select(
            *df.columns, predicted
        )


def _clip_features(df: DataFrame, base: LinearModel) -> DataFrame:
    """Standardise and clip the features, zeroing any whose base model coefficient is zero."""
    return standardise(df, base).withColumns(
        {
            name: clamp(col(name), -FEATURE_LIMIT, FEATURE_LIMIT)
            * float(term.coefficient != 0)
            for name, term in zip(Z_COLUMNS, base.terms)
        }
    )
