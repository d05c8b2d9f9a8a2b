"""Fit, save, score and evaluate a linear regression of AQI on standardised traffic features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from roadair.functions.numeric import STDDEV_TOLERANCE, is_finite, has_variance
from roadair.models.features import (
    FEATURES,
    SHORT_NAMES,
    TARGET,
    feature_columns,
    held_out_rows,
)
from roadair.models.moments import Moments, moment_aggregates, solve_ridge
from roadair.schemas import CELL_HOUR_KEY, DOUBLE, INT, STRING, struct
from roadair.session import create_small_dataframe
from roadair.sources import filesystem
from roadair.sources.store import overwrite_table

MODEL_FOLDER = "linear_model"
MODEL_SCHEMA = struct(
    feature=STRING,
    position=INT,
    mean=DOUBLE,
    scale=DOUBLE,
    coefficient=DOUBLE,
    intercept=DOUBLE,
)
Z_COLUMNS = tuple(f"z_{name}" for name in SHORT_NAMES)


class Term(NamedTuple):
    """A feature's contribution to a prediction: `coefficient * (feature - mean) / scale`."""

    feature: str
    mean: float
    scale: float
    coefficient: float


@dataclass(frozen=True)
class LinearModel:
    """A combined scaler and linear regression. An untrained model has no terms and predicts null."""

    terms: tuple[Term, ...] = ()
    intercept: float | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET
    ) -> LinearModel:
        """Fit ordinary least squares with an intercept in one pass over `df`."""
        summary = df.agg(*moment_aggregates([*features, target])).first()
        return (
            cls.from_moments(Moments.from_row(summary), features)
            if summary.rows
            else cls()
        )

    @classmethod
    def from_moments(
        cls, moments: Moments, features: Sequence[str] = FEATURES, penalty: float = 0.0
    ) -> LinearModel:
        """Fit a model from precomputed moments, with an optional ridge penalty."""
        scales, coefficients = solve_ridge(moments.covariance, penalty)
        *means, intercept = moments.mean.tolist()
        terms = map(Term, features, means, scales.tolist(), coefficients.tolist())
        return cls(tuple(terms), intercept)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        """Load the model saved under `folder`."""
        model_df = spark.read.schema(MODEL_SCHEMA).parquet(
            filesystem.join(folder, MODEL_FOLDER)
        )
        rows = sorted(model_df.collect(), key=lambda row: row.position)
        terms = (
            Term(row.feature, row.mean, row.scale, row.coefficient) for row in rows
        )
        return cls(tuple(terms), rows[0].intercept if rows else None)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the coefficients, scaling parameters and feature order as a small Parquet table."""
        overwrite_table(self.table(spark).coalesce(1), folder, MODEL_FOLDER)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per feature."""
        rows = [
            (
                term.feature,
                position,
                term.mean,
                term.scale,
                term.coefficient,
                self.intercept,
            )
            for position, term in enumerate(self.terms, start=1)
        ]
        return create_small_dataframe(spark, rows, MODEL_SCHEMA)

    def by_weight(self) -> list[Term]:
        """Return the terms sorted by descending absolute coefficient."""
        return sorted(
            self.terms,
            key=lambda term: (-round(abs(term.coefficient), 6), term.feature),
        )

    def prediction(self, features: Mapping[str, Column] | None = None) -> Column:
        """Build the prediction expression from `features`, defaulting to the same-named columns."""
        total = lit(self.intercept).cast("double")
        for name, mean, scale, coefficient in self.terms:
            total += (
                coefficient
                * ((features[name] if features else col(name)) - mean)
                / scale
            )
        return total


def coefficient_ranking(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Rank the features by descending absolute coefficient."""
    rows = [
        (term.feature, term.coefficient, rank)
        for rank, term in enumerate(model.by_weight(), 1)
    ]
    return create_small_dataframe(
        spark, rows, struct(feature=STRING, coefficient=DOUBLE, position=INT)
    )


def standardise(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add the five `Z_COLUMNS`: feature z-scores based on the model's training statistics."""
    columns = dict.fromkeys(Z_COLUMNS, lit(None).cast("double"))
    for name, term in zip(Z_COLUMNS, model.terms):
        columns[name] = (col(term.feature) - term.mean) / term.scale
    return examples.withColumns(columns)


def score(
    df: DataFrame,
    model: LinearModel,
    speed_col: str = "avg_speed_kmph",
    congestion_col: str = "avg_congestion_index",
) -> DataFrame:
    """Add `predicted_aqi` from speed, congestion, `is_rush_hour` and `hour`, all used as is.

    The prediction is not clamped. It is null if an input is null or not finite.
    """
    inputs = [col(name) for name in (speed_col, congestion_col, "is_rush_hour", "hour")]
    predicted = model.prediction(feature_columns(*inputs))
    return df.withColumn("predicted_aqi", when(is_finite(*inputs[:2]), predicted))


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(error * error))


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for `mae`, `rmse` and `r2`.

    `r2` is null with fewer than two rows. For a constant target it is 1 if the fit is perfect and
    0 otherwise.
    """
    error = predicted - actual
    r2 = (
        when(count(error) < 2, None)
        .when(has_variance(actual), 1 - try_divide(avg(error * error), var_pop(actual)))
        .otherwise((rmse(error) < STDDEV_TOLERANCE).cast("double"))
    )
    return [avg(F.abs(error)).alias("mae"), rmse(error).alias("rmse"), r2.alias("r2")]


def evaluate(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return one row with the train and test row counts and the test set error metrics."""
    is_test = col("split") == "test"
    return examples.withColumn("predicted", model.prediction()).agg(
        count_if(~is_test).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        *error_metrics(when(is_test, col(TARGET)), col("predicted")),
    )


def holdout_predictions(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return actual and predicted AQI for the test set; empty if the model is untrained."""
    predictions = held_out_rows(examples).select(
        *CELL_HOUR_KEY,
        col(TARGET).alias("actual_aqi"),
        model.prediction().alias("predicted_aqi"),
    )
    return predictions.filter(lit(bool(model.terms)))


def actual_vs_predicted(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return `holdout_predictions` with shared axis limits for the actual vs. predicted chart."""
    predictions = holdout_predictions(examples, model)
    aqi_cols = ("actual_aqi", "predicted_aqi")
    limits = predictions.agg(
        F.min(least(*aqi_cols)).alias("axis_min"),
        F.max(greatest(*aqi_cols)).alias("axis_max"),
    ).first()
    return predictions.withColumns(
        {name: lit(limit).cast("double") for name, limit in limits.asDict().items()}
    )
