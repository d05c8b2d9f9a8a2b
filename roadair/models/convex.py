"""Huber regression of AQI and logistic regression for classifying polluted hours.

Both are fitted with Newton's method. Each iteration aggregates the loss, gradient and Hessian in
one Spark pass, and a few iterations are enough to converge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p, when

from roadair.functions.indices import POLLUTED_AQI_THRESHOLD
from roadair.functions.numeric import STDDEV_TOLERANCE, clamp
from roadair.models.features import FEATURES, TARGET, training_rows
from roadair.models.linear import Z_COLUMNS, LinearModel, standardise
from roadair.models.moments import COLLINEARITY_TOLERANCE
from roadair.schemas import CELL_HOUR_KEY, DOUBLE, STRING, struct
from roadair.session import create_small_dataframe

MAX_ITERATIONS = 200

# The Huber loss is linear beyond its threshold. Giving outliers a small curvature keeps the Newton
# step finite when there are few inliers, without changing the optimum.
_OUTLIER_CURVATURE = 0.05


class RowLoss(NamedTuple):
    """The per-row loss and its first and second derivatives with respect to the linear score."""

    value: Column
    slope: Column
    curvature: Column


def _linear_score(weights: Sequence[float]) -> Column:
    intercept, *coefficients = map(float, weights)
    return sum(
        (w * col(name) for w, name in zip(coefficients, Z_COLUMNS)), lit(intercept)
    )


def _build_objective(
    df: DataFrame, loss: RowLoss, penalty: float
) -> Callable[[np.ndarray], tuple]:
    """Build a function that maps weights to the regularised mean loss, gradient and Hessian."""
    inputs = [lit(1.0), *map(col, Z_COLUMNS)]
    upper_indices = np.triu_indices(len(inputs))
    aggregates = [
        F.count("*"),
        F.sum("value"),
        array(*(F.sum(col("slope") * x) for x in inputs)),
        array(
            *(
                F.sum(col("curvature") * inputs[i] * inputs[j])
                for i, j in zip(*upper_indices)
            )
        ),
    ]
    penalties = np.array([0.0] + [penalty] * len(Z_COLUMNS))

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scored = df.withColumn("score", _linear_score(weights)).withColumns(
            loss._asdict()
        )
        count, total_loss, gradient, upper_triangle = scored.agg(*aggregates).first()
        hessian = np.empty((len(inputs), len(inputs)))
        hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
        return (
            total_loss / count + penalties @ weights**2,
            np.array(gradient) / count + 2 * penalties * weights,
            hessian / count + np.diag(2 * penalties),
        )

    return evaluate


def minimise(
    df: DataFrame,
    loss: RowLoss,
    start: Sequence[float],
    tolerance: float,
    penalty: float = 0.0,
) -> tuple[np.ndarray, float]:
    """Minimise the mean loss and return the weights (intercept first) and the final loss.

    Args:
        df: non-empty DataFrame containing the `Z_COLUMNS`.
        loss: loss expressions over a row and its linear `score`.
        tolerance: stop when the expected relative improvement in the loss falls below this value.
        penalty: L2 regularisation strength, applied to the sum of squared coefficients.
    """
    evaluate = _build_objective(df, loss, penalty)
    weights = np.array(start, dtype=float)
    step = np.zeros(len(start))
    best_loss = math.inf
    for _ in range(MAX_ITERATIONS):
        candidate_loss, gradient, hessian = evaluate(weights + step)
        if candidate_loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights = weights + step
        best_loss = candidate_loss
        step = (
            -np.linalg.pinv(hessian, rcond=COLLINEARITY_TOLERANCE, hermitian=True)
            @ gradient
        )
        step[np.diagonal(hessian) < STDDEV_TOLERANCE**2] = 0.0
        if -gradient @ step <= tolerance * best_loss + STDDEV_TOLERANCE**2:
            return weights, float(best_loss)
    raise RuntimeError(f"the fit did not converge in {MAX_ITERATIONS} passes")


def robust_regression(examples: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Fit a Huber regression, which is robust to outliers such as smoke episodes and spikes.

    The loss is quadratic for errors up to `threshold` AQI points and linear beyond. Returns one
    row per term.
    """
    schema = struct(term=STRING, coefficient=DOUBLE, mean_loss=DOUBLE)
    train_df = training_rows(examples)
    ols_model = LinearModel.fit(train_df)
    if not ols_model.terms:
        return create_small_dataframe(examples.sparkSession, [], schema)

    error = col("score") - col(TARGET)
    clipped_error = clamp(error, -threshold, threshold)
    curvature = when(clipped_error == error, 1.0).otherwise(
        _OUTLIER_CURVATURE * clipped_error / error
    )
    weights, mean_loss = minimise(
        standardise(train_df, ols_model),
        RowLoss(
            value=clipped_error * (error - clipped_error / 2),
            slope=clipped_error,
            curvature=curvature,
        ),
        start=[ols_model.intercept, *(term.coefficient for term in ols_model.terms)],
        tolerance=1e-8,
    )
    terms = zip(("intercept", *FEATURES), weights.tolist())
    return create_small_dataframe(
        examples.sparkSession, [(*term, mean_loss) for term in terms], schema
    )


def _sigmoid(score: Column) -> Column:
    return 1 / (1 + exp(-score))


def classify_polluted_hours(
    examples: DataFrame,
    aqi_threshold: float = POLLUTED_AQI_THRESHOLD,
    penalty: float = 0.0005,
) -> DataFrame:
    """Predict the probability of `max_aqi > aqi_threshold` by logistic regression on traffic."""
    label, score = col("label"), col("score")
    is_polluted = col("max_aqi") > aqi_threshold
    examples = examples.withColumns(
        {"polluted": is_polluted, "label": is_polluted.cast("double")}
    )
    scaler = LinearModel.fit(training_rows(examples), target="label")
    examples = standardise(examples, scaler)

    base_rate = scaler.intercept
    if base_rate in (None, 0.0, 1.0):
        probability = lit(base_rate).cast("double")
    else:
        p = _sigmoid(score)
        log_loss = greatest(score, lit(0.0)) - label * score + log1p(exp(-F.abs(score)))
        weights, _ = minimise(
            training_rows(examples),
            RowLoss(value=log_loss, slope=p - label, curvature=p * (1 - p)),
            start=[math.log(base_rate / (1 - base_rate))] + [0.0] * len(FEATURES),
            tolerance=1e-17,
            penalty=penalty,
        )
        probability = _sigmoid(_linear_score(weights))
    return examples.select(
        *CELL_HOUR_KEY, "split", "polluted", probability.alias("probability")
    )
